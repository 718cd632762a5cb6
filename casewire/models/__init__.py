"""Epidemic and audience models. Feature engineering, training and scoring all run as Spark jobs."""
