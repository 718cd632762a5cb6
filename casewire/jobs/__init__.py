"""Batch jobs that update stored tables or send messages. Each is safe to rerun if interrupted."""
