"""Access to shared folders, and scratch space for intermediate results."""
