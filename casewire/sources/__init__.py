"""Readers for the stored tables, landed snapshot files and the bot's update feed."""
