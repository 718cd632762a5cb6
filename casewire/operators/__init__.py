"""Composable DataFrame operators that take their keys and measures as arguments."""
