"""Runnable examples of the library's building blocks."""
