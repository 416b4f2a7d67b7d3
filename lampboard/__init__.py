"""Lampboard: a Spark warehouse for rhythm game difficulty tables and leaderboards."""

__version__ = "0.1.0"
