"""Conversation analytics for help-desk chat and voice bots, built on Spark."""

__version__ = "0.1.0"
