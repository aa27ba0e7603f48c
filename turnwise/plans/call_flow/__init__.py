"""Conversation outcomes: the daily call-flow report and its drill-downs."""
