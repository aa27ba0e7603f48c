"""Idempotent, resumable writes to catalog tables."""
