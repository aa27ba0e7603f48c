"""Models trained on historical conversations."""
