"""Models trained on historical booking creation events."""
