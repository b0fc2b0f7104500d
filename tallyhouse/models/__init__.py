"""Models that are trained on, or applied to, entire tables."""
