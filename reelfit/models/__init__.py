"""Training, tuning, scoring and persistence for rating models."""
