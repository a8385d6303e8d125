"""Training, scoring, interpretation and persistence of next-close prediction models."""
