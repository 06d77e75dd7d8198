"""Training, summaries, persistence and scoring for demand models."""
