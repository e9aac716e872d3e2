"""Training, persistence and scoring for demand, travel time and shortage models."""
