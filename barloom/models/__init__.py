"""Training, persistence and inference for the chained tree models."""
