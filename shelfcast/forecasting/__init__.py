"""Training, validation, tuning, publishing and serving of demand models with MLlib."""
