"""Training, validation and persistence of the fraud ensemble with MLlib."""
