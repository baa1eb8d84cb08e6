"""Feature engineering: time, velocity, amount, merchant, customer and location signals."""
