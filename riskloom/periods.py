"""Dates of the current modelling cycle. Named queries use them; jobs take dates as arguments."""

from datetime import datetime

# Exclusive cutoff for the transactions used to fit models and drift baselines.
TRAINING_END = datetime(2025, 6, 1)
# Exclusive training cutoff of the champion model, which a newly trained challenger is compared against.
PREVIOUS_TRAINING_END = datetime(2025, 5, 1)
# Start of live scoring, with profiles built from the data ingested by then.
SERVING_START = datetime(2025, 6, 17)
# Time of the last refresh of the stored velocity table.
LAST_VELOCITY_REFRESH = datetime(2025, 6, 24)
# Time of the nightly retraining run that ends the cycle.
NIGHTLY_RUN_TIME = datetime(2025, 7, 1, 2)
