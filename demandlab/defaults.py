"""Default dates, zones and sizes for the January 2024 demand study. Jobs take them as arguments."""

from datetime import date, datetime

# Train/test split: models train on the hours before this date and are tested on the rest.
HOLDOUT_CUTOFF = date(2024, 1, 25)
BACKTEST_CUTOFFS = (
    date(2024, 1, 19),
    date(2024, 1, 22),
    date(2024, 1, 25),
    date(2024, 1, 28),
)
# Length of a validation or backtest window.
VALIDATION_HOURS = 72
# Target hour for next-hour forecasts.
TARGET_HOUR = datetime(2024, 1, 31, 18)
# Fraction of each zone's series used to train the time-series forecasters.
TRAIN_FRACTION = 0.8

# Zone whose series is shown when none is specified.
FOCUS_ZONE = 132
# Treated zones and date of the event under study.
TREATED_ZONES = (132, 138)
EVENT_DATE = date(2024, 1, 15)
# Size of the treated group when it is selected by demand.
NUM_TREATED_ZONES = 3

# The feed arrives in two batches: messages sent before this date, and the rest.
SECOND_BATCH_START = date(2024, 1, 25)
# The month is backfilled in two runs; this is the exclusive end date of the first.
BACKFILL_SPLIT_DATE = date(2024, 1, 15)

TOP_ZONES = 20
CLUSTERS = 4
SEED = 42

# End of the history for a multi-step forecast, and its horizon in observations.
HISTORY_END = datetime(2024, 2, 1)
FORECAST_STEPS = 24

# Hours of live operation to replay, counted from the start of the holdout.
REPLAY_HOURS = 168
