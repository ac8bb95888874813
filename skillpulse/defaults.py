"""Default job parameters.

Jobs never read the system clock, so every run is reproducible. A scheduler passes its own run time; the dates
here cover the first reporting period.
"""

from datetime import date, datetime

START_DAY = date(2022, 4, 14)
RUN_TIME = datetime(2022, 7, 1, 6)
RUN_DAY = RUN_TIME.date()

# Number of most frequent technologies added to the registry on each run.
TOP_K = 10

# Train/test split date: models are trained on earlier data and evaluated on the rest.
HOLDOUT_DAY = date(2022, 6, 1)
