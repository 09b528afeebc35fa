"""Dates and cutoffs used by the predefined queries on the summer 2016 readings."""

FORECAST_CUTOFF = "2016-08-31 23:59:59"
FORECAST_DATE = "2016-09-01"
# A cutoff after the last reading, with a forecast horizon that crosses midnight.
MIDDAY_CUTOFF = "2016-09-02 14:30:00"
NIGHTLY_CUTOFF = "2016-09-05 23:59:59"
BACKTEST_CUTOFFS = (
    "2016-08-07 23:59:59",
    "2016-08-15 23:59:59",
    "2016-08-23 23:59:59",
    "2016-08-31 23:59:59",
)
# The model that serves August's requests and the one-hot encoding are fitted on July data only.
SERVING_MODEL_CUTOFF = "2016-07-31 23:59:59"
ENCODING_DATE = "2016-08-01"
# An origin in the middle of the data's date range, so that earlier hour slots are negative.
MIDSUMMER_ORIGIN = "2016-08-03"
