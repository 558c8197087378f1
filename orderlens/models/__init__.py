"""Statistical models of the marketplace. Rows are aggregated in Spark; only model parameters are collected."""

from datetime import date

# Predictive models are trained on data available before this date and evaluated on later data.
TRAINING_CUTOFF = date(2018, 6, 1)

# MLlib's iteration and vocabulary limits cannot be disabled, so use the largest value it accepts.
NO_LIMIT = 2**31 - 1
