"""Demand forecasting models: one shared by all departments, and two fitted per department."""

import sys

from pyspark import cloudpickle

BOOSTED_TREES = "boosted_trees"
SEASONAL_NAIVE = "seasonal_naive"
TREND_WEEKLY = "trend_weekly"

# Pickle this package by value so executors only need numpy and pyarrow installed, not basketflow itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
