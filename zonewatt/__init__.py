"""Electricity-grid analytics and renewable-generation forecasting on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so executors don't need it installed. They still need NumPy, pandas and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
