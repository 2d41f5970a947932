"""Barloom: daily price forecasting on Spark, from raw bars to monitored models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's UDFs by value, so executors need numpy, pandas and pyarrow but do not
# need barloom installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
