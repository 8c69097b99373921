"""Candor ranks hotel reviews by estimated trustworthiness using Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy helpers with the tasks that use them, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
