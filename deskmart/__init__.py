"""Customer-service warehouse, KPIs and search over manuals, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# The few functions that run in Python workers are pickled by value, so executors need NumPy, pandas
# and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
