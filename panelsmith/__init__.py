"""Marker panels and one-vs-rest tumour classifiers from proteomics cohorts, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors need NumPy and
# PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
