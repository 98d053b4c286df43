"""Cluster analysis of labelled feature vectors on Spark."""

import sys

from pyspark import cloudpickle

# Serialize the numeric helpers with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
