"""Prepare, train, score and evaluate genuine-or-fake news classifiers on Spark."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
