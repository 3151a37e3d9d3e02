"""Preparation of language-model training data: each module is one operator over DataFrames."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so these needn't have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
