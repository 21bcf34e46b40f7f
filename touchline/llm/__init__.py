"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their code, so Python workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
