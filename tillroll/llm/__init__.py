"""Operators that prepare text corpora for language-model training, and their queries."""

import sys

from pyspark import cloudpickle

# functions that run in tasks travel with the job, so executors need no copy of this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])
