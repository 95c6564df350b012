"""Preparation of large text corpora for language-model training.

Every operator takes a DataFrame, reads only the columns it is told to and
returns its own columns beside the row's id, so other columns of the input
never clash with it.  Functions that run inside Python tasks are sent to the
workers by value: a cluster needs the libraries they use, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
