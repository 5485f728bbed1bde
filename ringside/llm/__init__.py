"""Operators for preparing language-model training data.

Each module holds one operator over DataFrames; ``queries`` applies them to the
standard tables.  Functions that run inside Python tasks are pickled by value,
so executors need no install of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
