"""Operators for preparing text corpora as training data.

Each module holds one operator as a function over DataFrames.  Functions that
run in Python workers travel by value, so executors need numpy, pyarrow and
the tokenizers library but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
