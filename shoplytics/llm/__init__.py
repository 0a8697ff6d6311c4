"""Operators that prepare text and embedding corpora for training language models.

Each module holds one operator as functions of DataFrames; ``queries``
applies them to the stored tables.  Functions that run in Python workers
travel to the executors by value, so workers need only numpy, pandas,
pyarrow, regex and xxhash, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
