"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation on a DataFrame of documents, conversations or
web captures. Functions that run inside Python workers are shipped by value,
so executors need Spark and numpy but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
