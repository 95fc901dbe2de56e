"""Operators that prepare text corpora for training language models.

Task functions of this package are serialised by value, so executors need NumPy, pandas and
PyArrow but not this package on their import path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
