"""Operators that prepare text and vectors for training language models.

Each module holds one operator, which takes DataFrames and returns a DataFrame,
and a ``run_<name>(spark, folder)`` job that applies it to a whole table.

Functions that run on executors are sent there by value, so the executors need
the third-party packages but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
