"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, each operator reads the ``doc_id`` (integer) and ``text`` columns,
preserves every input row, and adds its results as columns. Other columns pass through unchanged,
unless an output column with the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
