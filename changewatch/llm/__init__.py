"""Prepare text corpora for language model training.

Unless documented otherwise, operators take DataFrames with ``doc_id`` and ``text`` columns.
Other columns, regardless of name, are either dropped or passed through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
