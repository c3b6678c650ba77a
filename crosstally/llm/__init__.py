"""Operators that prepare a text corpus for training a language model.

They take DataFrames with ``doc_id`` and ``text`` columns. Operators that add columns overwrite existing columns of
the same name and preserve the rest. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
