"""Operators that prepare a text corpus for training language models.

Most take a DataFrame with a ``text`` column and return it with additional columns. Existing columns
pass through, unless overwritten by an added column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
