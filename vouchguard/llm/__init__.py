"""Operators that turn a raw corpus into training data for language models. No other package imports this one.

Documents are DataFrames with the columns ``doc_id`` and ``text``. Unless documented otherwise, null text is
treated as an empty string, empty input produces empty output, and extra columns pass through unchanged.
A column added by an operator replaces any existing column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
