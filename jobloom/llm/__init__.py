"""Operators that turn a text corpus into training data for language models.

The rest of the library does not depend on this package. Operators that add columns preserve all input rows and
columns, but overwrite any input column that has the same name as an added one.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its batch code ships with each task and executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
