"""Operators that turn a corpus of documents into training data for language models.

They take DataFrames with the columns `doc_id`, `text` and `source`, or `vec_id` and `embedding`, or `url`. Other
columns may have any name. Operators that pass input columns through overwrite any whose names collide with their own.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
