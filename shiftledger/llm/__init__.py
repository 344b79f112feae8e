"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Documents are rows with ``doc_id`` and
``text``; see ``documents`` for how all operators handle nulls, duplicate rows and extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
