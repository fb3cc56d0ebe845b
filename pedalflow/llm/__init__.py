"""Corpus preparation for language-model training data.

Each module holds one operator on DataFrames of texts, web pages or chats,
and a job of ``(spark, tables_dir)`` that applies it to a stored table.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run inside tasks; shipping them by value frees
# executors from having the library on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
