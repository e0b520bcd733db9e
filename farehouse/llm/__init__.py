"""Prepare text for training language models: clean, deduplicate, label, tokenize and store it.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Spark handles
partitioning, shuffles and joins; within a task, NumPy and Arrow process batches of a few megabytes.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
