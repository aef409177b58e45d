"""Operators that turn a corpus of documents into training data for language models.

A documents table must have an integer `doc_id` and a `text` column. Additional columns may have any
name. Nothing else in footfall depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
