"""Text preprocessing for LLM training: filtering, deduplication, scanning and tokenization.

Operators take a DataFrame of documents with an integer `doc_id` column and a `text` column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
