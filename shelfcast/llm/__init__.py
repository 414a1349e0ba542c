"""Corpus preprocessing for LLM training: extraction, scoring, deduplication and tokenization.

A *documents* table has an integer ``doc_id`` column and a string ``text`` column. Both may contain
nulls or duplicates, and any other columns are passed through unchanged. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
