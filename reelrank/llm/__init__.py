"""Prepare text corpora for language-model training: filter, deduplicate, scan, count and pack.

Operators read the ``doc_id`` and ``text`` columns and leave all others untouched, regardless of
name. Null text is treated as empty. Spans are 0-based, end-exclusive code point offsets.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
