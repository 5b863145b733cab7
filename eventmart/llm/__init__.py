"""Prepare text corpora for training language models: filter, deduplicate, scan, score, tokenize.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
