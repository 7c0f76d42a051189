"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames of documents
(``doc_id, text, lang, source, n_chars``); ``jobs`` applies them to stored tables.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the jobs that use them: executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
