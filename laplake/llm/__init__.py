"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented
otherwise, every row is treated as a document, even if its id is null or duplicated; null text is
treated as empty; text is never truncated; empty input yields empty output; other columns pass
through; and output columns overwrite existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
