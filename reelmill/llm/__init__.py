"""Operators that prepare a corpus of documents for training language models.

Documents are rows with a numeric `doc_id` and a `text`. Operators that return documents preserve
all other columns, except that a result column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
