"""Operators that turn a corpus of documents into training data for a language model.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators that return documents
preserve all other columns, except that an added column overwrites an existing one with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
