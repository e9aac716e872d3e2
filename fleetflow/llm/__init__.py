"""Operators that turn crawled pages, documents and chats into language-model training data.

Each module contains one operator, the query that applies it to a folder of input tables and, where
the result is expressible in SQL, the DuckDB reference query used in tests.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
