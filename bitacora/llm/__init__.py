"""Text corpus preparation for language model training: cleaning, deduplication, scoring, mixing and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Those named ``with_...`` preserve all rows and
columns and add new columns, replacing any with the same name. Other operators document their output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
