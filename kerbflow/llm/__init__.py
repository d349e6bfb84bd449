"""Prepare text corpora for language model training: cleaning, deduplication, tagging and mixing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and return
it with result columns added. All follow these rules and document any additional behaviour:

* Null text is treated as empty, and long texts are never truncated.
* Rows with the same ``doc_id`` and ``text`` get the same result. IDs may be null or duplicated.
* Result columns overwrite input columns of the same name. All other columns pass through.
* Empty input produces an empty DataFrame whose schema includes the result columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
