"""Operators that turn a corpus of documents into training data for language models.

Nothing else in Tripyard imports this package. Its operators share these conventions:

- Documents are rows with an integer ``doc_id`` and a ``text`` column. Null text is treated as an empty string.
- Token ids are packed into one binary value per document as little-endian unsigned 32-bit integers.
- Operators that add columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that tasks call by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
