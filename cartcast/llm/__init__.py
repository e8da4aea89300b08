"""Operators that prepare text corpora for training language models.

All operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as an empty string. Texts are processed whole, so task memory scales with the longest one.
- ``doc_id`` identifies a document, and rows with the same ID are duplicates.
- Row-level scoring operators return one row per input row, even when ``doc_id`` is null.
  Cross-document operators drop rows with a null ``doc_id``.
- Other columns are neither read nor returned, regardless of name. Filters pass them through unchanged.
- Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
