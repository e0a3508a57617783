"""Text preprocessing for language model training: filtering, deduplication, scoring and packing.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Unless documented otherwise, operators handle edge cases as follows:

- Null text is treated as an empty string, and text is never truncated.
- Ties between documents are broken by the lowest ``doc_id``. Null ids sort last, and rows with the
  same id are ordered by text hash.
- Rows with the same id and text are treated as one document and all receive the same result.
- Empty input produces an empty DataFrame with the usual output schema.
- Operators that return their input rows pass extra columns through. A result column overwrites any
  input column of the same name.

The package is pickled by value, so executors only need its third-party dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
