"""Operators that turn a text corpus into training data for language models.

Text operators take a DataFrame with an integer ``doc_id`` and a ``text`` column; vector operators
take an integer ``vec_id`` and an ``embedding``. Unless documented otherwise:

- Empty input produces an empty DataFrame with the usual output schema.
- Null text is treated as an empty string, and long text is never truncated.
- Rows with the same id and text count as one document, and each row receives that document's
  result. Rows that share only an id are distinct documents. Null ids sort last.
- Extra input columns may have any name. Columns added by an operator overwrite input columns of
  the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
