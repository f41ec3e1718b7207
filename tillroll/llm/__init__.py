"""Corpus preprocessing for language model training.

Text operators expect an integer ``doc_id`` and a ``text`` column, and handle edge cases consistently:

- Null text is treated as an empty string, and text is always processed in full.
- Ties between documents are broken by the smallest id, with null ids sorting last.
- Rows with the same id and text are treated as one document, and each gets that document's result.
  Rows with the same id but different text are distinct documents, and neither precedes the other.
- Other columns may have any name. Columns added by an operator overwrite input columns of the
  same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with the tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
