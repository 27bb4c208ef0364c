"""Text corpus preparation for LLM training: filtering, deduplication, mixing and sharding.

Documents are rows with ``doc_id`` and ``text``, and pages are rows with ``url``. Unless documented
otherwise, operators preserve all input rows (including duplicates) and columns, output columns
overwrite input columns of the same name, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
