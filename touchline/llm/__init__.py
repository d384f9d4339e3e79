"""Text corpus preprocessing for language model training.

The operators take a DataFrame with a text column and return it with additional columns. They share
the following conventions; operator-specific behaviour is described in each docstring:

- Null text is treated as empty, and text is never truncated.
- All input rows are preserved, including duplicates, unless the function name contains ``drop``.
- Other columns pass through. An output column overwrites any input column of the same name.
- Empty input produces an empty DataFrame with the usual output schema.
- Results are independent of row order and partitioning.

Nothing else in the library imports this package. Executor-side functions are pickled by value, so
executors need NumPy, pandas and PyArrow but no installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
