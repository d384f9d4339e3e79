"""Matrix kernels that run on executors.

Spark partitions and shuffles the points; these functions process one Arrow batch or one bounded
group at a time. The package imports nothing from the rest of the library and is pickled by value,
so executors need NumPy and PyArrow but no installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
