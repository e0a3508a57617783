"""NumPy kernels that run on executors, one partition at a time.

Spark partitions the input and aggregates the partial results. The package is pickled by value, so
executors need NumPy and PyArrow but not this library. To keep it that way, these modules must
import only constants from the library's other packages.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
