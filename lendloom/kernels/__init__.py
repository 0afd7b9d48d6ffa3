"""Kernels that process Arrow batches on executors.

They import nothing else from the library and are pickled by value, so executors need NumPy and
PyArrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
