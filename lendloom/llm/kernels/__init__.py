"""Kernels that process bounded-size Arrow batches on executors.

They import nothing from the rest of the library and are pickled by value, so executors do not need
this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
