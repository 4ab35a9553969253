"""Text corpus preparation for LLM training: archives, extraction, filtering, deduplication and mixing.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy, PyArrow and xxhash installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
