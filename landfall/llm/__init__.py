"""Prepare a text corpus for language model training: filter, deduplicate, search, encode, pack.

The rest of the library does not depend on this package. Its array routines are pickled by value
with the tasks that call them, so executors need only the third-party dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
