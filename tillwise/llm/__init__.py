"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

The package is pickled by value and shipped with tasks, so executors only need its dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
