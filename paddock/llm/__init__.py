"""Operators that prepare web pages, documents and conversations for language-model training."""

import sys

from pyspark import cloudpickle

# Python workers get this package's code with each task, so executors need not
# have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
