"""Operators that prepare text for training language models: filters, de-duplication, counts, mixing.

Functions of this package travel to Spark's Python workers with the job, so executors need
no installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
