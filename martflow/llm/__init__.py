"""Preparation of text corpora for language-model training: quality, duplicates, leaks, secrets, mixing.

Functions of this package that run inside Spark tasks are shipped with the task,
so executors need NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
