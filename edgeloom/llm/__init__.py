"""Operators that prepare text corpora for training language models.

There are two kinds. *Reports* return a row's id and their results, and ignore every other column. *Filters* and
*rewrites* return their input columns. Extra input columns therefore never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
