"""Operators that prepare a text corpus for training language models.

Each takes DataFrames and reads only the columns listed in its docstring, so other columns never collide
with its own. `queries` applies them to a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the array code by value with each job, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
