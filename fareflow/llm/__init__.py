"""Operators that prepare text corpora for training language models.

Every module holds one operator (a function of DataFrames) and a ``*_job(spark, data_dir)``
function that applies it to whole tables. Nothing else in the library imports this package.
Code that runs in Python workers is sent to them by value, so executors need no installed copy.
"""

import sys

from fareflow.session import ship_with_functions

ship_with_functions(sys.modules[__name__])
