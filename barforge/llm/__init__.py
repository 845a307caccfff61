"""Operators for preparing training data for language models.

Each module holds one operator as functions from DataFrame to DataFrame;
``queries`` applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions with their code, so executors need no copy of it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
