"""Operators for preparing language-model training data.

Each module holds one operator with a general interface; :mod:`queries` applies
them to whole tables.  Nothing else in the library imports this package.

Functions that run in Python workers are shipped with their code, so executors
need numpy, pyarrow, pandas and tokenizers but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
