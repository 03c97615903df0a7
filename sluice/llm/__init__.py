"""Operators that prepare text corpora and embeddings for model training.

Each module holds one operator; ``queries`` applies them to a folder of tables.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
