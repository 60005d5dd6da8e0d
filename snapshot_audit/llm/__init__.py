"""Operators that turn a document corpus into language-model training data.

Each module holds one operator and, beside it, a ``run_*`` function that
reads the corpus tables of one folder and returns the operator's report.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their own code, so that only the machine
# that plans a job needs this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
