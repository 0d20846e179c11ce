"""Operators that prepare text, conversations and embeddings for training language models.

Nothing else in the library imports this package. Its task code is pickled by value and shipped with each job,
so executors only need the third-party dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
