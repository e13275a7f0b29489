"""Corpus preprocessing for language model training: filtering, deduplication, scoring and tokenization.

Nothing else in the library imports this package. Its code is pickled by value with each job, so executors
need NumPy, pandas, PyArrow, regex, xxhash and tokenizers installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
