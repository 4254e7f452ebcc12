"""Corpus preprocessing for language-model training: extraction, filtering, deduplication and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
