"""Preparation of text corpora for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Tasks get the functions themselves, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
