"""Prepare text corpora for language-model training: archive, extract, filter, deduplicate and mix.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each job and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
