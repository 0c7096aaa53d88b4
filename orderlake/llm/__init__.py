"""Preparing text for language-model training: counting, sharding, filtering, deduplicating and packing documents."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions along, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
