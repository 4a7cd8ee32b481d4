"""Preparation of language-model training data: cleaning, deduplication, search and packing.

Functions of this package that run inside tasks travel with the job, so
executors need numpy and pyarrow but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
