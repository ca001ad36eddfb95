"""Text corpus preparation for language model training: cleaning, scoring, deduplication and mixing.

Every operator takes DataFrames and returns a DataFrame. Spark handles partitioning and shuffling; within each
task, texts and vectors are processed with NumPy in batches of bounded size.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
