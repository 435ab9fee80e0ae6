"""Text corpus preprocessing for language-model training.

The operators take *documents*: rows with an integer identifier ``doc_id`` and a ``text`` column.
Each module ends with a function that takes ``(spark, data_dir)`` and runs its operator with
production settings on a dataset directory. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
