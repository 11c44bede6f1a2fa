"""Text preprocessing for language model training: filtering, deduplication, scoring and encoding.

Operators take a DataFrame with an integer `doc_id` column and a `text` column. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
