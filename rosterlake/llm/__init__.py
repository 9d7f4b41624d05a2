"""Text corpus preprocessing for language model training.

The operators take DataFrames of documents with `doc_id` and `text` columns. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
