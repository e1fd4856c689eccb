"""Text preprocessing for language model training: filtering, deduplication, formatting, packing and search.

Every operator takes DataFrames and returns a DataFrame. Operators that evaluate rows add their result columns to the
input, overwriting columns of the same name and preserving the rest. `queries` applies each operator to corpus tables.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
