"""LLM training data preparation: text extraction, scanning, deduplication and mixing.

Operators take and return DataFrames. Each selects only the columns it needs, so extra input columns
never collide with its own. ``jobs`` applies the operators to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
