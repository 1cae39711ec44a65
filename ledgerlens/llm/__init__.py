"""Prepare text for language model training: filtering, deduplication, mixing, sharding and archiving.

Operators are DataFrame transformations, and `ledgerlens.llm.jobs` applies each to a directory of tables. Unless
documented otherwise, an operator preserves all input rows and columns and adds its output columns, overwriting any
with the same name. Empty input produces an empty result. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
