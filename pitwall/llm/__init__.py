"""Training-data operators: deduplication, mixing, packing, sharding, filtering and de-identification.

Every operator takes and returns DataFrames. Heavy text work runs inside
tasks on Arrow batches; grouping, counting and joining are Spark's.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Task functions travel by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
