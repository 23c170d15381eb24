"""shelfscope: product-listing analytics on Spark.

Turns ranked listing feeds, product pages, reviews and competitor searches
into a clean catalog and the statistics, rankings and models built on it.
Every operator takes and returns Spark DataFrames.
"""

import sys

__version__ = "0.1.0"

# Python functions run by Spark tasks (page extraction, p-values) are shipped
# with the tasks by value, so executors need not have the package installed.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
