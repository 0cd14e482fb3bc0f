"""tidemark: event analytics on Spark.

Batch and streaming jobs over clickstreams, web logs, ad clicks, logins,
orders, payment receipts and water-level sensors.  Operators are plain
functions from DataFrame to DataFrame; ready-made jobs live in
``tidemark.plans`` and take ``(spark, base_dir)``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions and classes of this package that run inside Python workers
# (grouped maps, table functions, stateful processors) are shipped by value,
# so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
