"""keyloom: ingest, validate, shard and look up keyed organization records with Spark.

The library is a set of functions that take and return DataFrames.  Record
versions come in as CSV export lines, JSON envelope documents, protobuf
payloads or a decoded change feed; keyloom types them, keeps the latest
version per key, checks countries and industries against stored validation
lists, writes hash-sharded and versioned Parquet tables, exports interchange
files and answers single-key and bulk lookups.
"""

__version__ = "0.1.0"

import sys as _sys

try:  # Ship keyloom's Python helpers to executors with each task, by value.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, ValueError):
    pass
