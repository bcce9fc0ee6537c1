"""churnwise: subscriber-retention analytics on Spark.

Cleans and profiles raw subscriber exports, derives value, service and risk
features, encodes and splits the rows, trains and tunes class-weighted
boosted-tree churn models, evaluates stored and live scores exactly, and
scores tables, request logs and landing streams.  Everything is expressed as
Spark DataFrame / MLlib / Structured Streaming work, so it runs unchanged from
``local[*]`` to a large cluster.
"""

__version__ = "0.1.0"
