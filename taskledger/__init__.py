"""taskledger: Spark jobs for the data behind recurring database jobs.

Task definitions (as a table or as a folder of JSON documents), their change
feed and version history, the deployed job catalog, and the execution log are
all plain DataFrames.  Every operator is a function from DataFrames to a
DataFrame built from Spark SQL expressions, joins, aggregations and windows,
so Catalyst plans it and the work spreads over the cluster.  Only the sources,
sinks and streaming jobs touch storage.
"""

__version__ = "0.1.0"
