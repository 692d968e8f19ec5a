"""Jobs over a stored scheduler database export.

Each job function takes ``(spark, base_dir)``: the folder holding one parquet
dataset per table (``tasks.parquet``, ``executions.parquet``, ...).  It reads
the tables it needs, applies the operators with the installation's parameters
(see ``params``), and returns a DataFrame.  Jobs that write (sinks, syncs,
streams) stage their output in a fresh folder below ``spark.checkpoint.dir``.

Some jobs carry a DuckDB reference query (``*_SQL``) that states the same
result over the same tables; the tests compare the two.
"""
