"""Contiguous shards of near-equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskledger.llm.staging import shuffle_partitions, staged


def balanced_shards(rows: DataFrame, size: str, order_by: list[str], shards: int) -> DataFrame:
    """Cut ``rows``, in the order of ``order_by``, into ``shards`` contiguous shards of near-equal total ``size``.

    Returns the columns of ``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place in its
    shard, gapless from 0); input columns with these names are replaced.

    The rows are range-partitioned and each partition's total is computed once.  The running sum of these few
    totals gives every partition its global starting byte, so each row's global position follows from a sum
    within its own partition.  A row belongs to the shard that holds its middle byte, so a shard misses its
    equal target by half a row at either end.

    A null ``size`` counts as 0.  Rows with equal order keys, nulls included, are told apart by their place in
    the input, so they are spread and numbered like any others.  An empty input gives an empty result.
    """
    partitions = shuffle_partitions(rows)
    keys = [F.col(f"row.{name}") for name in order_by]
    sized = staged(rows.select(F.struct("*").alias("row"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("n"),
                               F.monotonically_increasing_id().alias("place")), "shard-sizes")
    ranged = staged(sized.repartitionByRange(partitions, *keys, "place").withColumn("part", F.spark_partition_id()),
                    "shard-ranges")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = (ranged.groupBy("part").agg(F.sum("n").alias("bytes"), F.count("*").alias("rows"))
              .select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
                      F.sum("bytes").over(everything).alias("total")))
    within = Window.partitionBy("part").orderBy(*keys, "place").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("n").over(within) - F.col("n") / 2
    placed = (ranged.join(totals, "part")
              .withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / F.greatest("total", F.lit(1))))
                          .cast("int"))
              .withColumn("number", F.col("rows_before") + F.count("*").over(within)))
    firsts = placed.groupBy("shard").agg(F.min("number").alias("first"))
    kept = [F.col(f"row.`{name}`").alias(name) for name in rows.columns if name not in ("shard", "slot")]
    return placed.join(firsts, "shard").select(*kept, "shard", (F.col("number") - F.col("first")).alias("slot"))
