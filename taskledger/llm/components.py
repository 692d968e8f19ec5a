"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskledger.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: ``node``, ``root``, for edges of two long columns.

    Alternates large-star and small-star steps (Kiveris et al.), which end in one star per component after
    about as many rounds as the logarithm of its size.  Each round is written to the shared folder.  Nodes
    without an edge to another node are not returned.
    """
    a, b = edges.columns
    stars = staged(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                   .where("node > root").distinct(), "components")
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("node").alias("root"), F.col("root").alias("node")))
        lowest = staged(both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low")), "components")
        large = (both.where("root > node").join(lowest, "node")
                 .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        large = staged(large, "components")
        lowest = staged(large.groupBy("node").agg(F.min("root").alias("low")), "components")
        small = (large.join(lowest, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                                           F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("e"))
                 .select("e.*").where("node > root").distinct())
        stars = staged(small, "components")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars
        seen = state
