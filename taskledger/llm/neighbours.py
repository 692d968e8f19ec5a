"""Nearest neighbours by an adaptive dimension scan over clustered lists."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskledger.llm.staging import staged

# Vectors on which the clusters and the number of lists to probe are fitted; all vectors are indexed.
SAMPLE = 10_000
# Share of the sample's true neighbours that the probed lists must hold.
COVERAGE = 0.98
# Columns whose distances are summed before candidates are tested again, and the test's strictness (Gao & Long).
COLUMN_BLOCK, STRICTNESS = 32, 2.1
# Vectors of one list, and queries, that meet in one task; queries that are compared, and pairs that are measured, at once.
SLICE, QUERY_SLICE = 8192, 4096
QUERIES_AT_ONCE, PAIRS_AT_ONCE = 128, 50_000
ROUNDING = 1e-13


@dataclass(frozen=True)
class Lists:
    """Cluster centres, a random rotation, and how many lists each query probes."""

    centres: np.ndarray
    rotation: np.ndarray
    probes: int


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T


def fit_lists(sample: np.ndarray, total: int, neighbours: int, seed: int = 5) -> Lists:
    """Cluster ``sample`` into a quarter of the root of ``total`` lists, and find how many of them a query must probe.

    The probes are the fewest lists, nearest centres first, that hold ``COVERAGE`` of the true neighbours of
    some sample vectors.
    """
    random = np.random.default_rng(seed)
    size = min(len(sample), max(1, round(total ** 0.5 / 4)))
    centres = sample[random.choice(len(sample), size, replace=False)]
    for _ in range(10):
        nearest = _distances(sample, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        counts = np.bincount(nearest, minlength=size)[:, None]
        centres = np.where(counts, sums / np.maximum(counts, 1), centres)
    rotation = np.linalg.qr(random.standard_normal((sample.shape[1],) * 2))[0]
    probe = random.choice(len(sample), min(len(sample), 300), replace=False)
    apart = _distances(sample[probe], sample)
    apart[np.arange(len(probe)), probe] = np.inf
    wanted = _distances(sample, centres).argmin(1)[np.argsort(apart, 1)[:, :min(neighbours, max(1, len(sample) - 1))]]
    order = np.argsort(np.argsort(_distances(sample[probe], centres), 1), 1)
    needed = np.sort(np.take_along_axis(order, wanted, 1).ravel())
    return Lists(centres, rotation, int(needed[int(np.ceil(COVERAGE * len(needed))) - 1]) + 1)


def scan(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray, rotated: np.ndarray, turned: np.ndarray,
         neighbours: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``neighbours`` nearest of ``vectors`` to each of ``queries``, its own row left out: query ids, ids, distances.

    Squared distances of all queries grow by one block of rotated columns at a time, each a matrix product.  The
    partial distance estimates the whole one, so a candidate is abandoned as soon as a test shows for every query
    that it lies beyond the nearest found so far.  What is left near enough is measured on the vectors themselves.
    """
    first, width, left = 4 * neighbours, queries.shape[1], np.arange(len(ids))
    # More than rounding can change in a squared distance made from products.
    doubt = ROUNDING * ((queries ** 2).sum(1)[:, None] + (vectors ** 2).sum(1).max())

    def limit(apart: np.ndarray, ids: np.ndarray) -> np.ndarray:
        apart = np.where(own[:, None] == ids, np.inf, apart)
        last = min(neighbours, len(ids)) - 1
        return np.partition(apart, last, 1)[:, last:last + 1] + 2 * doubt

    found = limit(_distances(queries, vectors[:first]), ids[:first])
    partial = np.zeros((len(queries), len(ids)))
    for at in range(0, width, COLUMN_BLOCK):
        end = min(width, at + COLUMN_BLOCK)
        partial += _distances(turned[:, at:end], rotated[left, at:end])
        if end < width:
            gone = (partial > found * (end / width * (1 + STRICTNESS / end ** 0.5) ** 2)).all(0) & (left >= first)
            if gone.any():
                left, partial = left[~gone], partial[:, ~gone]
    query, near = np.nonzero(~(partial > limit(partial, ids[left])) & (own[:, None] != ids[left]))
    near, apart = left[near], np.zeros(len(near))
    for at in range(0, len(near), PAIRS_AT_ONCE):
        some = slice(at, at + PAIRS_AT_ONCE)
        apart[some] = np.sqrt(((vectors[near[some]] - queries[query[some]]) ** 2).sum(1))
    order = np.lexsort((ids[near], apart, query))
    best = order[np.arange(len(order)) - np.searchsorted(query, query) < neighbours]
    return own[query[best]], ids[near[best]], apart[best]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 10) -> DataFrame:
    """The nearest ``vectors`` to each of ``queries``, both with ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance in double precision;
    ties go to the smaller id.  A query's own id is no candidate.  Vectors that are null, zero, of another length
    than most or that hold null or non-finite values take no part.  Every vector is indexed; which lists are
    probed follows from a sample, so a few neighbours may be missed; a query whose lists hold too few vectors is
    searched again in all lists.  Lists are cut into slices, so that one that holds many equal vectors is searched by
    many tasks.
    """
    parts = F.col("embedding")
    sound = (F.coalesce(F.size(parts), F.lit(0)) > 0) & F.forall(
        parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0)
    usable = vectors.where(sound).select(F.col("vec_id").cast("long"), parts.cast("array<double>").alias("embedding"))
    lengths = {row[0]: row[1] for row in usable.groupBy(F.size(parts)).count().collect()}
    result = "query_id long, rank int, vec_id long, score double"
    if not lengths:
        return vectors.sparkSession.createDataFrame([], result)
    length = max(lengths, key=lambda n: (lengths[n], n))
    usable, total = usable.where(F.size(parts) == length), lengths[length]
    sample = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) <= F.lit(SAMPLE / total) * (1 << 20))
    drawn = np.array([row[0] for row in sample.select("embedding").collect()] or [usable.first()["embedding"]])
    lists = fit_lists(drawn, total, neighbours)
    asked = (queries.where(sound & (F.size(parts) == length))
             .select(F.col("vec_id").cast("long"), parts.cast("array<double>").alias("embedding")))

    def nearest_lists(probes: int):
        def assign(batches):
            for batch in batches:
                near = _distances(np.stack(batch["embedding"]), lists.centres).argsort(1)[:, :probes]
                yield batch.assign(lists=list(near.astype(np.int32)))
        return assign

    schema = "vec_id long, embedding array<double>, lists array<int>"
    indexed = staged(usable.mapInPandas(nearest_lists(1), schema).withColumn("list", F.col("lists")[0]).drop("lists"),
                     "vector-lists")
    asked = staged(asked.mapInPandas(nearest_lists(lists.probes), schema), "vector-queries")
    slices = indexed.groupBy("list").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("slices"))

    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(queries):
            ids, stored = candidates["vec_id"].to_numpy(), np.stack(candidates["embedding"])
            own, asked = queries["vec_id"].to_numpy(), np.stack(queries["embedding"])
            rotated, turned = stored @ lists.rotation, asked @ lists.rotation
            for at in range(0, len(own), QUERIES_AT_ONCE):
                some = slice(at, at + QUERIES_AT_ONCE)
                found.append(scan(asked[some], own[some], ids, stored, rotated, turned[some], neighbours))
        columns = zip(*found) if found else [[np.zeros(0)]] * 3
        return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, columns))))

    def searched(asked: DataFrame, count: int) -> DataFrame:
        query_slices = count // QUERY_SLICE + 1
        left = (indexed.join(slices, "list").withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.col("slices")).cast("int"))
                .select("vec_id", "embedding", "list", "slice",
                        F.explode(F.sequence(F.lit(0), F.lit(query_slices - 1))).alias("part")))
        right = (asked.select("vec_id", "embedding", F.explode("lists").alias("list"),
                              F.pmod(F.xxhash64("vec_id"), F.lit(query_slices)).cast("int").alias("part"))
                 .join(slices, "list").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
                 .drop("slices"))
        keys = ["list", "slice", "part"]
        return (left.groupBy(*keys).cogroup(right.groupBy(*keys))
                .applyInPandas(search, "query_id long, vec_id long, score double"))

    near = searched(asked, asked.count())
    if lists.probes < len(lists.centres):
        near = staged(near, "vector-neighbours")
        filled = near.groupBy(F.col("query_id").alias("vec_id")).count().where(F.col("count") >= neighbours)
        short = staged(asked.join(filled, "vec_id", "left_anti").select(
            "vec_id", "embedding", F.sequence(F.lit(0), F.lit(len(lists.centres) - 1)).alias("lists")), "vector-queries")
        if count := short.count():
            near = (near.join(short.select(F.col("vec_id").alias("query_id")).distinct(), "query_id", "left_anti")
                    .unionByName(searched(short, count)))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
