"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskledger.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
# Equal-width classes of the ranking value, summed before any document is ranked singly.
RANK_CLASSES = 4096
# A document of so many words is half as much preferred as a very long one; fragments teach a model little.
HALF_PREFERRED = 100


def word_count(text: str) -> Column:
    """Words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target size of each source: ``source``, ``source_size``, ``target``.

    Sources in code-point order (null last) take ``weights`` in turn, repeating, and share ``share`` times the
    total size by weight.  No source gets more than ``most`` times its own size; what it cannot take is shared
    again among the others.  That is the common level at which the capped sources, those with the least
    room per weight, and the rest together use up the budget.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    fuller, everything = (by_room.rowsBetween(Window.unboundedPreceding, -1),
                          Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    level = ((F.col("budget") - F.coalesce(F.sum("cap").over(fuller), F.lit(0.0)))
             / (F.col("all_weights") - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))))
    levels = (sources
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * F.lit(float(most)))
              .withColumn("room", F.col("cap") / F.col("weight"))
              .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
              .withColumn("all_weights", F.sum("weight").over(everything))
              .withColumn("level", level)
              .withColumn("common", F.min(F.when(F.col("room") > F.col("level"), F.struct("room", "level")))
                          .over(everything)["level"]))
    return levels.select(*sources.columns,
                         F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))).alias("target"))


def _preference() -> Column:
    """Preference for a document by its ``size``, from 0 to 1000; whole numbers add up alike in any order."""
    return F.floor(F.col("size") * 1000 / (F.col("size") + HALF_PREFERRED))


def _inclusion() -> Column:
    """Probability of one copy more of a document.

    It leans from the source's ``fraction`` towards preferred documents, as far as 0 and 1 allow.  As preferences
    are measured from their mean per word, the expected words of the source stay the same.
    """
    lean = F.least(F.col("fraction"), 1 - F.col("fraction")) * (_preference() - F.col("mean_preference")) / 1000
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("fraction") + lean))


def _rank(seed: int) -> Column:
    """Random odds over inclusion odds, mapped from (0, infinity) to (0, 1) without changing the order, then the id."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 12) + 0.5) / F.lit(float(1 << 52))
    against, chance = u * (1 - _inclusion()), _inclusion() * (1 - u)
    return F.struct((against / (against + chance)).alias("r"), "doc_id")


def mixing_plan(sizes: DataFrame, weights: Sequence[float], share: float, most: float, seed: int = 0) -> DataFrame:
    """How often each source's documents are taken, from ``sizes`` (``doc_id``, ``source``, ``size``).

    One row per source: ``source``, ``source_size``, ``target``, ``copies`` (whole copies of every document),
    ``fraction`` (the mean inclusion probability of one copy more), ``mean_preference`` and ``last``, the rank up
    to which documents get that copy.  The sample has a fixed size in words: in rank order it ends where the source's sum comes
    nearest to its target.  Sums per class of the rank find the class where that happens, and only its
    documents are ranked singly, so no source passes through one task.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        (F.sum(F.col("size") * _preference()) / F.greatest(F.sum("size"), F.lit(1))).alias("mean_preference"))
    rate = F.col("target") / F.greatest("source_size", F.lit(1))
    plan = staged(source_targets(sources, weights, share, most)
                  .withColumn("copies", F.floor(rate).cast("int")).withColumn("fraction", rate - F.floor(rate))
                  .withColumn("wanted", F.col("target") - F.col("copies") * F.col("source_size")), "mix-targets")
    ranked = (_with_plan(sizes.select("doc_id", "source", "size"), plan.select("source", "fraction", "mean_preference", "wanted"))
              .withColumn("rank", _rank(seed))
              .withColumn("class", F.floor(F.col("rank.r") * RANK_CLASSES).cast("int")))
    so_far = Window.partitionBy("source").orderBy("class").rowsBetween(Window.unboundedPreceding, -1)
    classes = (ranked.groupBy("source", "class").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"),
                                                     F.max("rank").alias("class_last"))
               .withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0))))
    whole = (classes.where("before + words <= wanted").groupBy("source").agg(F.max("class_last").alias("last")))
    split = classes.where("before <= wanted and before + words > wanted").select(
        F.col("source").alias("s"), F.col("class").alias("c"), "before")
    within = Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    singly = (ranked.join(split, F.col("source").eqNullSafe(F.col("s")) & (F.col("class") == F.col("c")))
              .withColumn("middle", F.col("before") + F.sum("size").over(within) - F.col("size") / 2)
              .where("middle <= wanted").groupBy("source").agg(F.max("rank").alias("last")))
    last = whole.unionByName(singly).groupBy("source").agg(F.max("last").alias("last"))
    return staged(_with_plan(plan.drop("wanted"), last), "mix-plan")


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "plan_source")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")), "left").drop("plan_source")


def copies_taken(rows: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """``rows`` (with ``doc_id``, ``source`` and ``size``) and the plan's columns, with ``times``: copies that the mix takes."""
    one_more = _rank(seed) <= F.col("last")
    return _with_plan(rows, plan).withColumn(
        "times", F.col("copies") + F.coalesce(one_more & (F.col("fraction") > 0), F.lit(False)).cast("int"))


def mix_documents(docs: DataFrame, weights: Sequence[float], share: float, most: float, seed: int = 0) -> DataFrame:
    """The mixed corpus: the rows of ``docs`` (``doc_id``, ``source``, ``text``), each as often as the mix takes it.

    Every document of a source gets the same whole copies.  One copy more goes to a sample that prefers longer
    documents.  Reruns over the same rows agree.  A null source is a source of its own, and a null text has size 0.
    Rows that share id, source and size are all taken equally often.  All columns are returned unchanged, whatever their names.
    """
    plan = mixing_plan(staged(docs.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes"),
                       weights, share, most, seed)
    rows = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct("*").alias("document"))
    return (copies_taken(rows, plan, seed).where("times > 0")
            .select("document", F.explode(F.sequence(F.lit(1), "times"))).select("document.*"))
