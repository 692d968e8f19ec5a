"""From raw documents to packed training sequences.

Each stage takes all documents that the stage before kept and returns them with the same columns; the last
returns where their tokens go.  Stages are written as Parquet and read back, so that none recomputes another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskledger.llm import jobs, language_id, mixing, packing, simhash, suffix_dedup
from taskledger.llm.staging import bound_batches, staged
from taskledger.sources.tables import read_table

# Documents whose most probable language is less probable than this are rejected.
LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is uncertain."""
    bound_batches(spark)
    model = language_id.train_language_model(docs, jobs.tokenizer_file("piece_bpe_32k.model"))
    rows = docs.select(F.struct("*").alias("doc"), language_id.identify_language("text", model).alias("found"))
    known = (F.col("found.lang") != language_id.UNDETERMINED) & (F.col("found.score") >= LANGUAGE_SCORE)
    return rows.where(known).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; of rows that share it, one."""
    bound_batches(spark)
    groups = simhash.near_duplicate_groups(docs, jobs.SIMHASH_WORDS, jobs.SIMHASH_DISTANCE)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    kept = docs.join(first, docs["doc_id"] == first["kept_id"], "left_semi")
    return kept.dropDuplicates(["doc_id"])


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each passage of 50 or more words only where it occurs first."""
    bound_batches(spark)
    kept = suffix_dedup.remove_repeats(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return mixing.mix_documents(docs, jobs.MIX_WEIGHTS, jobs.MIX_SHARE, jobs.MIX_REPEATS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in as few training sequences as possible."""
    bound_batches(spark)
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), jobs.SEQUENCE_TOKENS, jobs.END_TOKEN)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
