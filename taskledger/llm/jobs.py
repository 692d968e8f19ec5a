"""Each operation of this package applied to the stored tables below a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskledger.llm import (html_text, importance, language_id, language_model, mixing, neighbours, packing, prefix_trie,
                            sharding, simhash, suffix_dedup, toxicity)
from taskledger.llm.staging import staged
from taskledger.sources.tables import read_table

# Words per shingle and differing bits of near-duplicate documents.
SIMHASH_WORDS, SIMHASH_DISTANCE = 3, 2
# Weights of the sources in code-point order, repeating; the mix's size; how often a source may be repeated.
MIX_WEIGHTS, MIX_SHARE, MIX_REPEATS = (3, 1, 2), 1.5, 2
SEQUENCE_TOKENS, END_TOKEN = 4096, 1
SHARDS, ROW_OVERHEAD = 24, 8
# Conversations in groups of so many share the opening of the group's first; a text with this score counts as toxic.
SHARED_BY, TOXIC_SCORE = 20, 0.3


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(divisor: int):
    """Stable assignment of documents to folds by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def find_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with passages of 50 or more words that also occur elsewhere, and which of them to remove."""
    return suffix_dedup.repeated_passages(read_table(spark, sf_dir, "documents")).drop("row")


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every text under a model of six sevenths of the documents, to find unusual text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = language_model.train(docs.where(_remainder(7) != 2).select("text"))
    return language_model.score_documents(docs, model).select(
        "doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates that it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, sf_dir, "documents"), SIMHASH_WORDS, SIMHASH_DISTANCE)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences of fixed length."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                                  SEQUENCE_TOKENS, END_TOKEN)


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes, repeats counted."""
    sizes = staged(read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", mixing.word_count("text").alias("size")), "mix-sizes")
    taken = mixing.copies_taken(sizes, mixing.mixing_plan(sizes, MIX_WEIGHTS, MIX_SHARE, MIX_REPEATS))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth vector."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def extract_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    pages = read_table(spark, sf_dir, "pages")
    weights = html_text.train_block_classifier(pages)
    return (pages.select("page_id", "url", html_text.extract_main_text("html", weights).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    model = language_id.train_language_model(docs.where(_remainder(5) != 0), tokenizer_file("piece_bpe_32k.model"))
    found = docs.select("doc_id", language_id.identify_language("text", model).alias("found"))
    return found.select("doc_id", (_remainder(5) == 0).alias("held_out"), F.col("found.lang").alias("lang_pred"),
                        "found.score")


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shards of near-equal bytes for all documents, in the order of their ids."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.balanced_shards(rows, "size", ["doc_id"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def index_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The trie of all conversations' common beginnings, to find what a prefix cache would save.

    As in a service that reuses prompts, up to three opening turns come from the first conversation of the group.
    """
    conv_id = F.col("conv_id")
    return prefix_trie.prefix_trie(read_table(spark, sf_dir, "conversations"), conv_id - conv_id % SHARED_BY,
                                   F.crc32(conv_id.cast("string").cast("binary")) % 4)


def resample_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that they resemble the benchmark's texts."""
    return importance.resample_by_importance(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from three quarters of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity_model(docs, read_table(spark, sf_dir, "labels").where(_remainder(4) != 2))
    return docs.select("doc_id", (_remainder(4) == 2).alias("held_out"), toxicity.toxicity("text", model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
