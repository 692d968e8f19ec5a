"""MinHash fingerprints of documents and near-duplicate search by their bands."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from taskledger.llm.staging import staged
from taskledger.llm.word_hashes import hashed_words, shingle_hashes

PERMUTATIONS = 128
# Bands of four values miss fewer than one in ten million pairs of similarity 0.8.
BANDS = 32
SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Shingles permuted at once.
BLOCK = 4096
_RANDOM = np.random.default_rng(11)
FACTORS = _RANDOM.integers(0, 1 << 32, PERMUTATIONS, np.uint32) | np.uint32(1)
SHIFTS = _RANDOM.integers(0, 1 << 32, PERMUTATIONS, np.uint32)


def signature(words: np.ndarray) -> np.ndarray:
    """Low byte of the smallest value that each permutation gives to the word shingles (b-bit minwise hashing)."""
    lowest = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    shingles = (shingle_hashes(words, SHINGLE_WORDS) >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(shingles), BLOCK):
        np.minimum(lowest, (shingles[at:at + BLOCK, None] * FACTORS + SHIFTS).min(0), out=lowest)
    return lowest.astype(np.uint8)


@pandas_udf(StringType())
def _fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([signature(chunk.hashes[low:high]).tobytes().hex()
                         for chunk in hashed_words(pa.array(texts, pa.large_string()))
                         for low, high in zip(chunk.bounds[:-1], chunk.bounds[1:])], dtype="object")


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column: one byte per permutation, in hexadecimal.

    Equal texts have equal fingerprints.  Texts of fewer than five words are one shingle; null texts and texts
    without words share one fingerprint.
    """
    return _fingerprint(F.coalesce(text, F.lit("")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints' shingle sets, 0 to 1.

    The share of equal bytes, less the 256th of the others that agree by chance.
    """

    @pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        pair = [np.frombuffer(bytes.fromhex("".join(side)), np.uint8).reshape(-1, PERMUTATIONS) for side in (left, right)]
        return pd.Series(np.clip(((pair[0] == pair[1]).mean(1) - 1 / 256) / (1 - 1 / 256), 0, 1))

    return compare(a, b)


def similar_documents(queries: DataFrame, docs: DataFrame) -> DataFrame:
    """Documents like each query text: ``query_id``, ``doc_id``, ``similarity`` of five-word shingles, 0.8 or more.

    ``queries`` has ``query_id`` and ``text``, ``docs`` has ``doc_id`` and ``text``.  Texts that agree in a whole band
    of their fingerprints are joined on it and their true Jaccard similarity is then computed.  Equal texts
    are one candidate, so groups of copies aren't compared pair by pair.  Texts without words match nothing.
    """
    def distinct(rows: DataFrame, name: str) -> DataFrame:
        texts = rows.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("text").distinct()
        marked = texts.withColumn("print", fingerprint(F.col("text")))
        return staged(marked.select(F.sha2("text", 256).alias(name), F.col("text").alias(f"{name}_text"), "print"), name)

    def banded(texts: DataFrame, name: str) -> DataFrame:
        width = 2 * PERMUTATIONS // BANDS
        bands = F.array(*[F.struct(F.lit(k).alias("k"), F.substring("print", k * width + 1, width).alias("v"))
                          for k in range(BANDS)])
        return texts.select(name, F.explode(bands).alias("band"))

    @pandas_udf("double")
    def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
        sets = [[set(shingle_hashes(c.hashes[i:j], SHINGLE_WORDS).tolist())
                 for c in hashed_words(pa.array(side, pa.large_string())) for i, j in zip(c.bounds[:-1], c.bounds[1:])]
                for side in (left, right)]
        return pd.Series([len(a & b) / len(a | b) for a, b in zip(*sets)], dtype="float64")

    left, right = distinct(queries, "a"), distinct(docs, "b")
    pairs = banded(left, "a").join(banded(right, "b"), "band").select("a", "b").distinct()
    alike = staged(pairs.join(left, "a").join(right, "b").withColumn("similarity", jaccard("a_text", "b_text"))
                   .where(F.col("similarity") >= SIMILARITY).select("a", "b", "similarity"), "similar-texts")
    return (queries.select("query_id", F.sha2("text", 256).alias("a")).join(alike, "a")
            .join(docs.select("doc_id", F.sha2("text", 256).alias("b")), "b").select("query_id", "doc_id", "similarity"))
