"""Choosing documents that resemble a target text collection, by hashed n-gram importance weights."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from taskledger.llm.sharding import balanced_shards
from taskledger.llm.staging import staged

# Bytes of text whose features are hashed together.
BLOCK_BYTES = 1 << 20
# Features longer than this are few, and are hashed one by one.
LONG_FEATURE = 64
# Digits, lower-cased letters and all bytes beyond ASCII make words; any other byte ends one.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


CRC_TABLE = _crc_table()


def crc32_of_all(features: list[bytes]) -> np.ndarray:
    """CRC-32 of every byte string.

    Strings of equal length form the rows of a matrix, whose checksums advance together, column by column.
    """
    lengths, found = np.array([len(f) for f in features], np.int64), np.zeros(len(features), np.uint32)
    order = np.argsort(lengths, kind="stable")
    sizes, firsts = np.unique(lengths[order], return_index=True)
    for size, rows in zip(sizes, np.split(order, firsts[1:])):
        if size > LONG_FEATURE:
            found[rows] = [zlib.crc32(features[i]) for i in rows]
            continue
        matrix = np.frombuffer(b"".join([features[i] for i in rows]), np.uint8).reshape(len(rows), size)
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in np.ascontiguousarray(matrix.T):
            crc = CRC_TABLE[(crc ^ column) & 255] ^ (crc >> 8)
        found[rows] = ~crc
    return found


def _blocks(texts: list[str | None]) -> Iterator[list[tuple[int, list[bytes], bool]]]:
    """The texts' words in blocks of bounded size: row, words, and whether the first word ended the row's last part."""
    block, room = [], BLOCK_BYTES
    for row, text in enumerate(texts):
        data, at, last = (text or "").encode("utf-8", "replace").translate(WORD_BYTES), 0, []
        while at < len(data):
            end = min(at + max(room, 1), len(data))
            if end < len(data):
                end = data.find(b" ", end)
                end = len(data) if end < 0 else end
            words = data[at:end].split()
            if words:
                block.append((row, last + words, bool(last)))
                last = words[-1:]
            room -= end - at
            at = end
            if room <= 0:
                yield block
                block, room = [], BLOCK_BYTES
    if block:
        yield block


def _block_features(block: list[tuple[int, list[bytes], bool]], buckets: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Row, new words and buckets of all words and word pairs, for every part of a block."""
    codes, distinct = pd.factorize(np.array([w for _, words, _ in block for w in words], object))
    pairs, known = pd.factorize(codes[:-1].astype(np.int64) * len(distinct) + codes[1:])
    singles = (crc32_of_all(list(distinct)) % buckets).astype(np.uint32)
    joined = [distinct[a] + b" " + distinct[b] for a, b in zip(*(x.tolist() for x in np.divmod(known, len(distinct))))]
    doubles = (crc32_of_all(joined) % buckets).astype(np.uint32)
    at = 0
    for row, words, continued in block:
        end = at + len(words)
        yield row, len(words) - continued, np.r_[singles[codes[at + continued:end]], doubles[pairs[at:end - 1]]]
        at = end


def hashed_features(rows: DataFrame, text: str, buckets: int) -> DataFrame:
    """``rows`` without ``text`` but with ``n_words`` and ``features``: the buckets of its words and word pairs.

    ``features`` packs one little-endian unsigned 32-bit number for each occurrence.  Null texts have none.
    """
    kept = [c for c in rows.columns if c != text]
    schema = rows.select(*kept, F.lit(0).alias("n_words"), F.lit(b"").alias("features")).schema

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
            counts, found = np.zeros(len(texts), np.int32), [[] for _ in texts]
            for block in _blocks(texts):
                for row, words, features in _block_features(block, buckets):
                    counts[row] += words
                    found[row].append(features.astype("<u4").tobytes())
            columns = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts), pa.array([b"".join(f) for f in found], pa.binary())],
                                             [*kept, "n_words", "features"])

    return rows.mapInArrow(hash_texts, schema)


def bucket_counts(featured: DataFrame, buckets: int) -> np.ndarray:
    """How many features of the whole table fall into each bucket; one number per bucket reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch.column(0):
                total += np.bincount(np.frombuffer(features.as_py(), "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets)
    for bucket, n in (featured.select("features").mapInArrow(count, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of a nat by which a feature speaks for the target, per bucket, with one added to every count."""
    s, t, n = source, target, len(source)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def _mean_gain(features: str, gains: np.ndarray) -> Column:
    @pandas_udf("long")
    def mean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = [np.frombuffer(packed, "<u4") for packed in batch]
            yield pd.Series([int(gains[f].sum()) // len(f) if len(f) else 0 for f in found], dtype="int64")

    return mean(F.col(features))


def resample_by_importance(documents: DataFrame, target: DataFrame, buckets: int = 10_000, percent: int = 25,
                           least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the ``documents`` (``doc_id``, ``text``) so that they resemble the ``target`` texts.

    Words and word pairs are hashed into buckets.  A document's ``weight`` is the mean log-ratio of its
    features' frequency in the target to that in all documents.  Gumbel noise, fixed by ``seed`` and the id, is
    added to it, so taking the highest scores samples without replacement, in proportion to the weights'
    exponentials.  Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, from 1 in the order
    of the draw and null for those not drawn.

    Documents with fewer than ``least_words`` words are scored but never drawn.  Null and empty texts have no
    features and weight 0; an empty target leaves the buckets' own frequencies to decide.  Repeated rows count
    and are drawn one by one.  Other columns are ignored.
    """
    featured = staged(hashed_features(documents.select("doc_id", "text"), "text", buckets), "hashed-features")
    gains = bucket_gains(bucket_counts(featured, buckets),
                         bucket_counts(hashed_features(target.select("text"), "text", buckets), buckets))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    scored = staged(featured.select(
        "doc_id", (F.octet_length("features") / 4).cast("long").alias("n_features"),
        _mean_gain("features", gains).alias("weight"), "n_words",
        F.floor(-1000 * F.log(-F.log(uniform))).alias("noise"))
        .select("doc_id", "n_features", "weight", (F.col("weight") + F.col("noise")).alias("score"), "n_words"), "importance")
    eligible = scored.where(F.col("n_words") >= least_words)
    drawn = eligible.count() * percent // 100
    ordered = balanced_shards(eligible.withColumn("descending", -F.col("score")), "n_features", ["descending", "doc_id"], 1)
    rank = F.when(F.col("slot") < drawn, F.col("slot") + 1)
    return (ordered.withColumn("rank", rank).unionByName(scored.where(F.col("n_words") < least_words), allowMissingColumns=True)
            .select("doc_id", "n_features", "weight", "score", "rank"))
