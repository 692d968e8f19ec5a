"""Passages that repeat across documents, found with a sparse suffix array."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from taskledger.llm.staging import shuffle_partitions, staged
from taskledger.llm.word_hashes import hashed_words, shingle_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# The least length of a repeated passage, and how many of its words a retained suffix must begin with.
PASSAGE_WORDS, KEY_WORDS = 50, 25
# Of so many successive suffixes, the one with the smallest hash is retained.
WINDOW = PASSAGE_WORDS - KEY_WORDS + 1
SUFFIX = "passage long, doc_id long, row long, at int"
SPANS = ArrayType(StructType().add("start", IntegerType()).add("words", IntegerType()))


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` over every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[:len(values) - width + size], values[width - size:])


def retained_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and key hashes of the suffixes chosen by content: the minimum of some window of key hashes.

    Any two passages of ``PASSAGE_WORDS`` equal words contain a whole window and so retain the same suffix.
    """
    if len(words) < PASSAGE_WORDS:
        return np.zeros(0, np.int64), words[:0]
    keys = shingle_hashes(words, KEY_WORDS)
    lowest = np.pad(_sliding(np.minimum, keys, WINDOW), WINDOW - 1)
    at = np.flatnonzero(_sliding(np.maximum, lowest, WINDOW) == keys)
    return at, keys[at]


def _keys(docs: DataFrame) -> DataFrame:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for chunk in hashed_words(batch.column(1)):
                found = [retained_suffixes(chunk.hashes[a:b]) for a, b in zip(chunk.bounds[:-1], chunk.bounds[1:])]
                sizes = [len(at) for at, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(rows[chunk.first_row:chunk.first_row + len(sizes)], sizes)),
                     pa.array(np.concatenate([at for at, _ in found]).astype(np.int32)),
                     pa.array(np.concatenate([keys for _, keys in found]).view(np.int64))], ["row", "at", "gram"])

    return docs.select("row", "text").mapInArrow(keep, "row long, at int, gram long")


def _suffixes(docs: DataFrame) -> DataFrame:
    """Every suffix whose first ``PASSAGE_WORDS`` words may repeat, with their hash.

    Equal passages have the same smallest key hash, so that of a repeated one is among the keys at ``places``.
    """
    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, places = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3).to_pylist()
            for chunk in hashed_words(batch.column(2)):
                found = []
                for n, (low, high) in enumerate(zip(chunk.bounds[:-1], chunk.bounds[1:]), chunk.first_row):
                    words = chunk.hashes[low:high]
                    keys = shingle_hashes(words, KEY_WORDS)
                    at = np.flatnonzero(np.isin(_sliding(np.minimum, keys, WINDOW), keys[places[n]]))
                    found.append((shingle_hashes(words, PASSAGE_WORDS)[at].view(np.int64), np.full(len(at), ids[n]),
                                  np.full(len(at), rows[n]), at.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)],
                                                 ["passage", "doc_id", "row", "at"])

    return docs.select("doc_id", "row", "text", "places").mapInArrow(begin, SUFFIX)


def _compare(suffixes: DataFrame) -> DataFrame:
    """The suffixes in sorted partitions whose passage a neighbour shares; ``removed`` if the one before does.

    The first and the last of each partition are returned too, with ``removed`` null: their other neighbours lie in
    other partitions.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: np.ndarray, removed: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*map(pa.array, rows[:, :3].T), pa.array(rows[:, 3].astype(np.int32)), removed],
                                              ["passage", "doc_id", "row", "at", "removed"])

        last, shared, first = np.zeros((0, 4), np.int64), False, None
        for batch in batches:
            rows = np.concatenate([last, np.stack([column.to_numpy() for column in batch.columns], 1).astype(np.int64)])
            # Rows equal in id and text are one document.
            rows = rows[np.r_[True, (rows[1:] != rows[:-1]).any(1)][:len(rows)]]
            if len(rows):
                first = rows[:1] if first is None else first
                after = rows[1:, 0] == rows[:-1, 0]
                before = np.r_[shared, after]
                found = before[:-1] | after
                yield result(rows[:-1][found], pa.array(before[:-1][found]))
                last, shared = rows[-1:], before[-1]
        if first is not None:
            if shared:
                yield result(last, pa.array([True]))
            yield result(np.concatenate([first, last]), pa.nulls(2, pa.bool_()))

    return suffixes.mapInArrow(compare, f"{SUFFIX}, removed boolean")


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


@pandas_udf(SPANS)
def _merged(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The passages that start at the given words, in order, overlapping and touching ones joined."""
    for column in batches:
        merged = []
        for places in column:
            at = np.unique(places)
            gaps = np.flatnonzero(np.diff(at) > PASSAGE_WORDS)
            starts, ends = (at[np.r_[0, gaps + 1]], at[np.r_[gaps, len(at) - 1]]) if len(at) else (at, at)
            merged.append([{"start": int(a), "words": int(b - a) + PASSAGE_WORDS} for a, b in zip(starts, ends)])
        yield pd.Series(merged)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document that holds a passage of 50 or more words found elsewhere too, in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``row`` (a hash of id and text), ``repeats`` (all such passages) and ``removals`` (those
    that also occur in a document with a smaller id, or earlier in the same one), as arrays of ``start`` and
    ``words``, counted in words from 0.  Without its removals, the corpus keeps one copy of each passage.

    Suffixes are retained at positions chosen by content, about one in 13, to find the 25-word keys that repeat.
    All suffixes that begin with 50 words around such a key are then sorted over the cluster by these words' hash, so that
    equal passages are neighbours whatever else shares a part of them.  A passage that very many documents share is
    spread over many tasks; what remains of it at their borders is compared at the end, at most two suffixes per task.

    Null texts and texts of fewer than 50 words have no repeats.  Rows equal in id and text are one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), _row_key().alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    keys = staged(_keys(texts), "suffix-keys")
    repeated = staged(keys.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "suffix-repeated")
    places = staged(keys.join(repeated, "gram").groupBy("row").agg(F.collect_set("at").alias("places")), "suffix-places")
    order = ["passage", "doc_id", "row", "at"]
    found = staged(_compare(_suffixes(texts.join(places, "row")).repartitionByRange(shuffle_partitions(docs), *order)
                            .sortWithinPartitions(*order)), "suffix-neighbours")
    borders = _compare(found.where("removed is null").drop("removed").coalesce(1).sortWithinPartitions(*order))
    return (found.unionByName(borders).where("removed is not null").groupBy("doc_id", "row")
            .agg(F.collect_list("at").alias("repeats"), F.collect_list(F.when(F.col("removed"), F.col("at"))).alias("removals"))
            .select("doc_id", "row", _merged("repeats").alias("repeats"), _merged("removals").alias("removals")))


@pandas_udf(StringType())
def _without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Texts without the words of the given spans and the white space after them."""
    for texts, removals in batches:
        kept = []
        for text, spans in zip(texts, removals):
            if spans is not None and len(spans):
                starts = [word.start() for word in WORD.finditer(text)] + [len(text)]
                parts, at = [], 0
                for span in spans:
                    parts.append(text[at:starts[span["start"]]])
                    at = starts[span["start"] + span["words"]]
                text = "".join([*parts, text[at:]])
            kept.append(text)
        yield pd.Series(kept, dtype="object")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every passage of 50 or more words kept only where it occurs first.

    All columns are returned, whatever their names; only ``text`` changes.  Documents of which no word is left are
    dropped; those that had none before stay.
    """
    removals = staged(repeated_passages(docs).where(F.size("removals") > 0).select("row", "removals"), "removals")
    rows = docs.select(F.struct("*").alias("doc"), _row_key().alias("row")).join(removals, "row", "left")
    cut = rows.select("doc", "removals", _without("doc.text", "removals").alias("cut"))
    return (cut.where(F.col("removals").isNull() | F.col("cut").rlike(r"[^\x20\x09-\x0D]"))
            .select(F.col("doc").withField("text", F.col("cut")).alias("doc")).select("doc.*"))
