"""Bigram language model whose quantised counts are kept in a log-frequency Bloom filter."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskledger.llm.staging import staged
from taskledger.llm.word_hashes import hashed_words, mix

# Every worker holds the words and pairs that make up at least this share of all tokens.  At most 1 / share can, so
# what is broadcast has a fixed bound at any corpus size; all others are looked up in stored tables.
FILTER_SHARE = 2.0 ** -22
# Counts are stored as powers of this base times the least count stored.
COUNT_BASE = 1.3
LEVELS = 64
BLOCK_BITS = 1 << 16
BITS_PER_KEY = 12
PROBES = 7
# Added to a first word's count where its pairs are weighed, so that the words' own probabilities lead after rare words.
CAUTION = 200
END = mix(np.array([1], np.uint64))[0]
# Word counts that a task gathers before it hands them on.
GATHERED_WORDS = 2_000_000


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x2545F4914F6CDD1D) + second)


def _level_keys(grams: np.ndarray, levels: np.ndarray | int) -> np.ndarray:
    return mix(grams ^ (np.asarray(levels).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))


def _bits(keys: np.ndarray, probe: int) -> np.ndarray:
    """The bit within its block that a key sets or tests at one probe (double hashing)."""
    step = (keys >> np.uint64(16)) | np.uint64(1)
    return ((keys + np.uint64(probe) * step) >> np.uint64(3)) % np.uint64(BLOCK_BITS)


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Bloom filter that holds an n-gram once for every level up to that of its count."""

    least_count: int
    blocks: np.ndarray

    def _has(self, keys: np.ndarray) -> np.ndarray:
        found = np.arange(len(keys))
        block = (keys >> np.uint64(20)) % np.uint64(len(self.blocks))
        for probe in range(PROBES):
            bit = _bits(keys[found], probe)
            byte = self.blocks[block[found], bit >> np.uint64(3)]
            found = found[(byte >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        has = np.zeros(len(keys), bool)
        has[found] = True
        return has

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """Approximate counts, 0 for n-grams that are not held: the highest level found, by halving."""
        low = self._has(_level_keys(grams, 1)).astype(np.int64)
        held = np.flatnonzero(low)
        high = np.full(len(held), LEVELS)
        while len(held) and (low[held] < high).any():
            middle = (low[held] + high + 1) // 2
            has = self._has(_level_keys(grams[held], middle))
            low[held], high = np.where(has, middle, low[held]), np.where(has, high, middle - 1)
        steps = np.ceil(self.least_count * COUNT_BASE ** np.arange(LEVELS + 1) - 1e-6)
        return np.r_[0, np.maximum(steps[:-1], (steps[:-1] + steps[1:] - 1) / 2)][low]


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per chunk: its first row, all token hashes with an end after each text, and the rows' bounds."""
    for chunk in hashed_words(texts, lower_case=True):
        yield chunk.first_row, np.insert(chunk.hashes, chunk.bounds[1:], END), chunk.bounds + np.arange(len(chunk.bounds))


def _histories(tokens: np.ndarray) -> np.ndarray:
    """The token before each; a text begins after an end."""
    return np.r_[END, tokens[:-1]]


def _summed(keys: list[np.ndarray], counts: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    table = pd.DataFrame(np.concatenate(keys).view(np.int64).reshape(-1, len(names)), columns=names)
    table = table.assign(n=np.concatenate(counts)).groupby(names, as_index=False, sort=False)["n"].sum()
    return pa.RecordBatch.from_pandas(table, preserve_index=False)


def _count(texts: DataFrame, columns: list[str], keys_of) -> DataFrame:
    """Sum the rows of keys that ``keys_of`` finds in each chunk's tokens."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        for batch in batches:
            for _, tokens, _ in _tokens(batch.column(0)):
                found = keys_of(tokens)
                keys.append(found)
                counts.append(np.ones(len(found), np.int64))
                held += len(found)
                if held > GATHERED_WORDS:
                    yield _summed(keys, counts, columns)
                    keys, counts, held = [], [], 0
        if held:
            yield _summed(keys, counts, columns)

    schema = ", ".join(f"{name} long" for name in columns) + ", n long"
    return texts.mapInArrow(gather, schema).groupBy(*columns).agg(F.sum("n").alias("n"))


def build_filter(grams: DataFrame, least_count: int) -> LogFrequencyFilter:
    """Filter over ``gram`` (hash) and ``n``; every block of bits is filled by one task of bounded size."""
    level = F.least(F.lit(LEVELS), F.floor(F.log(COUNT_BASE, F.col("n") / least_count) + 1e-9) + 1).cast("int")
    levels = grams.select("gram", level.alias("level"))
    keys = levels.agg(F.sum("level")).first()[0] or 0
    blocks = keys * BITS_PER_KEY // BLOCK_BITS + 1

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, level = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            each = np.arange(level.sum()) - np.repeat(np.cumsum(level) - level, level) + 1
            found = _level_keys(np.repeat(grams, level), each)
            yield pa.RecordBatch.from_arrays([pa.array(((found >> np.uint64(20)) % np.uint64(blocks)).astype(np.int64)),
                                              pa.array(found.view(np.int64))], ["block", "key"])

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(BLOCK_BITS, np.uint8)
        for probe in range(PROBES):
            bits[_bits(group["key"].to_numpy().view(np.uint64), probe)] = 1
        return pd.DataFrame({"block": group["block"].iloc[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    table = np.zeros((blocks, BLOCK_BITS // 8), np.uint8)
    for block, bits in (levels.mapInArrow(spread, "block long, key long").groupBy("block")
                        .applyInPandas(fill, "block long, bits binary").collect()):
        table[block] = np.frombuffer(bits, np.uint8)
    return LogFrequencyFilter(least_count, table)


@dataclass(frozen=True)
class LanguageModel:
    """Counts of frequent words and pairs, which fit into every worker, and ``rare``, a table of all others.

    ``rare`` has ``gram`` (hash), ``n`` (a word's count, 0 for pairs) and ``gain`` (what it adds to a score).
    """

    tokens: int
    words: int
    frequent_words: np.ndarray
    frequent_counts: np.ndarray
    filter: LogFrequencyFilter
    rare: DataFrame


def train(texts: DataFrame) -> LanguageModel:
    """Count all words and pairs of the one text column.

    A pair is no more frequent than its rarer word, so the words of every pair in the filter have exact counts.
    """
    vocabulary = staged(_count(texts, ["gram"], lambda tokens: tokens), "vocabulary")
    tokens, words = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = max(1, int(np.ceil(tokens * FILTER_SHARE)))
    exact = vocabulary.where(F.col("n") >= least).toPandas().sort_values("gram")
    pairs = staged(_count(texts, ["gram", "word"], lambda found: np.stack(
        [pair_hashes(_histories(found), found), found], 1)), "word-pairs")
    counts = vocabulary.select(F.col("gram").alias("word"), F.col("n").alias("of_word"))
    frequent = F.broadcast(counts.where(F.col("of_word") >= least))
    rare_words, rare_pairs = vocabulary.where(F.col("n") < least), pairs.where(F.col("n") < least)
    # Only pairs that end in a rare word are shuffled to its count; no such word has many.
    weighed = rare_pairs.join(frequent, "word").unionByName(
        rare_pairs.join(frequent, "word", "left_anti").join(counts.where(F.col("of_word") < least), "word"))
    rare = rare_words.select("gram", "n", (-F.log10(1 + F.col("n") / CAUTION)).alias("gain")).unionByName(
        weighed.select("gram", F.lit(0).cast("long").alias("n"), F.log10(
            1 + F.col("n") * F.lit((tokens + words + 1) / CAUTION) / (F.col("of_word") + 1)).alias("gain")))
    return LanguageModel(tokens, words, exact["gram"].to_numpy(np.int64), exact["n"].to_numpy(np.int64),
                         build_filter(pairs.where(F.col("n") >= least), least), rare)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``): log10 probabilities of its words and one end.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (exact counts, one
    added to each) and ``score`` (the bigram model).  A null text counts as empty: one end token.

    With P(word) as in ``base_score``, the bigram model is P(word | first) = (n(first, word) + CAUTION * P(word)) /
    (n(first) + CAUTION).  Every token of a text is once a word and once the first of a pair, so ``score`` is
    ``base_score`` plus one gain per pair, log10(1 + n(first, word) / CAUTION / P(word)), and one (negative)
    per word, -log10(1 + n(word) / CAUTION).  Gains are summed in any order: those of frequent words and pairs from
    the counts that every worker has, the others by a join with the stored table.
    """
    scale = model.tokens + model.words + 1
    shared = docs.sparkSession.sparkContext.broadcast((model.filter, model.frequent_words, model.frequent_counts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, known, counts = shared.value
        for batch in batches:
            for first, tokens, bounds in _tokens(batch.column(1)):
                words, at = np.unique(tokens, return_inverse=True)
                count = np.zeros(len(words))
                if len(known):
                    place = np.minimum(np.searchsorted(known, words.view(np.int64)), len(known) - 1)
                    count = np.where(known[place] == words.view(np.int64), counts[place], 0)
                count = count[at]
                pairs = pair_hashes(_histories(tokens), tokens)
                distinct, back = np.unique(pairs, return_inverse=True)
                # The last token is an end, as is the one before the first.
                pair = np.minimum(grams.counts(distinct)[back], np.minimum(count, np.roll(count, 1)))
                gains = np.log10(1 + pair * (scale / CAUTION) / (count + 1)) - np.log10(1 + count / CAUTION)
                sums = [np.add.reduceat(x, bounds[:-1]) for x in (gains, np.log10(count + 1), (count > 0).astype(np.int64))]
                both = np.stack([tokens, pairs], 1).ravel()
                rare = np.stack([count == 0, pair == 0], 1).ravel()
                others = pa.ListArray.from_arrays(np.r_[0, np.cumsum(rare)][2 * bounds].astype(np.int32),
                                                  pa.array(both[rare].view(np.int64)))
                rows = len(bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, rows), pa.array(np.diff(bounds)), *map(pa.array, sums), others],
                    ["doc_id", "n_tokens", "gains", "logs", "hits", "others"])

    scored = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_tokens long, gains double, logs double, hits long, others array<long>"), "scores")
    rows = scored.withColumn("row", F.monotonically_increasing_id())
    rest = (rows.select("row", F.explode("others").alias("gram")).join(model.rare, "gram")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more_logs"), F.sum("gain").alias("more_gains"),
                                F.count_if(F.col("n") > 0).alias("more_hits")))
    base = (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(scale))))
    return rows.drop("others").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("hits") + F.coalesce("more_hits", F.lit(0))).alias("n_known"),
        base.alias("base_score"), (base + F.col("gains") + F.coalesce("more_gains", F.lit(0.0))).alias("score"))
