"""Toxicity of texts, by how much shorter their passages compress with a dictionary of toxic text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

WINDOW_WORDS = 6
# zstd starts no match within the last eight bytes of its input, so every window ends with as many others.
WINDOW_END = bytes(range(1, 9))
# Bytes of the two dictionaries: passages of ordinary text, and before them those particular to toxic text.
ORDINARY_BYTES, TOXIC_BYTES = 32768, 600
# Lengths of the passages that may be particular to toxic text, and how many times as frequent they are there.
PASSAGE_BYTES, PARTICULAR = range(5, 13), 5
# Savings of 0 to this many bytes are told apart.
MOST_SAVED = 12
BLOCK_BYTES = 1 << 20
_WORDS = re.compile(rb"\S+")


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the weights that turn a text's savings into a probability."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=16, hash_log=16, search_log=6, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_LAZY, write_content_size=False)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)


def _windows(text: str) -> Iterator[bytes]:
    """Runs of a few lower-cased words; the text is split block by block, so a long one needs little memory."""
    data, at, words = text.encode("utf-8", "replace").lower(), 0, []
    while at < len(data):
        end = at + BLOCK_BYTES
        while end < len(data) and not data[end:end + 1].isspace():
            end += 1
        words += data[at:end].split()
        whole = len(words) - len(words) % WINDOW_WORDS
        for i in range(0, whole, WINDOW_WORDS):
            yield b" " + b" ".join(words[i:i + WINDOW_WORDS]) + b" " + WINDOW_END
        at, words = end, words[whole:]
    if words:
        yield b" " + b" ".join(words) + b" " + WINDOW_END


def _features(text: str, ordinary: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor) -> np.ndarray:
    """Shares of the text's windows that the toxic dictionary shortens by at least 1, 2, 3... bytes."""
    saved = np.zeros(MOST_SAVED + 1)
    for window in _windows(text):
        by = len(ordinary.compress(window)) - len(toxic.compress(window))
        saved[min(max(by, 0), MOST_SAVED)] += 1
    windows = max(saved.sum(), 1)
    at_least = saved[::-1].cumsum()[::-1][1:]
    return np.r_[np.sqrt(at_least / windows), np.count_nonzero(at_least), np.log(windows), 1]


def _particular_passages(toxic: list[bytes], ordinary: list[bytes]) -> bytes:
    """The passages within words that tell toxic texts apart best, the best one last."""
    def passages(word: bytes) -> Iterable[bytes]:
        spaced = b" " + word + b" "
        return {spaced[i:i + n] for n in PASSAGE_BYTES for i in range(len(spaced) - n + 1)}

    def texts_with(texts: list[bytes], wanted: Counter[bytes] | None = None) -> Counter[bytes]:
        words, found = Counter(word for text in texts for word in set(_WORDS.findall(text))), Counter()
        for word, n in words.items():
            for passage in passages(word[:64]):
                if wanted is None or passage in wanted:
                    found[passage] += n
        return found

    there = texts_with(toxic)
    there = Counter({p: n for p, n in there.items() if n >= max(3, len(toxic) / 50)})
    elsewhere = texts_with(ordinary, there)
    ratio = {p: (n / len(toxic)) / ((elsewhere[p] + 0.5) / len(ordinary)) for p, n in there.items()}
    best = sorted((p for p in there if ratio[p] >= PARTICULAR),
                  key=lambda p: (-there[p] * np.log(ratio[p]) * (len(p) - 3), p))
    chosen: list[bytes] = []
    for passage in best:
        if sum(map(len, chosen)) >= TOXIC_BYTES:
            break
        if not any(passage in other or other in passage for other in chosen):
            chosen.append(passage)
    return b"".join(reversed(chosen))


def _ordinary_passages(texts: list[bytes]) -> bytes:
    """A dictionary trained on ordinary text; of little text, all of it."""
    parts = [text[i:i + 4096] for text in texts for i in range(0, len(text), 4096)]
    if sum(map(len, parts)) < 10 * ORDINARY_BYTES:
        return b" ".join(parts)[-ORDINARY_BYTES:] or b" " * len(WINDOW_END)
    return zstandard.train_dictionary(ORDINARY_BYTES, parts, k=32, d=8).as_bytes()


def _calibrate(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on the features, with a slight pull towards 0."""
    weights, pull = np.zeros(features.shape[1]), np.eye(features.shape[1]) * 0.1
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        curve = (features * (p * (1 - p))[:, None]).T @ features + pull
        weights += np.linalg.solve(curve, features.T @ (toxic - p) - pull @ weights)
    return weights


def train_toxicity_model(documents: DataFrame, labels: DataFrame, toxic_sample: int = 1000,
                         ordinary_sample: int = 3000, longest: int = 20_000) -> ToxicityModel:
    """Learn from documents (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic`` 0 or 1) mark.

    About ``toxic_sample`` and ``ordinary_sample`` documents of at most ``longest`` characters, chosen by a hash of
    the id, are gathered: this bounds what reaches the driver.  Rows without text or label are left out; a
    document with several labels is toxic if one of them is.  Without examples of both kinds the model gives
    every text the same score: the share of toxic examples, or 0 if there are none.
    """
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = {row["toxic"] > 0: row["n"] for row in marked.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("toxic") > 0, toxic_sample / known.get(True, 1)).otherwise(ordinary_sample / known.get(False, 1))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = (documents.select("doc_id", "text").where(F.length("text") <= longest)
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").distinct()
            .orderBy("doc_id", "text").collect())
    texts = {kind: [row["text"].encode("utf-8", "replace").lower() for row in rows if (row["toxic"] > 0) == kind]
             for kind in (True, False)}
    if not texts[True] or not texts[False]:
        weights = np.zeros(MOST_SAVED + 3)
        weights[-1] = 30 if texts[True] else -30
        return ToxicityModel(b" " * 8, b" " * 8, weights)
    ordinary = _ordinary_passages(texts[False])
    toxic = _particular_passages(texts[True], texts[False]) + ordinary
    both = _compressor(ordinary), _compressor(toxic)
    features = np.array([_features(row["text"], *both) for row in rows])
    return ToxicityModel(ordinary, toxic, _calibrate(features, np.array([float(row["toxic"] > 0) for row in rows])))


def toxicity(text: str, model: ToxicityModel) -> Column:
    """Probability that each text of a column is toxic.

    The text's lower-cased words are cut into windows, and each window is compressed with a dictionary of
    ordinary text and with one that also holds passages of toxic text.  The shares of windows that the second
    shortens by so many bytes give the probability.  A null or blank text has no window that gets shorter.
    """

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        both = _compressor(model.ordinary), _compressor(model.toxic)
        for texts in batches:
            logits = [float(_features(text, *both) @ model.weights) for text in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -30, 30))), dtype="float64")

    return score(F.coalesce(F.col(text), F.lit("")))
