"""Language identification by unigram pieces, summed over all segmentations of each word."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from taskledger.llm.staging import staged

LETTERS = regex.compile(r"\p{L}+")
WORD_START = "▁"
UNKNOWN = 0
# Scores of this many words are remembered by a task before it starts afresh.
REMEMBERED_WORDS = 100_000
# New words whose segmentations are summed at once.
LATTICE_WORDS = 4000
# Characters of text held as words at once; a longer text is split whole.
BLOCK_CHARACTERS = 1 << 20
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``probability[piece, language]`` over the lower-case letter pieces of a vocabulary file."""

    vocabulary_file: str
    languages: list[str]
    probability: np.ndarray


class PieceTrie:
    """The lower-case letter pieces of a vocabulary, numbered from 1; 0 is any other single letter.

    Each edge of the trie is one number, its upper node and its letter, so that many words walk it at once by
    binary search.
    """

    def __init__(self, pieces: Iterable[str]) -> None:
        pieces = sorted(pieces)
        prefixes = sorted({piece[:n] for piece in pieces for n in range(1, len(piece) + 1)})
        node = {prefix: n for n, prefix in enumerate(["", *prefixes])}
        edges = np.array([self._edge(node[prefix[:-1]], ord(prefix[-1])) for prefix in prefixes], np.int64)
        order = np.argsort(edges)
        self.edges, self.below = np.append(edges[order], np.iinfo(np.int64).max), np.append(order + 1, 0)
        self.size = len(pieces) + 1
        self.piece = np.zeros(len(node), np.int64)
        self.piece[[node[piece] for piece in pieces]] = np.arange(1, self.size)

    @staticmethod
    def _edge(node, letter):
        return (node << 21) + letter

    def find(self, letters: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every piece that begins at one of ``starts``: start, end and number.  Each single letter is one."""
        found, node, length = [], np.zeros(len(starts), np.int64), 0
        while starts.size:
            edge = self._edge(node, letters[starts + length])
            at = np.searchsorted(self.edges, edge)
            known = self.edges[at] == edge
            node, length = np.where(known, self.below[at], 0), length + 1
            piece = self.piece[node]
            kept = np.flatnonzero(piece) if length > 1 else slice(None)
            found.append((starts[kept], starts[kept] + length, piece[kept]))
            starts, node = starts[known], node[known]
        return tuple(map(np.concatenate, zip(*found))) if found else (starts, starts, starts)


@cache
def letter_pieces(vocabulary_file: str) -> PieceTrie:
    """The letter pieces of a vocabulary file, word start included."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=vocabulary_file)
    pieces = {model.id_to_piece(i) for i in range(model.get_piece_size())}
    return PieceTrie(p for p in pieces if p == p.lower()
                     and (p == WORD_START or LETTERS.fullmatch(p.removeprefix(WORD_START))))


def split_words(text: str | None) -> list[str]:
    """Lower-case runs of letters."""
    return LETTERS.findall((text or "").lower())


def _blocks(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """Successive texts in blocks of bounded length: the words of a whole Arrow batch would fill a worker's memory."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text or "")
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


class Lattice:
    """All segmentations of some words into pieces: arcs of ``piece`` from ``start`` to ``end``.

    Words lie one after the other, each with a word start before and a gap behind it.  ``first`` and ``last`` are
    the positions where a word begins and ends.
    """

    def __init__(self, words: list[str], trie: PieceTrie) -> None:
        text = "".join([f"{WORD_START}{word}\0" for word in words])
        letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        self.last = np.flatnonzero(letters == 0)
        self.first = np.append(0, self.last + 1)[:-1]
        self.positions = len(letters)
        self.start, self.end, self.piece = trie.find(letters, np.flatnonzero(letters))
        self.word = np.searchsorted(self.last, self.start)

    def _sweep(self, weight: np.ndarray, letters: np.ndarray, source: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Add up all paths to each position, in logarithms, taking arcs by the ``letters`` their paths have at ``target``."""
        sums = np.zeros((self.positions, weight.shape[1]))
        order = np.argsort(letters * self.positions + target)
        source, target, weight = source[order], target[order], weight[order]
        bounds = np.flatnonzero(np.diff(letters[order], prepend=0, append=0))
        for low, high in zip(bounds[:-1], bounds[1:]):
            runs = np.flatnonzero(np.diff(target[low:high], prepend=-1))
            through = sums[source[low:high]] + weight[low:high]
            sums[target[low:high][runs]] = np.logaddexp.reduceat(through, runs)
        return sums

    def forward(self, weight: np.ndarray) -> np.ndarray:
        """Log-probability of every prefix, summed over its segmentations, for each column of ``weight`` per arc."""
        return self._sweep(weight, self.end - self.first[self.word], self.start, self.end)

    def backward(self, weight: np.ndarray) -> np.ndarray:
        """The same for every suffix."""
        return self._sweep(weight, self.last[self.word] - self.start, self.end, self.start)


def _expected_pieces(words: list[str], counts: np.ndarray, language: np.ndarray, trie: PieceTrie,
                     log_probability: np.ndarray) -> pd.DataFrame:
    """How often each piece is expected in the words' segmentations, under the words' own languages."""
    lattice = Lattice(words, trie)
    weight = log_probability[lattice.piece, language[lattice.word]][:, None]
    before, after = lattice.forward(weight)[:, 0], lattice.backward(weight)[:, 0]
    share = np.exp(before[lattice.start] + weight[:, 0] + after[lattice.end] - before[lattice.last][lattice.word])
    return (pd.DataFrame({"language": language[lattice.word], "piece": lattice.piece,
                          "expected": share * counts[lattice.word]})
            .groupby(["language", "piece"], as_index=False).sum())


def train_language_model(labelled: DataFrame, vocabulary_file: str, per_language: int = 2000,
                         rounds: int = 3) -> LanguageModel:
    """Fit piece probabilities per language by expectation maximisation, from ``doc_id``, ``text`` and ``lang``.

    Each language is learned from about ``per_language`` documents, chosen by a hash of the id; rows without
    text or language are left out.  Only sums per piece and language reach the driver: the vocabulary's size
    times the number of languages.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    known = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages, size = sorted(known), letter_pieces(vocabulary_file).size
    probability = np.full((size, len(languages)), 1 / size)
    if not languages:
        return LanguageModel(vocabulary_file, [], probability)
    share = F.create_map(*[F.lit(x) for lang, n in known.items() for x in (lang, per_language / n)])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                words: Counter[str] = Counter()
                for text in texts:
                    words.update(split_words(text))
                yield pd.DataFrame({"language": languages.index(language), "word": pd.Series(list(words), dtype="str"),
                                    "n": pd.Series(list(words.values()), dtype="int64")})

    words = staged(chosen.select("text", "lang").mapInPandas(count_words, "language int, word string, n long")
                   .groupBy("language", "word").agg(F.sum("n").alias("n")), "language-words")
    for _ in range(rounds):
        def expect(batches: Iterator[pd.DataFrame], now: np.ndarray = np.log(probability)) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield _expected_pieces(batch["word"].tolist(), batch["n"].to_numpy(float),
                                       batch["language"].to_numpy(), letter_pieces(vocabulary_file), now)

        sums = np.full(probability.shape, 0.1)
        for language, piece, expected in (words.mapInPandas(expect, "language int, piece int, expected double")
                                          .groupBy("language", "piece").agg(F.sum("expected")).collect()):
            sums[piece, language] += expected
        probability = sums / sums.sum(0)
    return LanguageModel(vocabulary_file, languages, probability)


def identify_language(text: str, model: LanguageModel) -> Column:
    """Most probable language of a text column: struct of ``lang`` and ``score``, its posterior probability.

    A word's probability under a language is the sum over all its segmentations into pieces (forward algorithm),
    and a text's is the product over its words.  ``lang`` is ``und`` with score 0 where the text is null or
    has no letter, and everywhere if the model has learned no language.
    """
    languages, log_probability, vocabulary_file = model.languages, np.log(model.probability), model.vocabulary_file

    @pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trie, known, scores = letter_pieces(vocabulary_file), {}, np.zeros((0, len(languages)))
        for texts in batches:
            rows = []
            for block in _blocks(texts):
                split = [split_words(text) if languages else [] for text in block]
                if len(known) > REMEMBERED_WORDS:
                    known, scores = {}, scores[:0]
                new = [word for word in {word for words in split for word in words} if word not in known]
                added = [scores]
                for at in range(0, len(new), LATTICE_WORDS):
                    lattice = Lattice(new[at:at + LATTICE_WORDS], trie)
                    added.append(lattice.forward(log_probability[lattice.piece])[lattice.last])
                known.update(zip(new, range(len(known), len(known) + len(new))))
                scores = np.concatenate(added)
                for words in split:
                    if not words:
                        rows.append((UNDETERMINED, 0.0))
                        continue
                    total = scores[[known[word] for word in words]].sum(0)
                    best = int(total.argmax())
                    rows.append((languages[best], float(1 / np.exp(total - total[best]).sum())))
            yield pd.DataFrame(rows, columns=["lang", "score"])

    return identify(F.col(text))
