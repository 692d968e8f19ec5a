"""Packing token sequences by bin completion."""

from __future__ import annotations

import os
import struct
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskledger.llm.staging import shuffle_partitions, staged

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# After so many new chunks a task forgets those that it has not met since it last forgot some.
REMEMBERED_CHUNKS = 700_000
# Texts that a Python worker holds as strings at once.
TEXTS_AT_ONCE = 200
# Lengths that the search for a better packing looks at before it settles for the best so far; some seconds' work.
SEARCH_STEPS = 5_000_000


class ChunkEncoder:
    """Token ids of whole texts as little-endian 32-bit bytes, remembering the ids of chunks seen before.

    Chunks lie between blanks and line ends; for tokenizers that split at white space and drop it.
    Each task has an encoder of its own: Spark gives a Python worker other work later, which needs the memory.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = _tokenizer(tokenizer_file)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            chunks = text.replace("\n", " ").split(" ")
            if len(self.known) > REMEMBERED_CHUNKS:
                self.known, self.older = {}, self.known
            missing = set(chunks).difference(self.known)
            new = list(missing.difference(self.older))
            for chunk in missing.difference(new):
                self.known[chunk] = self.older[chunk]
            if new:
                for chunk, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                    ids = found.ids
                    self.known[chunk] = struct.pack(f"<{len(ids)}I", *ids)
            yield b"".join(map(self.known.__getitem__, chunks))


@cache
def _tokenizer(tokenizer_file: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


def few_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, ``TEXTS_AT_ONCE`` or fewer in each batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise every whole text, add ``end_id`` and cut what is longer than ``capacity``.

    Returns per piece ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and
    ``ids_crc32``.  A null text counts as empty and gives one piece that holds only ``end_id``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_file)
        for some in few_at_once(batches):
            rows: list[tuple] = []
            for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist())):
                ids = memoryview(ids + end)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))).mapInArrow(cut, PIECES)


def _best_fit(counts: np.ndarray, room: int) -> list[int]:
    """Lengths that fill ``room``: one or two that fit exactly, else the largest that fits and so on."""
    if room <= 0 or not (fits := np.flatnonzero(counts[:room + 1])).size:
        return []
    if counts[room]:
        return [room]
    other = room - fits
    exact = fits[(counts[other] > (other == fits)) & (fits >= other) & (other > 0)]
    if exact.size:
        return [int(exact[-1]), int(room - exact[-1])]
    largest = int(fits[-1])
    counts[largest] -= 1
    filling = [largest, *_best_fit(counts, room - largest)]
    counts[largest] += 1
    return filling


def _first_packing(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Fill a sequence around the largest length left by best fit, as often as the counts allow, until all are packed."""
    counts, plan = counts.copy(), []
    while (left := np.flatnonzero(counts)).size:
        largest = int(left[-1])
        counts[largest] -= 1
        lengths = [largest, *_best_fit(counts, capacity - largest)]
        counts[largest] += 1
        kinds, each = np.unique(lengths, return_counts=True)
        times = int((counts[kinds] // each).min())
        counts[kinds] -= times * each
        plan.append((times, lengths))
    return plan


class _Search:
    """Bin completion with backtracking (Korf): branch over every undominated filling around the largest length left.

    A filling is dominated if a length could be added to it, or one of its lengths exchanged for a larger one.
    Each branch says how often one filling is used; those below it use others, so that no packing is met twice.
    """

    def __init__(self, counts: np.ndarray, capacity: int, plan: list[tuple[int, list[int]]], steps: int) -> None:
        self.capacity, self.plan, self.steps = capacity, plan, steps
        self.used = sum(times for times, _ in plan)
        self.left = {int(n): int(counts[n]) for n in np.flatnonzero(counts)[::-1]}
        self.total = sum(length * n for length, n in self.left.items())

    def _bound(self, waste: int) -> int:
        return -(-(self.total + waste) // self.capacity)

    def _fillings(self, left: dict[int, int], room: int, most: int, chosen: tuple[int, ...] = ()) -> Iterator[tuple[int, ...]]:
        self.steps -= len(left) * (1 + len(chosen))
        if self.steps < 0:
            return
        fits = [length for length, n in left.items() if n and length <= room]
        for length in fits:
            if length <= most:
                left[length] -= 1
                yield from self._fillings(left, room - length, length, (*chosen, length))
                left[length] += 1
        if not fits and not any(n and 0 < length - c <= room for c in set(chosen) for length, n in left.items()):
            yield chosen

    def _branches(self, left: dict[int, int], waste: int, closed: set[tuple], plan: tuple | None) -> Iterator[tuple]:
        largest, closed = next(iter(left)), set(closed)
        self.steps -= len(closed)
        others = left | {largest: left[largest] - 1}
        for filling in self._fillings(others, self.capacity - largest, largest):
            lengths = (largest, *filling)
            if lengths in closed:
                continue
            closed.add(lengths)
            each, lost = Counter(lengths), self.capacity - sum(lengths)
            for times in range(min(left[length] // n for length, n in each.items()), 0, -1):
                self.steps -= len(left)
                if self.steps < 0:
                    return
                if self._bound(waste + times * lost) < self.used:
                    rest = {length: n - times * each[length] for length, n in left.items() if n > times * each[length]}
                    yield rest, waste + times * lost, closed if largest in rest else set(), (times, lengths, plan)

    def run(self) -> list[tuple[int, list[int]]]:
        """The best packing found: with the fewest sequences, unless the steps ran out."""
        open_nodes = [self._branches(self.left, 0, set(), None)] if self.left else []
        while open_nodes and self.used > self._bound(0):
            node = next(open_nodes[-1], None)
            if node is None:
                open_nodes.pop()
            elif node[0]:
                open_nodes.append(self._branches(*node))
            else:
                plan, packing = node[3], []
                while plan:
                    packing.append((plan[0], list(plan[1])))
                    plan = plan[2]
                used = sum(times for times, _ in packing)
                if used < self.used:
                    self.plan, self.used = packing, used
        return self.plan


def complete_bins(counts: np.ndarray, capacity: int, steps: int = SEARCH_STEPS) -> list[tuple[int, list[int]]]:
    """Pack ``counts[length]`` pieces of each length into few sequences: (repetitions, lengths in one) each.

    Branch and bound by bin completion.  A packing by best fit is the first incumbent.  A branch ends when its
    waste shows that it can't win, and all stops when the incumbent reaches the bound that the total length sets.
    The result is a smallest packing unless the search needs more than ``steps``.
    """
    return _Search(counts, capacity, _first_packing(counts, capacity), steps).run()


def _slots(plan: list[tuple[int, list[int]]], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, by their rank: rows (length, first rank, in one sequence, sequence, offset)."""
    taken, sequence, rows = np.zeros(capacity + 1, np.int64), 0, []
    for times, lengths in plan:
        offset = 0
        for length, each in zip(*map(np.ndarray.tolist, np.unique(lengths, return_counts=True))):
            rows.append((length, taken[length], each, sequence, offset))
            taken[length] += times * each
            offset += length * each
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (with ``doc_id``, ``piece``, ``length`` up to ``capacity``).

    Packing depends only on how many pieces have each length.  These counts, at most ``capacity`` rows at any
    input size, are all that the driver sees; it returns, per length, which ranks go to which sequences.
    Ranks are counted within slices of each length, so that a very common length is spread over many tasks.
    Repeated rows are separate pieces.  Sequences have no gaps, and an empty input gives an empty result.
    """
    slices = shuffle_partitions(pieces)
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    sums = staged(sliced.groupBy("length", "slice").agg(F.count("*").alias("n")), "length-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in sums.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    slots = _slots(complete_bins(counts, capacity), capacity)
    earlier = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("length", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    order = [c for c in pieces.columns if c != "length"]
    ranked = (sliced.join(before, ["length", "slice"])
              .withColumn("rank", F.col("before") - 1 + F.row_number().over(
                  Window.partitionBy("length", "slice").orderBy(*order)))
              .select(*pieces.columns, "rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (slots[:, 0] << 48) + slots[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            _, first, each, sequence, offset = slots[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + (rank - first) // each),
                 pa.array(offset + (rank - first) % each * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes) + ", sequence_id long, offset long"
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into as few sequences of ``capacity`` tokens as can be found.

    Returns the columns of :func:`token_pieces` with ``sequence_id`` and ``offset``.  Only documents longer
    than a sequence are cut.  Other columns of ``docs`` are ignored.
    """
    return pack_pieces(staged(token_pieces(docs, tokenizer_file, capacity, end_id), "token-pieces"), capacity)
