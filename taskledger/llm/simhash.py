"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from taskledger.llm.components import connected_components
from taskledger.llm.staging import staged

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
HASH_SEED = 42
# Hashes whose bits are counted at once.
BLOCK = 1 << 16
MAX_DISTANCE = 2
# A posting with more fingerprints is linked through shared one-bit neighbours instead of pair by pair.
DENSE_POSTING = 128


def fingerprint_text(text: str, words: int) -> int:
    """SimHash of one text: the majority of each bit over the hashes of its word shingles, repeats included."""
    from xxhash import xxh64_intdigest

    tokens = text.encode().translate(LOWER).split()
    if not tokens:
        return 0
    shingles = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, shingles, BLOCK):
        hashes = [xxh64_intdigest(b" ".join(tokens[i:i + words]), HASH_SEED)
                  for i in range(at, min(at + BLOCK, shingles))]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles).view(">i8")[0])


def simhash(text: str, words: int) -> Column:
    """64-bit fingerprint (as a long) of a text column; 0 for a null text or one without words.

    A-Z are lower-cased and words are separated by ASCII white space.  A text with fewer than ``words`` words
    is one shingle.
    """

    @pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_text(text, words) for text in texts], dtype="int64")

    return fingerprint(F.coalesce(F.col(text), F.lit("")))


def _byte(fingerprint: str, position: int) -> Column:
    return F.shiftright(F.col(fingerprint), 56 - 8 * position).bitwiseAND(255)


def linked_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values up to ``distance`` bits apart.

    The index has a posting for each set of four byte positions and the bytes found there.  ``distance``
    differing bits touch at most as many bytes, so close fingerprints share at least 8 - ``distance`` bytes and
    meet in a posting.  For each pair that meets, the shared positional bytes are tallied; pairs with
    enough of them are verified bit by bit.

    Postings of single bytes would hold a 256th of all documents each.  Four positions keep them short, save
    where very many variants of one text meet.  There, every fingerprint is grouped with those that have a
    one-bit neighbour in common with it: these are exactly those within two bits, at 65 rows each, not all pairs.
    """
    if distance != MAX_DISTANCE:
        raise ValueError(f"the postings are laid out for a distance of {MAX_DISTANCE} bits")
    pairs = [F.shiftright(F.col("fingerprint"), 48 - 16 * k).bitwiseAND(65535) for k in range(4)]
    sets = [(i, j) for i in range(4) for j in range(i + 1, 4)]
    keys = [F.lit(n << 32) + pairs[i] * 65536 + pairs[j] for n, (i, j) in enumerate(sets)]
    postings = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("posting"))
    lengths = postings.groupBy("posting").agg(F.count("*").alias("members")).where("members > 1")
    shared = staged(postings.join(lengths, "posting"), "simhash-postings")

    sparse = shared.where(F.col("members") <= DENSE_POSTING)
    tally = sum(((_byte("a", k) == _byte("b", k)).cast("int") for k in range(8)), F.lit(0))
    verified = (sparse.select("posting", F.col("fingerprint").alias("a"))
                .join(sparse.select("posting", F.col("fingerprint").alias("b")), "posting")
                .where((F.col("a") < F.col("b")) & (tally >= 8 - distance)
                       & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b"))

    dense = shared.where(F.col("members") > DENSE_POSTING).select("fingerprint").distinct()
    flips = F.array(F.lit(0), *[F.lit(1 << bit if bit < 63 else -(1 << 63)) for bit in range(64)])
    near = dense.select("fingerprint", F.explode(F.transform(flips, lambda x: F.col("fingerprint").bitwiseXOR(x)))
                        .alias("neighbour"))
    lowest = staged(near.groupBy("neighbour").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("last"))
                    .where("a < last"), "simhash-dense")
    met = near.join(lowest, "neighbour").where(F.bit_count(F.col("a").bitwiseXOR(F.col("fingerprint"))) <= distance)
    return verified.unionByName(met.select("a", F.col("fingerprint").alias("b")).where("a < b"))


def near_duplicate_groups(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits; ``component_id`` is the
    smallest id that a document reaches over links, itself included.  Equal fingerprints are one node, so
    copies cost nothing beyond their own row.  Texts without words share fingerprint 0 and link like any others.
    Repeated rows are all returned.
    """
    found = staged(docs.select(F.col("doc_id").cast("long"), simhash("text", words).alias("fingerprint")), "simhash")
    nodes = staged(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-nodes")
    roots = connected_components(linked_fingerprints(nodes.select("fingerprint"), distance))
    rooted = (nodes.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = staged(rooted.join(smallest, "root").select("fingerprint", "component_id"), "simhash-classes")
    return found.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
