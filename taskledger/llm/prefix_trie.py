"""The trie of conversations' common beginnings, and totals over its subtrees."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskledger.llm.mixing import word_count
from taskledger.llm.sharding import balanced_shards
from taskledger.llm.staging import shuffle_partitions, staged

# Turns of a conversation whose hashes are combined in one task.
BLOCK_TURNS = 4096
# Conversation ids joined into one text before a node's texts are hashed in their order.
CHUNK_IDS = 10_000


def lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of the row of ``table`` that has their ``key``; it has one at most.

    Keys with more than their share of the rows are looked up in a broadcast table of their own, so that no task
    gets all rows of a frequent key.  There are at most twice as many such keys as shuffle partitions.
    """
    share = rows.count() // (2 * shuffle_partitions(rows))
    frequent = staged(rows.groupBy(key).count().where((F.col("count") > share) & F.col(key).isNotNull()).select(key), "frequent")
    few = table.join(F.broadcast(frequent), key, "left_semi")
    return (rows.join(F.broadcast(frequent), key, "left_semi").join(F.broadcast(few), key, "left")
            .unionByName(rows.join(F.broadcast(frequent), key, "left_anti").join(table, key, "left")))


def _follow_chains(chains: DataFrame, values: list[str]) -> DataFrame:
    """Point every ``node`` of a chain from its child ``next`` to the chain's end, adding up the values passed.

    Each round doubles how far the nodes see, so a chain takes as many rounds as the logarithm of its length.
    """
    links = staged(chains.withColumn("ended", F.lit(False)), "chains")
    while not links.where("not ended").isEmpty():
        ahead = links.select(F.col("node").alias("next"), F.col("next").alias("further"), F.col("ended").alias("at_end"),
                             *[F.col(v).alias(f"{v}_ahead") for v in values])
        moved = links.where("not ended").join(ahead, "next", "left").select(
            "node", F.coalesce("further", "next").alias("next"),
            *[(F.col(v) + F.coalesce(f"{v}_ahead", F.lit(0))).alias(v) for v in values],
            F.coalesce("at_end", F.lit(True)).alias("ended"))
        links = staged(links.where("ended").unionByName(moved), "chains")
    return links.drop("ended")


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sum ``values`` over the subtree of every ``node`` of a forest whose roots have a null ``parent``.

    Parallel tree contraction: each round takes out all chains of nodes with one child (compress) and then all
    leaves (rake), whose totals are known and go to their parents.  What remains has less than half the nodes,
    so even a deep tree takes few rounds.  The chains are then put back, latest first: a node's total is that
    of its chain's end and of the nodes on the way.  Returns ``node`` and ``values``; an empty tree gives none.
    """
    tree, leaves, chains = staged(tree.select("node", "parent", *values), "tree"), [], []
    while not tree.isEmpty():
        children = (tree.where("parent is not null").groupBy(F.col("parent").alias("node"))
                    .agg(F.count("*").alias("children"), F.min("node").alias("child")))
        tree = staged(tree.join(children, "node", "left"), "tree")
        single, others = tree.where("children = 1"), tree.where("children is null or children > 1")
        ends = _follow_chains(single.select("node", F.col("child").alias("next"), *values), values)
        inner = single.select(F.col("child").alias("node"))
        tops = staged(single.select("node", "parent").join(inner, "node", "left_anti").join(ends, "node"), "chain-tops")
        above = tops.select(F.col("next").alias("node"), F.col("parent").alias("above"), F.lit(True).alias("below_chain"))
        others = staged(others.join(above, "node", "left")
                        .withColumn("parent", F.when(F.col("below_chain"), F.col("above")).otherwise(F.col("parent")))
                        .select("node", "parent", "children", *values), "tree")
        raked = others.where("children is null")
        gained = (raked.select("parent", *values).unionByName(tops.select("parent", *values)).where("parent is not null")
                  .groupBy(F.col("parent").alias("node")).agg(*[F.sum(v).alias(f"{v}_gained") for v in values]))
        leaves.append(raked.select("node", *values))
        chains.append(ends)
        tree = staged(others.where("children > 1").join(gained, "node", "left").select(
            "node", "parent", *[(F.col(v) + F.coalesce(f"{v}_gained", F.lit(0))).alias(v) for v in values]), "tree")
    totals = tree.select("node", *values)
    for found in leaves:
        totals = totals.unionByName(found)
    for ends in reversed(chains):
        known = totals.select(F.col("node").alias("next"), *[F.col(v).alias(f"{v}_end") for v in values])
        back = lookup(ends, known, "next").select("node", *[(F.col(v) + F.col(f"{v}_end")).alias(v) for v in values])
        totals = staged(totals.unionByName(back), "totals")
    return totals


def _hashes_of_joined_ids(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each ``node``: the SHA-256 of its ``conv_id`` in ascending order, joined by commas.

    Ids are joined in chunks first; the chunks of a node stream through one task, which holds one at a time.
    """
    chunk = F.col("conv_id") - F.pmod(F.col("conv_id"), F.lit(CHUNK_IDS))
    chunks = (ends.groupBy("node", chunk.alias("chunk")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
              .select(F.col("node.a").alias("a"), F.col("node.b").alias("b"), "chunk",
                      F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows_of(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"a": a, "b": b, "ends_sha256": h} for a, b, h in found],
                                              pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))

        node, state = None, hashlib.sha256()
        for batch in batches:
            found = []
            for a, b, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if (a, b) != node:
                    if node:
                        found.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield rows_of(found)
        if node:
            yield rows_of([(*node, state.hexdigest())])

    return (chunks.repartition("a", "b").sortWithinPartitions("a", "b", "chunk")
            .mapInArrow(digest, "a long, b long, ends_sha256 string")
            .select(F.struct("a", "b").alias("node"), "ends_sha256"))


def _with_shared_openings(turns: DataFrame, opening_of: Column, opening_turns: Column) -> tuple[DataFrame, DataFrame]:
    """Replace each conversation's first ``opening_turns`` turns by those of conversation ``opening_of``.

    Returns the turns with their new place ``depth``, from 1, and every conversation with its new length.
    """
    ranked = staged(balanced_shards(turns, "words", ["conv_id", "turn", "role", "head", "content"], 1)
                    .select("conv_id", "content", "words", "slot"), "turns")
    lengths = staged(ranked.groupBy("conv_id").agg(F.min("slot").alias("first"), F.count("*").alias("n")), "lengths")
    openings = lengths.select(F.col("conv_id").alias("opening"), F.col("n").alias("opening_n"))
    sizes = staged(lengths.withColumn("opening", opening_of).withColumn("h", opening_turns.cast("long"))
                   .join(openings, "opening", "left")
                   .withColumn("opened", F.least("h", F.coalesce("opening_n", F.lit(0))))
                   .withColumn("length", F.col("opened") + F.greatest(F.col("n") - F.col("h"), F.lit(0)))
                   .select("conv_id", "first", "opening", "h", "opened", "length"), "lengths")
    placed = staged(lookup(ranked, sizes, "conv_id").withColumn("place", F.col("slot") - F.col("first") + 1)
                    .select("conv_id", "place", "content", "words", "h", "opened"), "turns")
    own = placed.where("place > h").withColumn("depth", F.col("place") - F.col("h") + F.col("opened"))
    most = sizes.agg(F.coalesce(F.max("opened"), F.lit(0))).first()[0]
    taken = (placed.where(F.col("place") <= most).select(F.col("conv_id").alias("opening"), F.col("place").alias("depth"),
                                                         "content", "words")
             .join(sizes.select("conv_id", "opening", "opened").where("opened > 0"), "opening").where("depth <= opened"))
    columns = ["conv_id", "depth", "content", "words"]
    return own.select(*columns).unionByName(taken.select(*columns)), sizes.select("conv_id", "length")


def prefix_trie(conversations: DataFrame, opening_of: Column, opening_turns: Column) -> DataFrame:
    """One row per distinct beginning of the ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node stands for a sequence of ``depth`` turns, equal in role and text, that some conversation starts with;
    the root has none.  ``opening_of`` and ``opening_turns`` (columns over ``conv_id``) say whose first turns
    replace as many of a conversation's own.  Returns ``conv_id`` (the smallest of the conversations that start
    so), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes of the
    subtree), ``saved_tokens`` (words of the subtree that a shared prefix cache needs to read only once) and
    ``ends_sha256`` (of the ids of the conversations that end there).

    Turns are ordered with a null ``turn`` first; equal ones by role and text.  Repeated rows are turns of their
    own.  Null roles and texts count as empty, rows without ``conv_id`` are left out, other columns are ignored,
    and an empty table gives no row.  A prefix is known by 128 bits that combine its turns' hashes, so a very
    long conversation is split over tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.substring(text, 1, 64).alias("head"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("content"), word_count("text").alias("words"))
    rebuilt, lengths = _with_shared_openings(turns, opening_of, opening_turns)

    tagged = staged(rebuilt.select("*", F.floor(F.col("depth") / BLOCK_TURNS).alias("block"),
                                   F.xxhash64(F.lit(1), "depth", "content").alias("a"),
                                   F.xxhash64(F.lit(2), "depth", "content").alias("b")).drop("content"), "turns")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    blocks = (tagged.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
              .select("conv_id", "block", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"]))
    prefixes = tagged.select("*", *[F.bit_xor(c).over(so_far).alias(f"{c}_here") for c in "ab"]).join(blocks, ["conv_id", "block"])
    node = F.struct(*[F.col(f"{c}_before").bitwiseXOR(F.col(f"{c}_here")).alias(c) for c in "ab"])
    prefixes = staged(prefixes.select("conv_id", "depth", "words", "a", "b", node.alias("node"))
                      .select("conv_id", "depth", "words", "node", F.struct(
                          *[F.col(f"node.{c}").bitwiseXOR(F.col(c)).alias(c) for c in "ab"]).alias("parent")), "prefixes")

    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    members = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    nodes = (prefixes.groupBy("node").agg(F.min("depth").alias("depth"), F.min("parent").alias("parent"),
                                          F.min("words").alias("words"), *members)
             .unionByName(lengths.agg(*members).where("n_convs > 0").select(
                 root.alias("node"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("struct<a:long,b:long>").alias("parent"),
                 F.lit(0).cast("long").alias("words"), "conv_id", "n_convs")))
    nodes = staged(nodes, "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = staged(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie-nodes")

    totals = subtree_totals(nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                         ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")),
                            ["n_leaves", "saved_tokens"])
    last = prefixes.join(lengths, "conv_id").where("depth = length").select("conv_id", "node")
    ends = _hashes_of_joined_ids(last.unionByName(lengths.where("length = 0").select("conv_id", root.alias("node"))))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (lookup(nodes, parents, "parent").join(totals, "node").join(ends, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
