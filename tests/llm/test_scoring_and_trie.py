"""The conversation trie, importance resampling and toxicity, against brute force and held-out labels."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from taskledger.llm import importance, prefix_trie, toxicity

CHAT = "conv_id long, turn long, role string, text string"


def trie_by_hand(rows, opening_of, opening_turns):
    own, members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [t[2:] for t in sorted(turns)] for conv, turns in own.items()}
    for conv in own:
        h = opening_turns(conv)
        turns = tuple(own.get(opening_of(conv), [])[:h] + own[conv][h:])
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        joined = ",".join(map(str, sorted(ends[node])))
        found.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                   len(children[node]), leaves[node], saved[node], hashlib.sha256(joined.encode()).hexdigest()))
    return found


def test_trie_equals_brute_force(spark):
    rnd = random.Random(3)
    # Made-up chats over few texts, so that many begin alike; some turns are null, repeated or out of order.
    rows = [(conv, rnd.choice([None, 0, 1, 2, 3, 4]), rnd.choice(["user", "assistant", None]), rnd.choice(["hi", "a b", "", None]))
            for conv in range(60) for _ in range(rnd.randrange(1, 6))]
    rows += rows[:5] + [(100, i, "user", f"turn {i}") for i in range(70)] + [(101, i, "user", f"turn {i}") for i in range(50)]
    chats = spark.createDataFrame([*rows, (None, 0, "user", "lost")], CHAT).withColumn("node", F.lit("clashing name"))
    conv = F.col("conv_id")
    found = prefix_trie.prefix_trie(chats, conv - conv % 20, F.crc32(conv.cast("string").cast("binary")) % 4).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == trie_by_hand(rows, lambda c: c - c % 20, lambda c: zlib.crc32(str(c).encode()) % 4)


def test_trie_of_an_empty_table(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], CHAT), F.col("conv_id"), F.lit(0)).collect() == []


def test_subtree_totals_of_a_chain_a_star_and_a_random_tree(spark):
    rnd = random.Random(5)
    parents = {i: i - 1 if i else None for i in range(40)}
    parents |= {100 + i: 100 if i else None for i in range(30)} | {200 + i: 200 + rnd.randrange(i) if i else None for i in range(80)}
    expected = Counter()
    for node in parents:
        above = node
        while above is not None:
            expected[above] += node + 1
            above = parents[above]
    tree = spark.createDataFrame([(n, p, n + 1) for n, p in parents.items()], "node long, parent long, size long")
    assert {r["node"]: r["size"] for r in prefix_trie.subtree_totals(tree, ["size"]).collect()} == dict(expected)


def test_checksums_equal_zlib():
    rnd = random.Random(1)
    texts = [rnd.randbytes(rnd.choice([0, 1, 5, 5, 12, 64, 65, 900])) for _ in range(300)]
    assert importance.crc32_of_all(texts).tolist() == [zlib.crc32(t) for t in texts]


def draw_by_hand(docs, target, buckets=100):
    def features(text):
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        return len(words), [zlib.crc32(f.encode()) % buckets for f in words + [" ".join(p) for p in zip(words, words[1:])]]

    found = [(doc_id, *features(text)) for doc_id, text in docs]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    rows = []
    for doc_id, words, f in found:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in f]
        weight = sum(gains) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    ranked = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(ranked[:25 * len(ranked) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


def test_importance_draw_equals_brute_force(spark):
    rnd = random.Random(2)
    words = ["Alpha", "beta", "GAMMA-ray", "été", "Ünï", "x1", "7", "“quoted”", "delta\n", "\x00", "long" * 30]
    docs = [(i, " ".join(rnd.choices(words, k=rnd.randrange(60)))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "beta " * 5000), (7, docs[7][1]), (203, "?!" * 50)]
    target = ["beta gamma ray beta", None, "été 7"]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("features", F.lit("clashing name"))
    found = importance.resample_by_importance(frame, spark.createDataFrame([(t,) for t in target], "text string"), buckets=100)
    assert sorted(map(tuple, found.collect()), key=str) == draw_by_hand(docs, target)


def test_features_of_cut_texts_are_those_of_whole_ones(monkeypatch):
    text = "one two  three-four, five " * 40

    def features():
        parts = [part for block in importance._blocks([text, None, "six"]) for part in importance._block_features(block, 1000)]
        return sum(n for _, n, _ in parts), Counter((row, int(b)) for row, _, found in parts for b in found)

    whole = features()
    for size in (1, 7, 100):
        monkeypatch.setattr(importance, "BLOCK_BYTES", size)
        assert features() == whole


def test_importance_draw_from_empty_tables(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert importance.resample_by_importance(none, some).collect() == []
    assert importance.resample_by_importance(some, none).count() == 1


def prose(rnd, insults):
    # Made-up words; the invented insults "grobblefink" and "snorkwaddle" stand for toxic language.
    words = ["".join(rnd.choices(["ta", "re", "mi", "lo", "sen", "dor"], k=rnd.randrange(1, 4))) for _ in range(80)]
    for _ in range(insults):
        words[rnd.randrange(80)] = rnd.choice(["grobblefink", "Snorkwaddle,"])
    return " ".join(words)


def test_toxicity_of_held_out_texts(spark):
    rnd = random.Random(4)
    docs = [(i, prose(rnd, 6 * (i % 5 == 0))) for i in range(400)]
    frame = spark.createDataFrame([*docs, (1000, None), (1001, ""), (1002, "ta " * 100_000), docs[0]], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(frame, labels)
    scores = {r["doc_id"]: r["score"] for r in frame.select("doc_id", toxicity.toxicity("text", model).alias("score")).collect()}
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in range(300, 400))
    assert max(scores[i] for i in (1000, 1001, 1002)) < 0.3


def test_toxicity_without_examples_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    for labels, low, high in (([], 0, 0.01), ([(1, 0)], 0, 0.01), ([(1, 1)], 0.99, 1)):
        model = toxicity.train_toxicity_model(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(low <= r[0] <= high for r in docs.select(toxicity.toxicity("text", model)).collect())
