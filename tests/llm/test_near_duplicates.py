"""SimHash groups, MinHash likeness and repeated passages against brute force, over made-up words."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from taskledger.llm import components, minhash, simhash, suffix_dedup


def words(n, seed):
    rnd = random.Random(seed)
    return [f"w{rnd.randrange(100_000)}" for _ in range(n)]


def docs_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def reachable(links):
    """Smallest member of each node's component."""
    root = {x: x for pair in links for x in pair}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= (root[a], root[b]) != (low, low)
            root[a] = root[b] = low
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, x) for x in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    got = {r["node"]: r["root"] for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {node: root for node, root in reachable(links).items() if node != root}


@pytest.mark.parametrize("variants", [40, 400])
def test_fingerprints_within_two_bits_are_linked(spark, variants):
    rnd, centre = random.Random(variants), 0x123456789ABCDEF0
    prints = {centre} | {rnd.getrandbits(64) for _ in range(200)}
    while len(prints) < 200 + variants:
        prints.add(centre ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 2).collect()
    assert all(((r["a"] ^ r["b"]) & (2 ** 64 - 1)).bit_count() <= 2 for r in links)
    expected = reachable([(a, b) for a in signed for b in signed
                          if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2])
    assert reachable([(r["a"], r["b"]) for r in links]) == expected


def test_copies_and_texts_without_words_are_grouped(spark):
    text = " ".join(words(200, 1))
    rows = docs_df(spark, [text, text.upper(), None, "", " \n", " ".join(words(200, 2)), "one two"])
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(rows, 3, 2).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 2, 4: 2, 5: 5, 6: 6}


def test_empty_table_has_no_groups_and_no_passages(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(none, 3, 2).collect() == []
    assert suffix_dedup.repeated_passages(none).collect() == []


def test_likeness_estimates_the_jaccard_similarity(spark):
    base = words(900, 3)
    rows = spark.createDataFrame([(" ".join(base), " ".join(base[:900 - cut] + words(cut, cut))) for cut in (0, 100, 450, 900)]
                                 + [(None, ""), ("a b", "a b")], "a string, b string")
    got = [r[0] for r in rows.select(minhash.likeness(minhash.fingerprint(F.col("a")), minhash.fingerprint(F.col("b")))).collect()]
    assert got[0] == got[4] == got[5] == 1 and abs(got[1] - 0.8) < 0.15 and abs(got[2] - 0.33) < 0.15 and got[3] < 0.05


def test_similar_documents_are_found_and_verified(spark):
    base = words(400, 5)
    rows = docs_df(spark, [" ".join(base), " ".join(base[:390]), " ".join(base[:200]), " ".join(base), None])
    queries = rows.where("doc_id = 0").withColumnRenamed("doc_id", "query_id")
    got = {r["doc_id"]: r["similarity"] for r in minhash.similar_documents(queries, rows).collect()}
    assert got == {0: 1.0, 3: 1.0, 1: pytest.approx(386 / 396)}


def test_no_pair_just_above_the_threshold_is_missed(spark):
    texts = [words(400, 1000 + n) for n in range(300)]
    queries = docs_df(spark, [" ".join(text) for text in texts]).withColumnRenamed("doc_id", "query_id")
    got = minhash.similar_documents(queries, docs_df(spark, [" ".join(text[:322]) for text in texts])).collect()
    assert sorted((r["query_id"], r["doc_id"]) for r in got) == [(n, n) for n in range(300)]
    assert all(r["similarity"] == pytest.approx(318 / 396) for r in got)


def test_shared_passages_are_kept_once(spark):
    passage, short = words(70, 10), words(45, 11)
    own = [words(120, 20 + n) for n in range(30)]
    texts = [" ".join(w[:60] + passage + w[60:]) for w in own[:25]] + [" ".join(w[:60] + short + w[60:]) for w in own[25:]]
    rows = docs_df(spark, [*texts, None, "few words"]).withColumn("row", F.lit("clashing name"))
    found = {r["doc_id"]: r for r in suffix_dedup.repeated_passages(rows).collect()}
    assert sorted(found) == list(range(25))
    assert all([tuple(s) for s in r["repeats"]] == [(60, 70)] for r in found.values())
    assert not found[0]["removals"] and all(len(found[n]["removals"]) == 1 for n in range(1, 25))
    kept = {r["doc_id"]: r["text"] for r in suffix_dedup.remove_repeats(rows).collect()}
    assert kept[0] == texts[0] and kept[3] == " ".join(own[3]) and kept[26] == texts[26]
    assert kept[30] is None and kept[31] == "few words"


def test_repeats_are_found_around_a_very_common_line(spark):
    line = words(45, 12)
    leads = [words(7, 100 + n // 2) for n in range(16)] + [words(7, 200 + n) for n in range(150)]
    rows = docs_df(spark, [" ".join(words(30, 400 + n) + lead + line + words(30, 600 + n)) for n, lead in enumerate(leads)])
    found = {r["doc_id"]: r for r in suffix_dedup.repeated_passages(rows).collect()}
    assert sorted(found) == list(range(16))
    assert all([tuple(s) for s in r["repeats"]] == [(30, 52)] for r in found.values())
    assert all(len(r["removals"]) == n % 2 for n, r in found.items())


def test_repeated_rows_are_one_document(spark):
    text, other = " ".join(words(80, 13)), " ".join(words(80, 14))
    rows = spark.createDataFrame([(1, text), (1, text), (2, other), (2, other), (3, other)], "doc_id long, text string")
    found = {r["doc_id"]: (r["repeats"], r["removals"]) for r in suffix_dedup.repeated_passages(rows).collect()}
    assert found == {2: ([(0, 80)], []), 3: ([(0, 80)], [(0, 80)])}
    assert sorted(map(tuple, suffix_dedup.remove_repeats(rows).collect())) == [(1, text)] * 2 + [(2, other)] * 2


def test_every_passage_survives_somewhere(spark):
    rnd = random.Random(4)
    parts = [words(rnd.randrange(50, 90), 50 + n) for n in range(12)]
    texts = [" ".join(w for k in range(5) for w in rnd.choice(parts) + words(3, rnd.random())) for _ in range(40)]
    rows = docs_df(spark, texts).repartition(7)
    left = " ".join(r["text"] for r in suffix_dedup.remove_repeats(rows).collect())
    used = [p for p in parts if any(" ".join(p) in t for t in texts)]
    assert all(len(re.findall(re.escape(" ".join(p)), left)) == 1 for p in used)
