"""Packing, mixing, sharding, search, scoring, languages and page text on small made-up tables."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from taskledger.llm import html_text, jobs, language_id, language_model, mixing, neighbours, packing, sharding, staging

ODD_TEXTS = [None, "", " \t\n", "one", "one", "word " * 3000, "Ünï çødé — “x”", "a  b\nc"]


def docs_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_packed_ids_are_the_tokenizers_own(spark):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file("word_bpe_49k.json")
    own, rows = Tokenizer.from_file(path), packing.pack_documents(docs_df(spark, ODD_TEXTS), path, 512).collect()
    pieces = {(r["doc_id"], r["piece"]): r for r in rows}
    for doc_id, text in enumerate(ODD_TEXTS):
        ids = own.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), 512)):
            row = pieces.pop((doc_id, piece))
            part = np.array(ids[at:at + 512], "<u4").tobytes()
            assert (row["start"], row["length"], row["ids_crc32"]) == (at, len(part) // 4, zlib.crc32(part))
    assert not pieces
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), lambda r: r["sequence_id"]):
        at = 0
        for row in group:
            assert row["offset"] == at
            at += row["length"]
        assert at <= 512


def test_bins_match_exhaustive_packing():
    rnd = random.Random(1)

    def fewest(sizes, bins):
        if not sizes:
            return len(bins)
        tries = [fewest(sizes[1:], bins[:i] + [b + sizes[0]] + bins[i + 1:]) for i, b in enumerate(bins) if b + sizes[0] <= 20]
        return min([*tries, fewest(sizes[1:], [*bins, sizes[0]])])

    for _ in range(40):
        sizes = sorted((rnd.randrange(1, 21) for _ in range(7)), reverse=True)
        plan = packing.complete_bins(np.bincount(sizes, minlength=21), 20)
        assert Counter(x for times, lengths in plan for x in lengths * times) == Counter(sizes)
        assert all(sum(lengths) <= 20 for _, lengths in plan)
        assert sum(times for times, _ in plan) == fewest(sizes, [])
    assert packing.complete_bins(np.zeros(21, int), 20) == []


def test_bins_go_back_on_several_choices():
    plan = packing.complete_bins(np.bincount([27] * 2 + [32] * 3 + [45] * 3, minlength=101), 100)
    assert sum(times for times, _ in plan) == 3


def test_mix_meets_targets_and_reruns_agree(spark):
    rnd = random.Random(2)
    rows = [(n, f"s{n % 4}" if n % 5 else None, "w " * rnd.randrange(0, 40)) for n in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("clashing"))
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(text.split())
    plan = {r["source"]: r for r in mixing.mixing_plan(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size")), [3, 1, 2], 1.5, 2).collect()}
    assert sum(r["target"] for r in plan.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(r["target"] <= 2 * sizes[s] + 1e-6 for s, r in plan.items())
    mixed = mixing.mix_documents(docs, [3, 1, 2], 1.5, 2)
    taken, copies = Counter(), Counter()
    for row in mixed.collect():
        taken[row["source"]] += len(row["text"].split())
        copies[row["doc_id"]] += 1
    assert mixed.columns == docs.columns and max(copies.values()) <= 2
    assert all(abs(taken[s] - r["target"]) <= 40 for s, r in plan.items())
    again = Counter(r["doc_id"] for r in mixing.mix_documents(docs.repartition(5), [3, 1, 2], 1.5, 2).collect())
    assert again == copies
    words = {doc_id: len(text.split()) for doc_id, _, text in rows}
    long, short = (np.mean([copies[d] for d, n in words.items() if low <= n < low + 10]) for low in (30, 0))
    assert long > short
    assert mixing.mix_documents(docs.limit(0), [3, 1, 2], 1.5, 2).collect() == []


def test_shards_are_contiguous_balanced_and_gapless(spark):
    rows = [(n // 3, 1 + n % 50) for n in range(5000)] + [(None, None)] * 5
    got = sharding.balanced_shards(spark.createDataFrame(rows, "id long, size long"), "size", ["id"], 7).collect()
    sizes, slots, last = Counter(), Counter(), -1
    for row in sorted(got, key=lambda r: (r["shard"], r["slot"])):
        assert row["slot"] == slots[row["shard"]] and (row["id"] or 0) >= last
        slots[row["shard"]] += 1
        sizes[row["shard"]] += row["size"] or 0
        last = row["id"] or 0
    assert len(got) == len(rows) and len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 100
    assert sharding.balanced_shards(spark.createDataFrame([], "id long, size long"), "size", ["id"], 7).collect() == []


def test_neighbours_against_brute_force(spark):
    random_ = np.random.default_rng(3)
    stored = random_.standard_normal((1500, 24)).astype(np.float32)
    stored[5:25] = stored[4]
    rows = [(n, v.tolist()) for n, v in enumerate(stored)] + [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24),
                                                              (2003, [1.0]), (2004, [None] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 4 or vec_id >= 2000")).collect()
    found = 0
    for query in range(4, 1500, 100):
        apart = np.sqrt(((stored.astype(float) - stored[query].astype(float)) ** 2).sum(1))
        apart[query] = np.inf
        near = sorted((r for r in got if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in near] == list(range(1, 11))
        assert all(r["score"] == pytest.approx(apart[r["vec_id"]], abs=1e-12) for r in near)
        found += len({r["vec_id"] for r in near} & set(np.lexsort((np.arange(1500), apart))[:10].tolist()))
    assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == 4] == list(range(5, 15))
    assert len(got) == 150 and found >= 0.9 * 150


def test_few_texts_are_tokenised_at_once():
    batches = [pa.RecordBatch.from_pydict({"doc_id": list(range(n))}) for n in (0, 2 * packing.TEXTS_AT_ONCE + 5, 3)]
    few = list(packing.few_at_once(iter(batches)))
    assert [b.num_rows for b in few] == [packing.TEXTS_AT_ONCE, packing.TEXTS_AT_ONCE, 5, 3]
    assert [v for b in few for v in b["doc_id"].to_pylist()] == [v for b in batches for v in b["doc_id"].to_pylist()]


def test_workers_keep_no_chunks_after_packing(spark):
    def remembered(batches):
        import gc

        for batch in batches:
            held = [len(o.known) for o in gc.get_objects() if type(o).__name__ == "ChunkEncoder"]
            yield pa.RecordBatch.from_pydict({"id": pa.array([sum(held)] * batch.num_rows, pa.int64())})

    texts = [f"text{i} of{i} its{i} own{i}" for i in range(400)]
    pieces = packing.token_pieces(docs_df(spark, texts), jobs.tokenizer_file("word_bpe_49k.json"), 512, 1)
    assert len(pieces.collect()) == 400
    assert {r["id"] for r in spark.range(0, 400, 1, 4).mapInArrow(remembered, "id long").collect()} == {0}


def test_pipeline_hands_texts_over_in_batches_of_bounded_size(spark):
    own, setting = spark.newSession(), staging.BATCH_SETTING
    docs = own.range(0, 3000, 1, 1).selectExpr("id as doc_id", "repeat('word ', 1000) as text")
    corpus_pipeline.pack_sequences(own, docs, "")
    sizes = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches), "n long")
    assert max(r["n"] for r in sizes.collect()) < 5 << 20
    own.conf.set(setting, "1m")
    corpus_pipeline.pack_sequences(own, docs, "")
    assert own.conf.get(setting) == "1m"


def test_scan_compares_all_queries_of_a_list_together():
    random_ = np.random.default_rng(4)
    stored, ids = random_.standard_normal((900, 70)) + 5, random_.permutation(900)
    stored[100:400] = stored[7]
    stored[400:] += 40 * np.eye(70)[0]
    rotation = np.linalg.qr(random_.standard_normal((70, 70)))[0]
    own, near, apart = neighbours.scan(stored[:50], ids[:50], ids, stored, stored @ rotation, stored[:50] @ rotation, 10)
    assert len(own) == 500
    for query in range(50):
        exact = np.sqrt(((stored - stored[query]) ** 2).sum(1))
        exact[query] = np.inf
        wanted = np.lexsort((ids, exact))[:10]
        found = own == ids[query]
        assert near[found].tolist() == ids[wanted].tolist() and apart[found].tolist() == exact[wanted].tolist()


def test_small_distant_clusters_still_give_all_neighbours(spark):
    stored = np.random.default_rng(8).standard_normal((2000, 32))
    stored[:300] += 1000 * np.repeat(np.eye(32)[:30], 10, 0)
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(stored)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id < 300")).collect()
    for query in range(300):
        near = {r["rank"]: r["vec_id"] for r in got if r["query_id"] == query}
        own = set(range(query // 10 * 10, query // 10 * 10 + 10)) - {query}
        assert sorted(near) == list(range(1, 11)) and {near[rank] for rank in range(1, 10)} == own
    assert len(got) == 3000


def test_scores_use_exact_counts_and_favour_seen_text(spark):
    texts = ["the cat sat", "THE dog sat down", None, "the cat sat", ""] * 20
    docs = docs_df(spark, [*texts, "unseen words only"])
    model = language_model.train(docs.where("doc_id < 100").select("text"))
    counts = Counter(w for t in texts for w in [*(t or "").lower().split(), None])
    total, kinds = sum(counts.values()), len(counts)
    assert (model.tokens, model.words) == (total, kinds)
    got = {r["doc_id"]: r for r in language_model.score_documents(docs, model).collect()}
    for doc_id, text in enumerate([*texts, "unseen words only"]):
        tokens = [*(text or "").lower().split(), None]
        base = sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens)
        row = got[doc_id]
        assert row["base_score"] == pytest.approx(base) and row["n_known"] == sum(w in counts for w in tokens)
        assert row["n_tokens"] == len(tokens) and row["score"] < 0
    assert got[0]["score"] > got[0]["base_score"]


def test_rare_words_and_pairs_count_in_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FILTER_SHARE", 0.1)
    texts = ["the cat sat", "the dog sat down", "the cat ran", "a cat sat", "the the the"]
    model = language_model.train(docs_df(spark, texts).select("text"))
    tokens = [[None, *t.split(), None] for t in [*texts, "the dog ran up"]]
    words = Counter(w for t in tokens[:5] for w in t[1:])
    pairs = Counter(p for t in tokens[:5] for p in itertools.pairwise(t))
    size, caution = sum(words.values()) + len(words) + 1, language_model.CAUTION
    got = {r["doc_id"]: r["score"] for r in language_model.score_documents(docs_df(spark, [*texts, "the dog ran up"]), model).collect()}
    for doc_id, text in enumerate(tokens):
        exact = sum(np.log10((pairs[a, b] + caution * (words[b] + 1) / size) / (words[a] + caution))
                    for a, b in itertools.pairwise(text))
        assert got[doc_id] == pytest.approx(exact, abs=0.01)


def test_held_out_languages_are_recognised(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text", "lang")
    model = language_id.train_language_model(docs.where("doc_id % 2 = 0"), jobs.tokenizer_file("piece_bpe_32k.model"))
    held = docs.where("doc_id % 2 = 1 and lang is not null and text is not null")
    rows = held.select("lang", language_id.identify_language("text", model).alias("p")).collect()
    assert np.mean([r["lang"] == r["p"]["lang"] for r in rows]) > 0.95 and all(0 <= r["p"]["score"] <= 1 for r in rows)
    odd = docs_df(spark, [None, "", "12 34 ½ ² Ⅷ", "x" * 5000, "ⴰⴱ" * 3000])
    got = [r["p"] for r in odd.orderBy("doc_id").select(language_id.identify_language("text", model).alias("p")).collect()]
    assert [p["lang"] for p in got[:3]] == ["und"] * 3
    assert all(p["lang"] in model.languages and 0 < p["score"] <= 1 for p in got[3:])


def test_lattice_sums_all_segmentations():
    vocabulary = ["▁", "a", "b", "ab", "▁a", "abba", "bab"]
    numbers = {piece: n for n, piece in enumerate(sorted(vocabulary), 1)}
    weights = np.random.default_rng(1).dirichlet(np.ones(len(vocabulary) + 1), 3).T
    words = ["ab", "abbabab", "a", "bxab", "ab"]

    def total(rest):
        if not rest:
            return 1.0
        ends = [n for n in range(1, len(rest) + 1) if n == 1 or rest[:n] in numbers]
        return sum(weights[numbers.get(rest[:n], language_id.UNKNOWN)] * total(rest[n:]) for n in ends)

    lattice = language_id.Lattice(words, language_id.PieceTrie(vocabulary))
    arcs = np.log(weights)[lattice.piece]
    exact = np.log([total("▁" + word) for word in words])
    assert lattice.forward(arcs)[lattice.last] == pytest.approx(exact)
    assert lattice.backward(arcs)[lattice.first] == pytest.approx(exact)


def test_minimum_cut_is_minimal():
    rnd = random.Random(6)
    for _ in range(100):
        n = rnd.randrange(1, 8)
        costs = [rnd.uniform(-2, 2) for _ in range(n)]
        edges = [(i, j, rnd.uniform(0, 1.5)) for i in range(n) for j in range(i + 1, n) if rnd.random() < 0.5]

        def price(labels):
            return sum(-c for c, kept in zip(costs, labels) if kept) + sum(w for a, b, w in edges if labels[a] != labels[b])

        best = min(map(price, itertools.product([False, True], repeat=n)))
        assert price(html_text.minimum_cut(costs, edges)) == pytest.approx(best)


# Made-up pages.
PAGES = {
    "": "", "<!-- never closed": "", 
    "plain text only. It has sentences, and more.": "plain text only. It has sentences, and more.",
    "<nav>Menu</nav><main><h1>T</h1><p>A &amp; b<br>c</p><aside>See also</aside><form>Name</form><p>D\n e</p></main>"
    "<footer>f</footer>": "T A & b c D e",
    "<article><p><b>Open.<br><p>Next.</article><div class='comments'><p>Nice, thanks.</div>": "Open. Next.",
}


# A made-up article, whose shape alone tells it from a menu.
STORY = " ".join(["The river rose again last night, and the old bridge was closed; nobody was hurt."] * 6)


@pytest.mark.parametrize("page", [
    f"<body class='right-sidebar'><nav><a>Home</a></nav><div><p>{STORY}</p></div></body>",
    f"<form id=aspnet><div class='menu'><a>Home</a></div><div><p>{STORY}</p></div></form>",
    f"<div class='widget'><article><p>{STORY}</p></article></div><footer><a>Home</a></footer>"])
def test_names_of_wrappers_do_not_hide_the_article(spark, data_root, page):
    weights = html_text.train_block_classifier(spark.read.parquet(os.path.join(data_root, "sf0.001", "pages.parquet")))
    assert html_text.main_text(page, weights) == STORY


@pytest.mark.parametrize("menu", ["<ul>" + "<li><a>Item</a>" * 100 + "</ul>", "<table>" + "<tr><td><a>Item</a>" * 100 + "</table>",
                                  "<dl>" + "<dt>Item<dd><a>More</a>" * 100 + "</dl>", "<div>" * 100 + "Item"])
def test_long_menus_without_end_tags_end(menu):
    assert html_text.main_text(f"<nav>{menu}</nav><p>{STORY}</p>", np.array([-1, 0.5, 0, 0, 0, 0])) == STORY


def test_articles_are_extracted(spark, data_root):
    pages = spark.createDataFrame([(n, page) for n, page in enumerate([*PAGES, None])], "page_id long, html string")
    weights = html_text.train_block_classifier(spark.read.parquet(os.path.join(data_root, "sf0.001", "pages.parquet")))
    assert html_text.train_block_classifier(pages.where("page_id < 0")).tolist() == [0.0] * 6
    got = [r[0] for r in pages.orderBy("page_id").select(html_text.extract_main_text("html", weights)).collect()]
    assert got == [*PAGES.values(), ""]
