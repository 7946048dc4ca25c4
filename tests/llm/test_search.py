"""Near duplicates, web archives and top-k search against brute force on small made-up rows."""

import hashlib
import math
import random

import numpy as np

import corpus_pipeline
from rxdemand.llm import near_duplicates, top_k, vector_blocks, warc


def test_near_duplicates_group_copies_and_edits(spark):
    rng = random.Random(4)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    rows, group = [], {}
    for g in range(30):
        base = text(rng.choice([30, 200, 900]))
        for copy in range(rng.choice([1, 2, 6])):
            words = list(base)
            if copy % 2:  # the last word of a short text is in one shingle only
                words[rng.randrange(len(words)) if len(words) > 30 else -1] = "changed"
            group[len(rows)] = g
            rows.append((len(rows), " ".join(words), "x"))
    odd = [(500, None, None), (501, "", None), (502, "one", None), (503, "ONE", None), (None, "lost", None)]
    docs = spark.createDataFrame([*rows, *odd, rows[0]], "doc_id long, text string, class_id string")
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(rows) + len(odd) + 1
    got = {r["doc_id"]: r["class_id"] for r in found}
    assert got.pop(None) is None
    want = {i: min(j for j in group if group[j] == group[i]) for i in group} | {500: 500, 501: 500, 502: 502, 503: 502}
    assert got == want
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_link_every_candidate_of_a_crowded_band(spark):
    """Edited copies resemble their original, but not each other nor the ends of their bands."""
    rng = random.Random(8)
    rows = []
    for family in range(2):
        base = [f"f{family}w{i}" for i in range(400)]
        for copy in range(60):
            words = list(base)
            for at in rng.sample(range(0, 400, 8), 0 if copy == 31 else 8):
                words[at] = f"edit{rng.random()}"
            rows.append((family * 100 + copy, " ".join(words)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i // 100 * 100 for i, _ in rows}


def test_blocks_of_a_band_find_links_that_its_ends_and_centre_miss(spark, monkeypatch):
    """Pairs of similar texts among many that only share a band: every pair is found, in blocks of any size."""
    monkeypatch.setattr(near_duplicates, "BLOCK_LOAD", 7)
    monkeypatch.setattr(near_duplicates, "band_keys", lambda texts, words, bands, rows: np.tile(np.arange(bands), (len(texts), 1)))
    text = lambda i: " ".join(f"t{i // 2 if i < 40 else 99}w{k}" for k in range(50)) + f" end{i}"
    docs = spark.createDataFrame([(i, text(i)) for i in range(60)], "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, bands=3).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i // 2 * 2 if i < 40 else 40 for i in range(60)}


def test_one_of_each_text_stays_whatever_its_id(spark):
    rows = [(None, "first text"), (None, "second text"), (7, "third text"), (7, "fourth text"), (9, "third text"), (None, "third text"), (5, "fifth text"), (4, "fifth text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted(map(str, got)) == sorted(str(r) for r in docs.collect() if tuple(r) not in {(9, "third text"), (None, "third text"), (5, "fifth text")})


def test_signatures_estimate_probability_jaccard():
    a, b = (near_duplicates.shingles(t.encode(), 2) for t in ("a b c d e f g a b a b", "a b c d e x g a b"))
    everything = sorted({*a[0], *b[0]})
    x, y = (np.array([dict(zip(*s)).get(v, 0) for v in everything]) for s in (a, b))
    exact = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in range(len(x)) if x[i] and y[i])
    assert abs(near_duplicates.probability_jaccard(a, b) - exact) < 1e-12
    first, second = near_duplicates.signatures([a, b], 20_000)
    assert abs((first == second).mean() - exact) < 0.02


def test_similarity_right_at_the_threshold():
    for k in range(1, 80):
        a, b = ((np.arange(start, start + 9 * k, dtype=np.uint64), np.ones(9 * k)) for start in (0, k))
        assert near_duplicates.probability_jaccard(a, b) == near_duplicates.probability_jaccard(b, a) == 0.8


def test_archives_round_trip(spark, tmp_path):
    long, odd = "<p>" + "é" * 200, "a\r\n\r\nb"
    pages = [(5, "http://a/1", long), (3, None, long), (9, "http://a/\n2", long), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "u", odd), (6, "u", odd)]
    table = spark.createDataFrame([(*p, "other") for p in pages], "page_id long, url string, html string, payload string")
    index = warc.write_archives(table, str(tmp_path / "warc"), "2025-01-01T00:00:00Z")
    rows = warc.read_records(index, str(tmp_path / "warc")).collect()
    got = sorted((int(r["page_id"]), r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in rows)
    revisits = {5: "3", 9: "3"}
    data = {i: (html or "").encode() for i, _, html in pages}
    want = sorted((i, "revisit" if i in revisits else "response", revisits.get(i), len(data[i]), hashlib.sha256(data[i]).hexdigest()) for i, _, _ in pages)
    assert got == want
    assert all(r["payload"] == data[int(r["page_id"])] for r in rows if r["record_type"] == "response")
    assert warc.read_records(index.where("page_id = '3'"), str(tmp_path / "warc")).count() == 1
    assert warc.read_records(index.limit(0), str(tmp_path / "warc")).count() == 0


def test_reading_tasks_follow_the_archives_bytes(spark, tmp_path, monkeypatch):
    pages = spark.range(300).selectExpr("id page_id", "'u' url", "repeat(sha2(string(id), 512), 20) html").repartition(6)
    index = warc.write_archives(pages, str(tmp_path), "2025-01-01T00:00:00Z")
    total = index.agg({"length": "sum"}).first()[0]
    for size in (total, total // 12):
        monkeypatch.setattr(warc, "BLOCK_BYTES", size)
        rows = warc.read_records(index, str(tmp_path))
        assert rows.rdd.getNumPartitions() == -(-total // size) and rows.select("page_id").distinct().count() == 300


def _best(rows, k, factor=64):
    """The k best other rows of every row whose id is divisible by 20, by brute force."""
    whole = {i: [math.floor(x * factor) for x in v] for i, v in rows}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a], whole[b]))
    best = {q: sorted((-score(q, i), i) for i in whole if i != q)[:k] for q in whole if q % 20 == 0}
    return {(q, rank, i, -s) for q, found in best.items() for rank, (s, i) in enumerate(found, 1)}


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(6)
    small = (rng.integers(-3, 4, (400, 5)) / 64 + 1e-4).tolist()
    even = [[2.0 * (i == j) for j in range(5)] for i in range(5)]
    large = (rng.integers(-4, 5, (20, 5)) * 1e6 + 0.5).tolist()
    rows = list(enumerate([*small, *even, [], [0.0] * 5, [1.0], *large, [64.0, 64.0], [2.0, 0.0]])) + [(1000, [4.0] * 5), (1020, []), (1040, [1e6] * 5)]
    left_out = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 5), (903, [float("inf")]), (None, [1.0] * 5)]
    table = top_k.quantise(spark.createDataFrame([*rows, *left_out, rows[7]], "vec_id long, embedding array<double>"))
    assert {tuple(r) for r in top_k.top_k(table, table.where("id % 20 = 0"), k=9).collect()} == _best(rows, 9)
    assert top_k.top_k(table.where("id = 20"), table.where("id = 20")).count() == 0
    assert top_k.top_k(table.limit(0), table.limit(0)).count() == 0


def test_bit_slices_hold_vectors_of_any_size():
    rng = np.random.default_rng(7)
    for _ in range(60):
        low, high = sorted(rng.integers(-(1 << int(rng.integers(1, 50))), 1 << int(rng.integers(1, 50)), 2).tolist())
        rows, query = rng.integers(low, high + 1, (70, 3)), rng.integers(-9, 10, 3) * 2
        ids, scores = top_k.BitSlices(np.arange(70), rows).top(-1, query, 5)
        assert sorted(zip((-scores).tolist(), ids.tolist())) == sorted(zip((-(rows @ query)).tolist(), range(70)))[:5]
