"""Quality rules, quality classifier and shared-line removal on small made-up texts."""

import random

from pyspark.sql import functions as F

from rxdemand.llm import classifier, line_dedup, quality_rules
from rxdemand.llm.perfect_hash import PerfectHash

DOCS = "doc_id long, text string, lang string, score string"


def _prose(rng, n):
    """Made-up prose: common words between invented ones."""
    return " ".join(rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.4 else "".join(rng.choices("aeinorst", k=6)) for _ in range(n))


def _corpus(spark, extra=()):
    rng = random.Random(5)
    good = [(i, _prose(rng, 120), "en", "own") for i in range(80)]
    noise = [(100 + i, " ".join(w + "$$$" for w in _prose(rng, 120).upper().split()), "en", "own") for i in range(8)]
    return spark.createDataFrame([*good, *noise, *extra], DOCS)


def test_counts_by_hand():
    text = "a b c d e f g h\na b c d e f g h\n \n$ é".encode()
    # Words, code points in them, symbols, repeated lines, words in repeated windows of eight.
    assert quality_rules.text_counts(text, text.split()) == (18, 18, 1, 1, 16)
    assert quality_rules.text_counts(b"", []) == (0, 0, 0, 0, 0)


def test_rules_reject_unlike_text_and_survive_odd_rows(spark):
    docs = _corpus(spark, [(200, None, "en", None), (201, "", None, None), (202, "one two", None, None), (202, "one two", None, None)])
    rows = quality_rules.judge(docs, quality_rules.learn_references(docs)).collect()
    kept = {r["doc_id"]: r["kept"] for r in rows}
    assert len(rows) == 92 and all(kept[i] for i in range(80)) and not any(kept[i] for i in kept if i >= 100)
    empty = docs.limit(0)
    assert quality_rules.judge(empty, quality_rules.learn_references(empty)).count() == 0


def test_rules_judge_a_rare_language_by_its_own_texts(spark):
    rng = random.Random(9)
    word = lambda: rng.choice(["и", "не", "на"]) if rng.random() < 0.4 else "".join(rng.choices("аеинорст", k=6))
    prose = [(1000 + i, " ".join(word() for _ in range(120)), "ru", None) for i in range(9)]
    noise = [(1100, " ".join(word() + "$$$ 777" for _ in range(120)), "ru", None), (1101, prose[0][1], "en", None)]
    docs = _corpus(spark, [*prose, *noise, *((2000 + i, _prose(rng, 60), "en", None) for i in range(1000))])
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(docs, quality_rules.learn_references(docs)).collect()}
    assert all(kept[i] for i, *_ in prose) and not any(kept[i] for i, *_ in noise)


def test_candidate_words_do_not_grow_with_odd_documents(spark, monkeypatch):
    """Blocks of one short document report all its words, but only words common in the whole language are looked at again."""
    rng = random.Random(3)
    texts = ["the of " + " ".join("".join(rng.choices("aeinorst", k=9)) for _ in range(18)) for _ in range(200)]
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string").repartition(50)
    looked_at = []
    build = quality_rules._references
    monkeypatch.setattr(quality_rules, "_references", lambda words, *rest: looked_at.append(words) or build(words, *rest))
    assert quality_rules.learn_references(docs).words == (b"of", b"the")
    assert looked_at == [(b"of", b"the")]


def test_classifier_on_held_out_texts(spark):
    docs = _corpus(spark, [(200, None, None, None), (200, None, None, None)])
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") < 100).cast("int").alias("quality"))
    odd = spark.createDataFrame([(0, 0), (None, 1), (1, None)], "doc_id long, quality int")
    model = classifier.train(docs, labels.where("doc_id % 3 <> 1").union(odd))
    rows = classifier.score(docs, model).collect()
    assert len(rows) == 90 and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["predicted"] == (r["doc_id"] < 100) for r in rows if r["doc_id"] % 3 == 1)
    blank = classifier.train(docs, labels.limit(0))
    assert {r["score"] for r in classifier.score(docs, blank).collect()} == {0.5}


def test_perfect_hash_is_minimal():
    import numpy as np

    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    hashed = PerfectHash.build(np.unique(keys))
    assert sorted(hashed.index(np.unique(keys)).tolist()) == list(range(len(np.unique(keys))))
    assert len(PerfectHash.build(keys[:0]).index(keys)) == 5000


def test_shared_lines_go_from_every_document(spark):
    texts = [f"Own {i}\n  SHARED line\t\n\nshared LINE" for i in range(3)] + ["shared line", None, "", "É\né", "é"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, N_LINES int")
    index = line_dedup.index_frequent_lines(docs, min_docs=3)
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in line_dedup.drop_frequent_lines(docs, index, min_docs=3).collect()}
    assert got == {**{i: (f"Own {i}\n", 4, 2) for i in range(3)}, 3: ("", 1, 1), 4: ("", 1, 0), 5: ("", 1, 0), 6: ("É\né", 2, 0), 7: ("é", 1, 0)}
    assert line_dedup.drop_frequent_lines(docs.limit(0), line_dedup.index_frequent_lines(docs.limit(0))).count() == 0
