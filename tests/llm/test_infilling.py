"""Fill-in-the-middle against a plain version, on made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxdemand.llm.infilling import SPAN, Bitmap, BoundarySet, Runs, SortedArray, container, fill_in_middle, restore

PARTS = ["word", " ", "Two", "\n", "é", "日本", "😀", "<", "P", ">", "S>", "<M", "12", "it's", "ſ", "K"]


def _plain_version(key, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_a_plain_version(spark):
    rng = random.Random(4)
    texts = ["", None, "a", "a" * 200_000, "?" * 150_000, "a b" * 70_000, "<P>", "x<S>y", "<M>", "<<S", "M>", "plain words only"]
    texts += ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(2000)]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(None, "no key here", 7), (5, "again", 7), (5, "again", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(3)
    made = fill_in_middle(docs).withColumn("restored", restore(F.col("output"), F.col("form"))).collect()
    want = sorted((str(i), *map(str, _plain_version(i, t or "")), t or "") for i, t, _ in rows)
    assert sorted((str(r[0]), *map(str, r[1:])) for r in made) == want
    assert {r["form"] for r in made} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("kind,values", [
    (SortedArray, np.arange(0, SPAN, 97)),
    (Bitmap, np.flatnonzero(np.random.default_rng(1).random(SPAN) < 0.5)),
    (Runs, np.concatenate((np.arange(10, 30_000), np.arange(40_000, SPAN)))),
    (Runs, np.arange(SPAN)),
])
def test_containers_select(kind, values):
    made = container(values)
    assert type(made) is kind
    assert (made.select(np.arange(len(values))) == values).all()


def test_boundary_set_selects_across_containers():
    rng = np.random.default_rng(2)
    dense = np.flatnonzero(rng.random(3 * SPAN) < 0.4)
    positions = np.concatenate(([3], dense + SPAN, np.arange(6 * SPAN, 7 * SPAN + 5), [9 * SPAN]))
    found = BoundarySet(positions)
    assert {type(c) for c in found.containers} == {SortedArray, Bitmap, Runs}
    ranks = rng.permutation(len(positions))
    assert (found.select(ranks) == positions[ranks]).all()
