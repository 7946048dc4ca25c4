"""Packing into windows, on made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rxdemand.llm.window_packing import OpenWindows, best_fit, pack_documents
from rxdemand.llm.word_tokens import WordTokens
from tests.llm.test_tokens import _path, _texts


def test_word_tokens_equal_the_library():
    library, own = Tokenizer.from_file(_path("word_bpe_49k.json")), WordTokens(_path("word_bpe_49k.json"))
    texts = [*_texts(), "end.\nStart \x1c x\x0by", "<|endoftext|>a", "</w> a</w>b", "It's. 's. a.'s b.. 't ?! e.g. ÀÉ.\n ŸİŉK Ω. x.y, 3. é."]
    for part in (texts, texts[:1000]):
        ids, ends = own.encode(pa.array(part, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [library.encode(t or "", add_special_tokens=False).ids for t in part]


def test_tokens_that_cross_words_are_refused():
    with pytest.raises(ValueError):
        WordTokens(_path("byte_bpe_50k.json"))


def test_tightest_room():
    windows = OpenWindows(10)
    assert windows.tightest(1) is None and windows.emptiest() is None
    for room in (3, 7, 10):
        windows.add(room, room * 10, 1)
    assert [windows.tightest(n) for n in (1, 3, 4, 7, 8, 10)] == [3, 3, 7, 7, 10, 10]
    assert windows.take(7) == (70, 1) and windows.tightest(4) == 10 and windows.emptiest() == (10, 100)


def _one_by_one(lengths, capacity):
    """Rooms left by best-fit decreasing, a piece at a time."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        room = min(fitting, default=capacity)
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
    return sorted(rooms)


def test_counts_pack_as_single_pieces_do():
    rng = random.Random(1)
    for _ in range(200):
        capacity = rng.choice([8, 13, 32])
        counts = {n: rng.randint(1, 9) for n in rng.sample(range(1, capacity + 1), rng.randint(1, 8))}
        layout = best_fit(counts, capacity)
        filled = {}
        for length, count in counts.items():
            for number in range(count):
                window, offset = (int(x[0]) for x in layout.place(*(pa.array([v]).to_numpy() for v in (length, number))))
                filled.setdefault(window, []).append((offset, length))
        for pieces in filled.values():
            ends = [offset + length for offset, length in sorted(pieces)]
            assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]]
        left = sorted(capacity - sum(n for _, n in pieces) for pieces in filled.values())
        assert left == _one_by_one([n for n, count in counts.items() for _ in range(count)], capacity)


def test_documents_survive_packing(spark):
    texts = [*_texts(300), "the end", "the end"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(3)
    rows = pack_documents(docs, _path("word_bpe_49k.json"), end_id=1, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    rows["ids"] = [np.frombuffer(ids, "<u4").tolist() for ids in rows.ids]
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all() and (rows.ids.map(len) == rows.length).all()
    sizes = rows.groupby("sequence_id").length.sum()
    padding = sum(64 - n for n in sizes if n & (n - 1))
    assert sizes.max() <= 64 and padding <= 0.01 * sizes.sum()
    library = Tokenizer.from_file(_path("word_bpe_49k.json"))
    for key, pieces in rows.sort_values(["doc_id", "start"]).groupby("doc_id"):
        ids = [i for piece in pieces.ids for i in piece]
        assert ids == [*library.encode(texts[key] or "", add_special_tokens=False).ids, 1]
        assert (pieces.doc_tokens == len(ids)).all() and (pieces.length.cumsum() - pieces.length == pieces.start).all()


def test_odd_tables_pack(spark):
    docs = spark.createDataFrame([(None, None), (None, "a b"), (3, "a b"), (3, "a b")], "doc_id long, text string")
    assert pack_documents(docs, _path("word_bpe_49k.json"), end_id=1).agg({"length": "sum"}).first()[0] == 10
    assert pack_documents(docs.limit(0), _path("word_bpe_49k.json"), end_id=1).count() == 0
