"""Encoders, token files, packing and token counts against the tokenizer libraries, on made-up texts."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from rxdemand.llm import packing, token_files
from rxdemand.llm.bpe import WordBpe
from rxdemand.llm.texts import ids_crc32
from rxdemand.llm.token_counts import PieceCounter
from rxdemand.llm.tokens import TextEncoder

PARTS = [" ", "  ", "\n", "\t", "a", "the", "é", "'s", "12", "<|endoftext|>", ".", "\xa0", "\x1c", "日本", "Σ", " x", "!!", "İ",
         "aaaa", "ß", "ing", "́", "😀", "th", "er", "on", "\x85", "▁", "\r\n"]


def _texts(n=3000):
    rng = random.Random(2)
    return ["", " ", None, "word " * 3000, *("".join(rng.choices(PARTS, k=rng.randint(0, 25))) for _ in range(n))]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("encoder,name", [(TextEncoder, "byte_bpe_50k.json"), (WordBpe, "word_bpe_49k.json")])
def test_encoders_equal_the_library(encoder, name):
    library, own, texts = Tokenizer.from_file(_path(name)), encoder(_path(name)), _texts()
    for part in (texts, [t for t in texts if t and "<|" not in t]):
        ids, ends = own.encode(pa.array(part, pa.string()))
        got = [ids[a:b].tolist() for a, b in zip(ends, ends[1:])]
        assert got == [library.encode(t or "", add_special_tokens=False).ids for t in part]
        if encoder is WordBpe:
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
            assert own.decode(lists).to_pylist() == [library.decode(i, skip_special_tokens=False) for i in got]


def test_token_counts_equal_the_library_with_ties():
    # "ab" + "c" and "a" + "bc" tie; so do "aa" + "a" and "a" + "aa".
    pieces = [("▁", -1.0), ("a", -2.0), ("b", -2.5), ("c", -2.0), ("ab", -3.0), ("bc", -3.0), ("aa", -3.0), ("▁a", -2.5), ("é", -4.0)]
    vocabulary = [("<unk>", 0.0), *pieces, *((f"<0x{i:02X}>", 0.0) for i in range(256))]
    library = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    rng = random.Random(3)
    texts = ["", " ", *("".join(rng.choices("aabbcc é日", k=rng.randint(0, 12))) for _ in range(2000))]
    want = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert PieceCounter(pieces).count_texts(pa.array(texts)).tolist() == want


def test_token_files_round_trip(spark, tmp_path):
    texts = _texts(60)
    docs = spark.createDataFrame([(i * 7 % 64, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    path, library = str(tmp_path / "ids"), Tokenizer.from_file(_path("byte_bpe_50k.json"))
    token_files.write_token_files(docs, path, _path("byte_bpe_50k.json"), end_id=0, files=5)
    got = {r["doc_id"]: (r["start"], r["n_tokens"], r["crc"]) for r in token_files.with_starts(spark, path, ids_crc32("ids"), "crc").collect()}
    start = 0
    for key, text in sorted((i * 7 % 64, t) for i, t in enumerate(texts)):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert got[key] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.read_token_files(spark, path, low=10, high=20).count() == 10


def test_packing_fills_sequences(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*_texts(300), "the end", "the end"])], "doc_id long, text string")
    pieces = packing.token_pieces(docs, _path("byte_bpe_50k.json"), end_id=2, capacity=64)
    rows = packing.pack(pieces.withColumn("offset", F.lit(-1)), capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    assert rows.doc_id.nunique() == docs.count() and (rows.ids.map(len) == rows.length).all()
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 64
    assert rows.sequence_id.nunique() <= 1.02 * -(-rows.length.sum() // 64)
    library = Tokenizer.from_file(_path("byte_bpe_50k.json"))
    whole = rows.sort_values(["doc_id", "piece"]).groupby("doc_id").ids.agg(lambda p: [i for x in p for i in x])
    for r in docs.collect():
        assert whole[r["doc_id"]] == [*library.encode(r["text"] or "", add_special_tokens=False).ids, 2]
    assert packing.pack(pieces.limit(0), capacity=64).count() == 0


def test_fullest_combination():
    assert packing.fullest({7: 1, 5: 2, 3: 1}, 12) == {7: 1, 5: 1}
    plan = packing.plan_packing({6: 4, 4: 4, 10: 1}, 10)
    assert plan.sequences == 5
