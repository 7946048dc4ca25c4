"""BPE encoding by speculation: propose tokens greedily, check all neighbours at once, merge only where that fails.

A sequence of tokens is the BPE encoding of a word exactly if each token
encodes as itself and each pair of neighbours would stay apart on its own.
Longest-match proposals usually satisfy this; the check runs on the distinct
pairs of a whole batch.  Merges must be listed in the order of training, so
that no merge uses a token made by a later one.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxdemand.llm.texts import list_values, small_batches
from rxdemand.llm.tokens import BLOCK_BYTES, WORDS_KEPT, spread

NEVER = np.iinfo(np.int64).max
END = "\ue000"  # stands for the mark of a word's last character
# Unicode's white space, which the file's patterns mean by \s.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder of a lower-casing word-level BPE file with word-end marks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        model, split = parts["model"], parts["pre_tokenizer"]["pretokenizers"][0]
        kinds = [n["type"] for n in parts["normalizer"]["normalizers"]]
        if kinds != ["NFC", "Replace", "Lowercase"] or not model["end_of_word_suffix"] or parts["decoder"]:
            raise ValueError(f"{path} is not a lower-casing BPE file with word-end marks")
        self._pattern = regex.compile(split["pattern"]["Regex"].replace(r"\s", SPACES))
        self._alphabet = dict(enumerate(byte_alphabet()))
        specials = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self._special = re.compile("|".join(map(re.escape, specials)) or r"(?!)")
        self._special_ids = {t: np.array([i], "<u4").tobytes() for t, i in specials.items()}
        suffix, vocabulary = model["end_of_word_suffix"], model["vocab"]
        names = [""] * (max(*vocabulary.values(), *specials.values()) + 1)
        for name, i in (vocabulary | specials).items():
            names[i] = name
        self.names = pa.array(names)
        own = {t[: -len(suffix)] + END if t.endswith(suffix) else t: i for t, i in vocabulary.items() if t not in specials}
        self._all = own
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([vocabulary[m[i]] for m in merges], np.int64) for i in (0, 1))
        made = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self._merges = {pair: rank for rank, pair in enumerate(zip(left.tolist(), right.tolist()))}
        self._made = made.tolist()
        keys = left << 32 | right
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        # How each token comes about: its parts and the rank of that merge, -1 for single characters.
        self._left, self._right, self._rank = (np.full(len(names), -1, np.int64) for _ in range(3))
        for array, values in ((self._left, left), (self._right, right), (self._rank, np.arange(len(merges)))):
            array[made[::-1]] = values[::-1]
        alone = self._stands_alone()
        self._proposed = {t: i for t, i in own.items() if alone[i]}
        self._longest: dict[str, int] = {}  # of the tokens that start with these two characters
        for token in sorted(self._proposed, key=len):
            self._longest[token[:2]] = len(token)
        self._chunks: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}

    def _pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a << 32 | b
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], NEVER)

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether no merge across the border of a and b comes before the merges that make a and b.

        Goes back in time: the later of the two border tokens is taken apart,
        and the pair then at the border must not have merged before it was made.
        Equal merges apply from left to right.
        """
        apart, rows = np.ones(len(a), bool), np.arange(len(a))
        a, b = a.copy(), b.copy()
        while len(rows):
            of_a, of_b = self._rank[a], self._rank[b]
            first = of_a > of_b
            a, b = np.where(first, self._right[a], a), np.where(first | (of_b < 0), b, self._left[b])
            whole = (of_a < 0) & (of_b < 0)
            across = self._pair_rank(a, b)
            merged = ~whole & np.where(first, across < of_a, across <= of_b)
            apart[rows[merged]] = False
            go_on = ~whole & ~merged
            rows, a, b = rows[go_on], a[go_on], b[go_on]
        return apart

    def _stands_alone(self) -> np.ndarray:
        """Whether each token's own text encodes as that token."""
        made = np.flatnonzero(self._rank >= 0)
        alone = np.ones(len(self._rank), bool)
        alone[made] = self._stay_apart(self._left[made], self._right[made])
        for i in made[np.argsort(self._rank[made])].tolist():
            alone[i] &= alone[self._left[i]] and alone[self._right[i]]
        return alone

    def _propose(self, word: str) -> list[int] | None:
        """Longest matches from left to right; the last one carries the end mark."""
        ids, at, size, longest, known = [], 0, len(word), self._longest.get, self._proposed.get
        while at < size:
            for end in range(min(size, at + longest(word[at : at + 2], 1)), at, -1):
                if end != size - 1 and (found := known(word[at:end])) is not None:
                    ids.append(found)
                    at = end
                    break
            else:
                return None
        return ids

    def _merge(self, word: str) -> list[int]:
        """Exact merging, the lowest rank and then the leftmost pair first; unknown characters are left out."""
        symbols = [*word[:-2], word[-2:]]
        ids = [self._all[s] for s in symbols if s in self._all]
        rank = self._merges.get
        ranks = [rank(pair, NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != NEVER:
            i = ranks.index(best)
            ids[i : i + 2] = [self._made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), NEVER)
        return ids

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of words given in the byte alphabet with the end mark."""
        proposed = [self._propose(word) for word in words]
        sizes = np.fromiter((len(p or ()) for p in proposed), np.int64, len(proposed))
        ids = np.fromiter((i for p in proposed for i in p or ()), np.int64, sizes.sum())
        word = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(ids[inner] << 32 | ids[inner + 1], return_inverse=True)
        a, b = pairs >> 32, pairs & 0xFFFFFFFF
        good = (self._pair_rank(a, b) == NEVER) & self._stay_apart(a, b) if len(pairs) else np.zeros(0, bool)
        failed = sizes == 0
        failed[word[inner[~good[which]]]] = True
        for i in np.flatnonzero(failed).tolist():
            proposed[i] = self._merge(words[i])
        return proposed

    def _pieces(self, chunk: str) -> list[str]:
        """Normalise text between spaces and split it into words."""
        text = unicodedata.normalize("NFC", chunk)
        # The lower case of a character does not depend on its neighbours here.
        text = text.lower() if "Σ" not in text else "".join(c.lower() for c in text)
        if text.isascii() and text.replace("\n", "").isprintable():
            return [w + END for w in self._pattern.findall(text)]
        return [w.encode().decode("latin-1").translate(self._alphabet) + END for w in self._pattern.findall(text)]

    def _chunk_ids(self, chunks: list[str]) -> list[bytes]:
        if len(self._chunks) > WORDS_KEPT:  # frequent ones came first
            self._chunks = dict(islice(self._chunks.items(), WORDS_KEPT // 2))
        if len(self._words) > WORDS_KEPT // 2:
            self._words = dict(islice(self._words.items(), WORDS_KEPT // 4))
        known = list(map(self._chunks.get, chunks))
        missing = [i for i, ids in enumerate(known) if ids is None]
        pieces = [self._pieces(chunks[i]) for i in missing]
        words = list({w for p in pieces for w in p} - self._words.keys())
        self._words.update(zip(words, (np.array(ids, "<u4").tobytes() for ids in self.encode_words(words))))
        for i, p in zip(missing, pieces):
            known[i] = self._chunks[chunks[i]] = b"".join([self._words[w] for w in p])
        return known

    def _with_specials(self, text: str) -> bytes:
        """Encode a text that spells out special tokens, which stand for themselves."""
        out, at = [], 0
        for found in self._special.finditer(text):
            out += [*self._chunk_ids(text[at : found.start()].split(" ")), self._special_ids[found[0]]]
            at = found.end()
        return b"".join(out + self._chunk_ids(text[at:].split(" ")))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and end; null reads as empty."""
        if texts.nbytes > BLOCK_BYTES and len(texts) > 1:
            (a, ends), (b, more) = (self.encode(half) for half in (texts[: len(texts) // 2], texts[len(texts) // 2 :]))
            return np.concatenate((a, b)), np.concatenate((ends, more[1:] + ends[-1]))
        texts = pc.fill_null(texts, "")
        special = [i for i, t in enumerate(texts.to_pylist()) if self._special.search(t)]
        if special:
            rows = [self._with_specials(t) for t in texts.to_pylist()]
            return np.frombuffer(b"".join(rows), "<u4"), np.cumsum([0, *(len(r) // 4 for r in rows)])
        split = pc.split_pattern(texts, " ")
        starts = np.asarray(split.offsets)
        words = split.flatten().dictionary_encode()
        rows = self._chunk_ids(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        return spread(rows, np.asarray(words.indices), starts - starts[0])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Token names joined by spaces, as the file names no decoder; unknown ids are left out."""
        values, offsets = list_values(ids)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self.names.take(pa.array(values))), " ")


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """The encoder of a tokenizer file, loaded once a worker."""
    return WordBpe(path)


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids of each whole text; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        ids, ends = word_bpe(tokenizer).encode(texts)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))

    return encoded(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """The text that a list of token ids decodes to."""

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return word_bpe(tokenizer).decode(lists)

    return decoded(ids)


def round_trip(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, ids, decoded): each whole text's token ids and the text they decode to, in one pass and small batches."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = word_bpe(tokenizer)
        for batch in small_batches(batches):
            ids, ends = model.encode(batch["text"])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["key"], lists, model.decode(lists)], ["key", "ids", "decoded"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(both, f"key {kind}, ids array<int>, decoded string").withColumnRenamed("key", key)
