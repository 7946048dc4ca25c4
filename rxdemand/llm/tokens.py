"""Token ids of whole texts with a byte-level BPE tokenizer file, encoding every distinct word once a worker.

The tokenizer starts a new piece at each space between two other characters,
so a text's ids are those of its words joined, and the ids of frequent words
can be kept.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxdemand.llm.texts import small_batches

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker a core

WORDS_KEPT = 300_000
BLOCK_BYTES = 8_000_000
CHUNK = 4_000
_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")
_SPACES = "^\\s|\\s$|[\\s\\x0b\\x1c-\\x1f\\x85\\p{Z}]{2}"


def spread(rows: list[bytes], codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of texts given as word codes, from the ids of every distinct word; and where each text's begin and end."""
    sizes = np.fromiter(map(len, rows), np.int64, len(rows)) // 4
    ids, first = np.frombuffer(b"".join(rows), "<u4"), np.cumsum(sizes) - sizes
    lengths = sizes[codes]
    ends = np.cumsum(lengths)
    places = np.repeat(first[codes] - (ends - lengths), lengths) + np.arange(lengths.sum())
    return ids[places], np.concatenate(([0], ends))[starts]


class TextEncoder:
    """Encodes texts as ``encode(text, add_special_tokens=False)`` of the tokenizers library does."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        parts = json.loads(self._tokenizer.to_str())
        split = parts["pre_tokenizer"] or {}
        self._by_word = (
            split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space") and not parts["normalizer"]
            and not any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in parts["added_tokens"])
        )
        # In the byte-level alphabet a token has one character for each byte.
        self._lengths = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        for token, i in self._tokenizer.get_vocab().items():
            self._lengths[i] = len(token)
        for token in parts["added_tokens"]:
            self._lengths[token["id"]] = len(token["content"].encode())
        self._words: dict[str, bytes] = {}
        self._ends: dict[str, bytes] = {}

    def forget(self) -> None:
        """Give up the words kept so far."""
        self._words, self._ends = {}, {}

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _joined(self, words: list[str]) -> list[bytes]:
        """Ids of words as they are after a space, from one text that holds them all."""
        data = self._plain([" " + " ".join(words)])[0] if words else b""
        ends = np.cumsum(self._lengths[np.frombuffer(data, "<u4")])
        sizes = np.fromiter((len(w.encode()) + 1 for w in words), np.int64, len(words))
        cuts = (4 * np.concatenate(([0], np.searchsorted(ends, np.cumsum(sizes)) + 1))).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def _after_space(self, words: list[str]) -> None:
        """Keep the ids of words without outer white space, as they are after a space."""
        for at in range(0, len(words), CHUNK):
            self._words.update(zip(words[at : at + CHUNK], self._joined(words[at : at + CHUNK])))

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words, each as it is after a space.

        Closing punctuation and the start of a new line are pieces of their
        own, so the tokenizer sees the bare word once whatever follows it.
        """
        if len(self._words) > WORDS_KEPT:  # frequent words came first
            self._words = dict(islice(self._words.items(), WORDS_KEPT // 2))
        get = self._words.get
        known = list(map(get, words))
        parts: dict[int, tuple[str, str, str]] = {}
        odd = []
        for i in [i for i, ids in enumerate(known) if ids is None]:
            word, _, line = words[i].partition("\n")
            body = word.rstrip(".,!")
            if body.isalpha() and not (words[i][-1].isspace() or line[:1].isspace()):
                parts[i] = body, word[len(body) :], line
            else:
                odd.append(i)
        self._after_space(list({body for body, _, _ in parts.values()} - self._words.keys()))
        ends = list({end for _, tail, line in parts.values() for end in (tail, "\n" + line) if end.strip("\n")} - self._ends.keys())
        if len(self._ends) + len(ends) > WORDS_KEPT // 4:
            self._ends.clear()
            ends = list({end for _, tail, line in parts.values() for end in (tail, "\n" + line) if end.strip("\n")})
        self._ends.update(zip(ends, self._plain(ends)))
        for i, (body, tail, line) in parts.items():
            known[i] = self._words[words[i]] = get(body) + (self._ends[tail] if tail else b"") + (self._ends["\n" + line] if line else b"")
        usual = [i for i in odd if words[i] and not words[i][-1].isspace()]
        self._after_space([words[i] for i in usual])
        for i in usual:
            known[i] = get(words[i])
        spaced = [i for i in odd if not words[i] or words[i][-1].isspace()]
        for i, ids in zip(spaced, self._plain([" " + words[i] for i in spaced])):
            known[i] = ids
        return known

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and end; null reads as empty."""
        if texts.nbytes > BLOCK_BYTES and len(texts) > 1:
            (a, ends), (b, more) = (self.encode(half) for half in (texts[: len(texts) // 2], texts[len(texts) // 2 :]))
            return np.concatenate((a, b)), np.concatenate((ends, more[1:] + ends[-1]))
        texts = pc.fill_null(texts, "")
        if not self._by_word:
            rows = self._plain(texts.to_pylist())
            return np.frombuffer(b"".join(rows), "<u4"), np.cumsum([0, *(len(r) // 4 for r in rows)])
        split = pc.split_pattern(texts, " ")
        if pc.any(pc.match_substring_regex(texts, _SPACES)).as_py():
            split = pa.array([_INNER_SPACE.split(text) for text in texts.to_pylist()], pa.list_(pa.string()))
        starts = np.asarray(split.offsets)
        words = split.flatten().dictionary_encode()
        codes, distinct = np.asarray(words.indices).astype(np.int64), words.dictionary.to_numpy(zero_copy_only=False).tolist()
        # The first word of a text has no space before it.
        heads = split.flatten().take(pa.array(starts[:-1] - starts[0])).dictionary_encode()
        codes[starts[:-1] - starts[0]] = np.asarray(heads.indices) + len(distinct)
        rows = self._word_ids(distinct) + self._plain(heads.dictionary.to_pylist())
        return spread(rows, codes, starts - starts[0])


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once a worker."""
    return TextEncoder(path)


def encoded(encoder, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Small batches, each with the ids of all its texts and where each text's begin and end.

    Spark uses its Python workers again for other work, so the encoder's words
    are given up with the last batch.
    """
    try:
        for batch in small_batches(batches):
            yield batch, *encoder.encode(batch["text"])
    finally:
        encoder.forget()
        pa.default_memory_pool().release_unused()
