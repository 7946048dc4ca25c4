"""Token ids of whole texts with a tokenizer file that never joins tokens across white space.

Texts are taken apart at spaces and before closing punctuation, each distinct
word is encoded once, and those met before are kept.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxdemand.llm.tokens import spread

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker a core

WORDS_KEPT = 250_000
WORDS_JOINED = 4_000
CLOSING = ".,!?;:"
# Letters that keep their number of bytes in normal form and lower case.
_LATIN = re.compile("[\x00-\x7f\u00c0-\u012f\u0131-\u017f]*")


class WordTokens:
    """Encodes texts as ``encode(text, add_special_tokens=False)`` does for a word-level BPE file with word-end marks."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        parts = json.loads(self._tokenizer.to_str())
        end = parts["model"].get("end_of_word_suffix")
        if not end or any(t["lstrip"] or t["rstrip"] or set(t["content"]) & {*CLOSING, *" \n"} for t in parts["added_tokens"]):
            raise ValueError(f"{path} may join tokens across words")
        # Lower-case letters need neither normalising nor splitting.
        self._merger = Tokenizer.from_file(path)
        self._merger.no_truncation()
        self._merger.no_padding()
        self._merger.normalizer = normalizers.Sequence([])
        self._merger.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        # In the byte-level alphabet a token has one character for each byte.
        self._lengths = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        for token, i in self._tokenizer.get_vocab().items():
            self._lengths[i] = len(token.removesuffix(end))
        self._known: dict[str, bytes] = {}

    def forget(self) -> None:
        """Give up the words kept so far."""
        self._known = {}

    def _one_by_one(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _joined(self, tokenizer, words: list[str]) -> list[bytes]:
        """Ids of words, told apart in the ids of one text by the bytes that each token stands for."""
        rows = []
        for at in range(0, len(words), WORDS_JOINED):
            part = words[at : at + WORDS_JOINED]
            ids = np.array(tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            sizes = [len(w.encode().translate(None, b"\t\v\f\r")) for w in part]
            cuts = (4 * np.searchsorted(np.cumsum(self._lengths[ids]), np.cumsum([0, *sizes]), side="right")).tolist()
            data = ids.tobytes()
            rows += [data[a:b] for a, b in zip(cuts, cuts[1:])]
        return rows

    def _word_ids(self, words: list[str]) -> list[bytes]:
        if len(self._known) > WORDS_KEPT:  # frequent words came first
            self._known = dict(islice(self._known.items(), WORDS_KEPT // 2))
        known = self._known
        missing = [w for w in words if w not in known]
        letters = [w for w in missing if w.isascii() and w.isalpha()]
        lower = {w.lower() for w in letters}
        new = [w for w in lower if w not in known]
        known.update(zip(new, self._joined(self._merger, new)))
        known.update((w, known[w.lower()]) for w in letters)
        rest = [w for w in missing if w not in known]
        latin = [w for w in rest if _LATIN.fullmatch(w)]
        known.update(zip(latin, self._joined(self._tokenizer, latin)))
        others = [w for w in rest if w not in known]
        known.update(zip(others, self._one_by_one(others)))
        return [known[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and end; null reads as empty."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        split = pc.split_pattern(pc.replace_substring_regex(texts, f"([A-Za-z])([{CLOSING}]+)( |$)", r"\1 \2\3"), " ")
        starts = np.asarray(split.offsets)
        words = split.flatten().dictionary_encode()
        rows = self._word_ids(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        return spread(rows, np.asarray(words.indices), starts - starts[0])


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The encoder of a tokenizer file, loaded once a worker."""
    return WordTokens(path)
