"""Number of tokens of each text under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists all vocabulary pieces in a word; dynamic
programming keeps, for every position, the best score so far and the number of
pieces that reach it.  Ties and unknown characters follow the tokenizers
library's unigram model with byte fallback: of equal scores the piece that
starts first wins, and an unknown character counts one token for each byte.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rxdemand.llm.tokens import BLOCK_BYTES, WORDS_KEPT

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


class PieceCounter:
    """Counts the best pieces of words, each word starting with the mark for a space."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece and not self._automaton.exists(piece):
                self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self._counts: dict[str, int] = {}

    @classmethod
    def load(cls, path: str) -> PieceCounter:
        """The ordinary pieces of a sentencepiece model file and their scores."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        return cls([(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not special(i)])

    def count(self, word: str) -> int:
        """Pieces on the best path through one word."""
        size = len(word)
        best, pieces = [0.0] + [-np.inf] * size, [0] * (size + 1)
        known, at = [False] * size, 0
        for end, (length, score) in (*self._automaton.iter(word), (size, (0, 0.0))):
            while at < end:  # all matches that end at or before this character are in
                if not known[at] and best[at] + self._unknown > best[at + 1]:
                    best[at + 1], pieces[at + 1] = best[at] + self._unknown, pieces[at] + len(word[at].encode())
                at += 1
            if length:
                known[end] = known[end] or length == 1
                total = best[end + 1 - length] + score
                if total > best[end + 1]:
                    best[end + 1], pieces[end + 1] = total, pieces[end + 1 - length] + 1
        return pieces[size]

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text.  Words split at spaces; null and empty texts have none."""
        if texts.nbytes > BLOCK_BYTES and len(texts) > 1:
            return np.concatenate([self.count_texts(half) for half in (texts[: len(texts) // 2], texts[len(texts) // 2 :])])
        if len(self._counts) > WORDS_KEPT:  # frequent words came first
            self._counts = dict(islice(self._counts.items(), WORDS_KEPT // 2))
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        empty = np.asarray(pc.equal(texts, ""))
        # A leading space is the mark of the first word.
        texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        counts = list(map(self._counts.get, distinct))
        for i, n in enumerate(counts):
            if n is None:
                counts[i] = self._counts[distinct[i]] = self.count(SPACE + distinct[i])
        sums = np.concatenate(([0], np.cumsum(np.array(counts, np.int64)[np.asarray(words.indices)])))
        return np.where(empty, 0, np.diff(sums[np.asarray(split.offsets) - split.offsets[0].as_py()]))


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    """The counter of a vocabulary file, loaded once a worker."""
    return PieceCounter.load(path)


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens of each whole text under the unigram vocabulary in a sentencepiece file."""

    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(piece_counter(vocabulary).count_texts(texts))

    return counted(text)
