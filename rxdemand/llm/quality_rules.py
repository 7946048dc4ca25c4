"""Rule-based quality filter: text counts, and distance from the usual make-up of a language.

A document's histogram of character classes and of common words is compared
with references learned from the whole corpus, one per language, by
Jensen-Shannon distance.  Text that no reference resembles (symbol noise,
tables, shouting) is rejected.  Every text is compared with the references of
the widespread languages, and with that of its own language if that is a rare
one.  Short texts have unsteady histograms, so each
comparison applies from a minimum length only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxdemand.llm.texts import ASCII_SPACE, each_utf8, keep, replace_columns, small_batches, utf8

SYMBOLS = b"#*$%&|<>"
WINDOW = 8

# Classes of a text's bytes: every code point is counted once, at its first byte.
CLASSES = ("lower", "upper", "digit", "space", "sentence", "symbol", "other_letter")
_SENTENCE = b".,;:'\"?-()"


def _class_table() -> np.ndarray:
    """One row per byte value with a 1 in the column of its class; continuation bytes have none."""
    table = np.zeros((256, len(CLASSES)))
    for byte in range(256):
        char = bytes([byte])
        if byte >= 0xC0:
            table[byte, 6] = 1
        elif byte < 0x80:
            kinds = (char.islower(), char.isupper(), char.isdigit(), char in ASCII_SPACE, char in _SENTENCE)
            table[byte, kinds.index(True) if any(kinds) else 5] = 1
    return table


_CLASS_OF = _class_table()


@dataclass(frozen=True)
class References:
    """Language references: the common words, and a row per language of class and word shares.

    Rare languages have references of their own, by name, for texts that state them.
    """

    words: tuple[bytes, ...]
    classes: np.ndarray
    word_shares: np.ndarray
    rare: dict[str, References] = field(default_factory=dict)


@dataclass(frozen=True)
class Limits:
    """Largest distances from the nearest reference, and the lengths from which they apply."""

    class_distance: float = 0.25
    word_distance: float = 0.42
    min_chars: int = 250
    min_words: int = 50


def class_counts(text: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS_OF


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of eight words that occur twice or more, the first occurrence included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(np.isin(windows, twice))
    np.add.at(edges, at, 1)
    np.add.at(edges, at + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def text_counts(text: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and words in repeated windows."""
    lines = [line for line in text.split(b"\n") if line.strip(ASCII_SPACE)]
    return (
        len(words),
        sum(len(w) for w in words) if text.isascii() else len(b"".join(words).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def jensen_shannon(p: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of one distribution from each row of references."""
    middle = (p + references) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        a = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        b = np.where(references > 0, references * np.log2(references / middle), 0).sum(axis=1)
    return np.sqrt(np.clip((a + b) / 2, 0, 1))


def _word_counts(words: list[bytes], order: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Occurrences of each common word, and of all other words in the last place."""
    found = np.fromiter(map(hash, words), np.int64, len(words))
    at = np.minimum(np.searchsorted(hashes, found), max(len(hashes) - 1, 0))
    known = hashes[at] == found if len(hashes) else np.zeros(len(words), bool)
    counts = np.bincount(order[at[known]], minlength=len(hashes) + 1) if len(hashes) else np.zeros(1)
    counts[-1] = len(words) - known.sum()
    return counts


def _index(words: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.array([hash(w) for w in words], np.int64)
    order = np.argsort(hashes)
    return order, hashes[order]


def _references(words: tuple[bytes, ...], totals: np.ndarray, word_share: float) -> References:
    """References from a row per language of class counts, counts of ``words`` and the count of all other words."""
    classes, counts = totals[:, : len(CLASSES)], totals[:, len(CLASSES) :]
    counts = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    common = np.flatnonzero((counts[:, :-1] >= word_share).any(axis=0))
    shares = np.column_stack((counts[:, common], 1 - counts[:, common].sum(axis=1)))
    return References(tuple(words[i] for i in common), classes / np.maximum(classes.sum(axis=1, keepdims=True), 1), shares)


def learn_references(
    docs: DataFrame, text: str = "text", lang: str = "lang", word_share: float = 0.004, lang_share: float = 0.01
) -> References:
    """References from every document of the corpus, one per stated language.

    Common words make up at least ``word_share`` of a language's words.  A
    language is widespread if at least ``lang_share`` of the documents state
    it; all others are rare and only keep their own common words, so that the
    references grow with the number of languages and not with the corpus.
    Documents without text, or without a language, teach nothing.  Without any
    usable document the references are empty and no text is held against them.

    The first pass finds a few hundred candidates a language, and the second
    counts exactly those.  Each block of documents reports the words above half
    the share, by how much they exceed it.  A word can't gain more than half the
    share from blocks that don't report it, so the reports of every common word
    add up to the other half at least.
    """
    source = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text <> ''")
    sizes = {r.lang: r["count"] for r in source.groupBy("lang").count().collect()}
    widespread = sorted(name for name, n in sizes.items() if n >= lang_share * sum(sizes.values()))

    half = word_share / 2

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            blocks: dict[str, Counter] = {}
            for name, doc in zip(batch["lang"].to_pylist(), utf8(batch["text"])):
                blocks.setdefault(name, Counter()).update(doc.lower().split())
            for name, counts in blocks.items():
                least = half * counts.total()
                over = {w: n - least for w, n in counts.items() if n >= least}
                columns = [name] * (len(over) + 1), [*over, None], [*over.values(), float(counts.total())]  # the last row has all words
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.binary(), pa.float64()))], ["lang", "word", "over"])

    reports = source.mapInArrow(frequent, "lang string, word binary, over double").groupBy("lang", "word").agg(F.sum("over").alias("over"))
    reports = keep(docs.sparkSession, reports, "frequent-words")
    totals = reports.where("word is null").select("lang", F.col("over").alias("total"))
    enough = F.col("over") >= half * F.col("total") * (1 - 1e-9)  # sums of fractions are rounded
    candidates: dict[str, set[bytes]] = {}
    for r in reports.where("word is not null").join(totals, "lang").where(enough).select("lang", "word").collect():
        candidates.setdefault(r.lang, set()).add(bytes(r.word))
    shared = tuple(sorted(set().union(*(candidates.get(name, ()) for name in widespread))))
    words_of = {name: shared if name in widespread else tuple(sorted(candidates.get(name, ()))) for name in sizes}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_shared = _index(shared)
        indexes: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        sums: dict[str, np.ndarray] = {}
        for batch in small_batches(batches):
            for name, doc in zip(batch["lang"].to_pylist(), utf8(batch["text"])):
                if name not in indexes:
                    indexes[name] = of_shared if name in widespread else _index(words_of[name])
                row = np.concatenate((class_counts(doc), _word_counts(doc.lower().split(), *indexes[name])))
                sums[name] = sums[name] + row if name in sums else row
        for name, row in sums.items():
            at = np.flatnonzero(row)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(at), pa.string()), "at": pa.array(at, pa.int32()), "n": row[at]})

    totals = {name: np.zeros(len(CLASSES) + len(words) + 1) for name, words in words_of.items()}
    for r in source.mapInArrow(count, "lang string, at int, n double").groupBy("lang", "at").agg(F.sum("n").alias("n")).collect():
        totals[r.lang][r.at] = r.n
    rows = np.array([totals[name] for name in widespread]).reshape(len(widespread), len(CLASSES) + len(shared) + 1)
    rare = {name: _references(words_of[name], totals[name][None], word_share) for name in sizes if name not in widespread}
    return replace(_references(shared, rows, word_share), rare=rare)


def judge(docs: DataFrame, references: References, limits: Limits = Limits(), text: str = "text", lang: str = "lang") -> DataFrame:
    """Add text counts, distances from the nearest reference and the verdict ``kept`` to every document.

    Null text counts as empty.  A document fails the base rules with fewer
    than 20 words or with over 30 % of its words in repeated windows; null
    distances mean the text is too short for that comparison.  Columns of the
    same names are replaced; all others stay, as do repeated rows.
    """

    @F.arrow_udf(
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "class_distance double, word_distance double"
    )
    def measure(texts: pa.Array, langs: pa.Array) -> pa.Array:
        widespread = [(references, _index(references.words))] if len(references.classes) else []
        rows = []
        for doc, name in zip(each_utf8(texts), langs.to_pylist()):
            own = references.rare.get(name)
            usual = widespread + [(own, _index(own.words))] if own else widespread
            words = doc.split()
            counts = text_counts(doc, words)
            by_class = by_word = None
            if usual and len(doc) >= limits.min_chars:
                classes = class_counts(doc)
                by_class = min(float(jensen_shannon(classes / max(classes.sum(), 1), r.classes).min()) for r, _ in usual)
            if usual and len(words) >= limits.min_words:
                lower = doc.lower().split()
                by_word = min(float(jensen_shannon(_word_counts(lower, *index) / len(words), r.word_shares).min()) for r, index in usual)
            rows.append((*counts, by_class, by_word))
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance")
        kinds = (pa.int64(),) * 5 + (pa.float64(),) * 2
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    m = F.col("_measured")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance")
    measured = replace_columns(docs.withColumn("_measured", measure(F.col(text), F.col(lang))), {n: m[n] for n in names}).drop("_measured")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    usual = (F.coalesce("class_distance", F.lit(0.0)) <= limits.class_distance) & (
        F.coalesce("word_distance", F.lit(0.0)) <= limits.word_distance
    )
    return replace_columns(measured, {"base_failed": failed, "kept": ~failed & usual})
