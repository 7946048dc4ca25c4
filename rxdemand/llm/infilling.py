"""Fill-in-the-middle examples: a text cut in three, with the middle moved to the end.

A text is cut between units, which are words or single other characters.  The
places where units start are kept in a boundary set of containers, each
covering 65,536 characters and stored as a sorted array, a bitmap or runs,
whichever is smallest.  The n-th boundary is found by the containers'
cumulative sizes and then within one container.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxdemand.llm.texts import small_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPAN = 1 << 16


class SortedArray:
    """Few values, as they are."""

    def __init__(self, values: np.ndarray):
        self._values = values.astype(np.uint16)
        self.nbytes = self._values.nbytes

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self._values[ranks].astype(np.int64)


class Bitmap:
    """Many scattered values, as one bit for each possible value and the number of bits set before each word."""

    def __init__(self, values: np.ndarray):
        bits = np.zeros(SPAN, bool)
        bits[values] = True
        self._words = np.packbits(bits, bitorder="little").view(np.uint64)
        counts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(counts) - counts
        self.nbytes = self._words.nbytes

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self._before, ranks, side="right") - 1
        bits = np.unpackbits(self._words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        wanted = (ranks - self._before[word] + 1)[:, None]
        return word * 64 + (np.cumsum(bits, axis=1, dtype=np.int64) >= wanted).argmax(axis=1)


class Runs:
    """Long stretches of consecutive values, as their first values and the number of values before each."""

    def __init__(self, values: np.ndarray):
        first = np.flatnonzero(np.diff(values, prepend=-2) != 1)
        self._starts, self._before = values[first].astype(np.uint16), first.astype(np.uint16)
        self.nbytes = self._starts.nbytes + self._before.nbytes

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self._before, ranks, side="right") - 1
        return self._starts[run].astype(np.int64) + ranks - self._before[run]


def container(values: np.ndarray) -> SortedArray | Bitmap | Runs:
    """The smallest container for ascending values below 65,536."""
    runs = 1 + np.count_nonzero(np.diff(values) != 1)
    sizes = {SortedArray: 2 * len(values), Bitmap: SPAN // 8, Runs: 4 * runs}
    return min(sizes, key=sizes.get)(values)


class BoundarySet:
    """A set of positions that answers which is the n-th."""

    def __init__(self, positions: np.ndarray):
        chunk = positions // SPAN
        self._chunks, first = np.unique(chunk, return_index=True)
        self._before = first
        self.containers = [container(part - c * SPAN) for c, part in zip(self._chunks.tolist(), np.split(positions, first[1:]))]

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The positions that ``ranks`` others precede."""
        at = np.searchsorted(self._before, ranks, side="right") - 1
        found = np.empty(len(ranks), np.int64)
        for i in np.unique(at).tolist():
            rows = np.flatnonzero(at == i)
            found[rows] = self._chunks[i] * SPAN + self.containers[i].select(ranks[rows] - self._before[i])
        return found


def unit_starts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Where the units of all texts in a row start, ended by the total length; and where each text does.

    A unit is a run of ASCII letters or any other single character.
    """
    ends = np.cumsum([0, *map(len, texts)])
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    letter = ((codes | 32) >= ord("a")) & ((codes | 32) <= ord("z"))
    starts = np.ones(len(codes) + 1, bool)
    starts[1:-1] = ~(letter[1:] & letter[:-1])
    starts[ends] = True
    return np.flatnonzero(starts), ends


def cut_texts(texts: list[str], first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of units n of each text, and the two character offsets after ``first`` and ``second`` mod n + 1 units, in order."""
    starts, ends = unit_starts(texts)
    rank = np.searchsorted(starts, ends)
    n = np.diff(rank)
    low, high = np.sort(np.stack((first % (n + 1), second % (n + 1))), axis=0)
    boundaries = BoundarySet(starts)
    low, high = (boundaries.select(rank[:-1] + units) - ends[:-1] for units in (low, high))
    return n, low, high


def fill_in_middle(
    docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20
) -> DataFrame:
    """(key, n, form, prefix_chars, middle_chars, output) for every row, drawn from its key and the seed alone.

    ``form`` is "psm" (prefix, suffix, middle), "spm" (suffix, prefix, middle)
    or "plain": the text as it is, for ``plain_percent`` of the texts, empty ones
    and those that spell out a marker.  Null texts count as empty and a null key
    as an empty one; rows with equal keys draw alike.  Other columns are left out.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    number = lambda i: F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("bigint")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), *[number(i).alias(f"h{i}") for i in range(4)])

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [t or "" for t in batch["text"].to_pylist()]
            first, second, kind, order = (batch[f"h{i}"].to_numpy() for i in range(4))
            n, low, high = cut_texts(texts, first, second)
            plain, suffix_first = kind % 100 >= 100 - plain_percent, order % 100 < suffix_first_percent
            made = []
            for t, a, b, as_is, spm in zip(texts, low.tolist(), high.tolist(), plain.tolist(), suffix_first.tolist()):
                if as_is or not t or PREFIX in t or SUFFIX in t or MIDDLE in t:
                    made.append(("plain", None, None, t))
                elif spm:
                    made.append(("spm", a, b - a, f"{SUFFIX}{t[b:]}{PREFIX}{t[:a]}{MIDDLE}{t[a:b]}"))
                else:
                    made.append(("psm", a, b - a, f"{PREFIX}{t[:a]}{SUFFIX}{t[b:]}{MIDDLE}{t[a:b]}"))
            form, prefix, middle, output = zip(*made) if made else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                ["key", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    kind = rows.schema["key"].dataType.simpleString()
    result = f"key {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return rows.mapInArrow(rearrange, result).withColumnRenamed("key", key)


def restore(output: Column, form: Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from; null for a null output."""

    def parts(second: str) -> tuple[Column, Column, Column]:
        """What follows the first, the second and the third marker."""
        after = lambda start, part: F.substr(start, F.length(part) + len(MIDDLE) + 1)
        rest = F.substr(output, F.lit(len(MIDDLE) + 1))
        one = F.substring_index(rest, second, 1)
        two = F.substring_index(after(rest, one), MIDDLE, 1)
        return one, two, after(after(rest, one), two)

    prefix, suffix, middle = parts(SUFFIX)
    from_psm = F.concat(prefix, middle, suffix)
    suffix, prefix, middle = parts(PREFIX)
    return F.when(form == "plain", output).when(form == "psm", from_psm).otherwise(F.concat(prefix, middle, suffix))
