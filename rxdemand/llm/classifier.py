"""Text quality classifier: naive Bayes features under a linear hinge-loss model.

Each text is a set of n-gram indicators.  Every indicator is scaled by the
log-ratio of its frequency in good and in poor training texts, the scaled
vector is normalised, and a linear support vector machine is fitted to it by
dual coordinate descent.

The n-grams are runs of three and four bytes, and runs of one word repeated
("the the the"), which byte n-grams cannot tell from ordinary use.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxdemand.llm.texts import each_utf8, replace_columns

BITS = 18
RUNS = (2, 3, 4, 6)
SLOTS = (1 << BITS) + len(RUNS)


@dataclass(frozen=True)
class Model:
    """Log-count ratio and final weight (ratio times fitted coefficient) of every n-gram slot, and the bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def ngrams(text: bytes) -> np.ndarray:
    """The distinct n-gram slots of a text, ascending."""
    present = np.zeros(SLOTS, bool)
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(data) >= 3:
        three = data[:-2] | data[1:-1] << 8 | data[2:] << 16
        present[(three * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)] = True
        four = three[:-1] | data[3:] << 24
        present[((four ^ four >> np.uint32(15)) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BITS)] = True
    words = text.split()
    if len(words) > 1:
        hashes = np.fromiter(map(hash, words), np.int64, len(words))
        same = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1], [True])))
        longest = np.diff(same).max()
        present[SLOTS - len(RUNS) :] = [longest >= n for n in RUNS]
    return np.flatnonzero(present)


def _fit(rows: list[np.ndarray], labels: np.ndarray, smoothing: float, cost: float, epochs: int, seed: int) -> Model:
    """Log-count ratios, then dual coordinate descent on the hinge loss."""
    good, poor = np.full(SLOTS, smoothing), np.full(SLOTS, smoothing)
    for slots, label in zip(rows, labels):
        (good if label > 0 else poor)[slots] += 1
    ratios = np.log(good / good.sum()) - np.log(poor / poor.sum())
    values = [(ratios[slots] / max(np.linalg.norm(ratios[slots]), 1e-9)).astype(np.float32) for slots in rows]
    squares = np.array([v @ v + 1 for v in values])
    share = np.array([(labels > 0).mean(), (labels < 0).mean()])
    # Both classes weigh the same in total, whatever their sizes.
    most = np.where(labels > 0, cost / (2 * share[0]), cost / (2 * share[1]))
    alpha, weights, bias = np.zeros(len(rows)), np.zeros(SLOTS), 0.0
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slots, value, y = rows[i], values[i], labels[i]
            gradient = y * (weights[slots] @ value + bias) - 1
            step = min(max(alpha[i] - gradient / squares[i], 0), most[i]) - alpha[i]
            if step:
                alpha[i] += step
                weights[slots] += step * y * value
                bias += step * y
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return Model(ratios, weights * ratios, bias)


def train(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    label: str = "quality",
    max_rows: int = 8_000,
    smoothing: float = 1.0,
    cost: float = 1.0,
    epochs: int = 20,
    seed: int = 7,
) -> Model:
    """Fit the model on labelled documents (1 good, 0 poor).

    At most ``max_rows`` labelled keys are used, drawn evenly by a hash of the
    key, so the fit has a fixed size; their whole texts are read.  Keys with a
    null or contradictory label are left out, repeated ones count once.  With
    labels of one class only, or none, every text scores by that class
    (0.5 without labels).
    """
    known = labels.groupBy(F.col(key).alias("key")).agg(F.min(label).alias("low"), F.max(label).alias("label"))
    known = known.where("key is not null and low = label").orderBy(F.xxhash64("key", F.lit(seed)), "key").limit(max_rows)

    @F.arrow_udf("array<int>")
    def slots(texts: pa.Array) -> pa.Array:
        return pa.array([ngrams(t) for t in each_utf8(texts)], pa.list_(pa.int32()))

    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(known.select("key", "label"), "key")
    table = sample.select("key", "label", slots("text").alias("slots")).toArrow().sort_by("key")
    if not table.num_rows:
        return Model(np.zeros(SLOTS), np.zeros(SLOTS), 0.0)
    y = np.where(table["label"].to_numpy() > 0, 1.0, -1.0)
    if len(set(y)) == 1:
        return Model(np.zeros(SLOTS), np.zeros(SLOTS), float(y[0]))
    lists = table["slots"].combine_chunks()
    offsets, values = np.asarray(lists.offsets), np.asarray(lists.values)
    return _fit([values[a:b] for a, b in zip(offsets[:-1], offsets[1:])], y, smoothing, cost, epochs, seed)


def score(docs: DataFrame, model: Model, text: str = "text", steepness: float = 4.0) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from a score of 0.5) to every document.

    The score is the logistic of the margin.  Null and empty texts have no
    n-grams and score by the bias alone.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.ratios.astype(np.float32), model.weights.astype(np.float32), model.bias))

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        ratios, weights, bias = shared.value
        margins = np.empty(len(texts))
        for i, doc in enumerate(each_utf8(texts)):
            slots = ngrams(doc)
            scale = np.linalg.norm(ratios[slots])
            margins[i] = bias + (weights[slots].sum() / scale if scale > 0 else 0)
        return pa.array(1 / (1 + np.exp(-steepness * margins)))

    scored = replace_columns(docs, {"score": probability(F.col(text))})
    return replace_columns(scored, {"predicted": (F.col("score") >= 0.5).cast("int")})
