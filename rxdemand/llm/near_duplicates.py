"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is a weighted set of word shingles, each weighing as often as it
occurs.  Every shingle sends arrivals of a Poisson process at the rate of its
weight to random registers, and a register keeps its earliest arrival; two
documents agree on a register with the probability of their probability
Jaccard similarity.  Later arrivals are drawn only while they can still be the
earliest anywhere.  Documents that agree on a whole band of registers are
candidates, and the similarity of candidates is computed exactly.

Equal texts are one text throughout, however many copies there are.  In a band
every text is first compared with three others: the first, the last and the
most central one, which shares its bands with the most texts, as an original
does with its edited copies.  That links nearly all similar texts at three
comparisons a text.  Texts of a band that are still in different classes are
then compared with each other, in blocks of bounded size, so that every
candidate is covered.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxdemand.llm.components import components
from rxdemand.llm.perfect_hash import mix
from rxdemand.llm.texts import each_utf8, keep, parts, utf8
from rxdemand.operators.stats import join_groups

BLOCK_SHINGLES = 500_000
# A block of a crowded band has about 512 texts, or fewer long ones: each counts 1, and 1 more for every 8 KiB.
BLOCK_LOAD = 512


def shingles(text: bytes, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``words`` words, in lower case, and how often each occurs.

    A shorter text is one run; a text without words has none.
    """
    found = text.lower().split()
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    runs = max(len(each) - words + 1, 1)
    hashes = np.zeros(runs, np.uint64)
    for i in range(min(words, len(each))):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + each[i : i + runs]
    values, counts = np.unique(mix(hashes, 0), return_counts=True)
    return values, counts.astype(float)


def signatures(sets: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """A row of registers for each weighted set: the element of the earliest arrival, as 32 bits.

    All sets advance together, one arrival of each element a round.  An element
    stops once its time is past the latest register of its set.
    """
    sizes = np.array([len(v) for v, _ in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    element, weight = (np.concatenate([s[i] for s in sets]) for i in (0, 1))
    time = np.zeros(len(row))
    # Time in the upper half and element in the lower, so that the earliest is the smallest.
    best = np.full(len(sets) * registers, np.iinfo(np.uint64).max, np.uint64)
    turn = 0
    while len(row):
        draw = mix(element, 2 * turn + 1)
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / weight
        at = row * registers + (mix(element, 2 * turn + 2) % np.uint64(registers)).astype(np.int64)
        stamp = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        np.minimum.at(best, at, stamp | element >> np.uint64(32))
        latest = (best.reshape(-1, registers).max(axis=1) >> np.uint64(32)).astype(np.uint32)
        go_on = (stamp >> np.uint64(32)).astype(np.uint32) <= latest[row]
        row, element, weight, time = row[go_on], element[go_on], weight[go_on], time[go_on]
        turn += 1
    return (best & np.uint64(0xFFFFFFFF)).reshape(-1, registers)


def band_keys(texts: list[bytes], words: int, bands: int, rows: int) -> np.ndarray:
    """One hash a band for every text, worked out in blocks of bounded size."""
    keys, block, held = [], [], 0
    for i, text in enumerate(texts):
        block.append(shingles(text, words))
        held += len(block[-1][0])
        if held > BLOCK_SHINGLES or i == len(texts) - 1:
            registers = signatures(block, bands * rows).reshape(len(block), bands, rows)
            mixed = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(block), bands))
            for r in range(rows):
                mixed = mix(mixed ^ registers[:, :, r], r)
            keys.append(mixed)
            block, held = [], 0
    return np.concatenate(keys).view(np.int64) if keys else np.zeros((0, bands), np.int64)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum over common elements i of 1 / sum_j max(a_j / a_i, b_j / b_i); 1 for equal proportions.

    Rounded to 12 digits, so that a pair right at a threshold reaches it in either order.
    """
    both = np.union1d(a[0], b[0])
    x, y = np.zeros(len(both)), np.zeros(len(both))
    x[np.searchsorted(both, a[0])], y[np.searchsorted(both, b[0])] = a[1], b[1]
    common = (x > 0) & (y > 0)
    # With elements ordered by x / y, each maximum is y's share up to i and x's share after it.
    order = np.argsort(np.divide(x, y, out=np.full(len(x), np.inf), where=y > 0), kind="stable")
    x, y, common = x[order], y[order], common[order]
    up_to, after = np.cumsum(y), x.sum() - np.cumsum(x)
    return round(float((1 / (up_to[common] / y[common] + after[common] / x[common])).sum()), 12)


def missing_links(
    band: int, sides: np.ndarray, classes: np.ndarray, keys: np.ndarray, sets: list[tuple[np.ndarray, np.ndarray]], similarity: float
) -> list[tuple[int, int]]:
    """Pairs of similar texts that join all classes with similar texts across two sides of a band.

    With one side only, its texts are compared with each other.  A pair that
    shares several bands is compared in the first of them, and no pair is
    compared once its classes are joined.
    """
    found, classes, alone = [], classes.copy(), (sides == sides[0]).all()
    for i in range(len(sets)):
        others = i + 1 + np.flatnonzero((classes[i + 1 :] != classes[i]) & (alone | (sides[i + 1 :] != sides[i])))
        first = (keys[others] == keys[i]).argmax(axis=1)
        for j in others[keys[i][first] == band]:
            if classes[j] != classes[i] and probability_jaccard(sets[i], sets[j]) >= similarity:
                found.append((i, int(j)))
                classes[classes == classes[j]] = classes[i]
    return found


def near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = 0.8, words: int = 5, bands: int = 25, rows: int = 5
) -> DataFrame:
    """(key, class_id) for every row: documents linked by copies or similar texts share a class.

    Class ids are the smallest key of the class.  Texts are similar from a
    probability Jaccard of ``similarity`` on; with 25 bands of 5 registers a
    pair at 0.8 shares a band with a probability of 0.99995.  Null and empty
    texts are copies of each other.  Rows with a null key get a null class;
    rows of a repeated key all share a class with whatever one of them resembles.
    """
    spark = docs.sparkSession

    @F.arrow_udf("array<bigint>")
    def bands_of(texts: pa.Array) -> pa.Array:
        keys = np.concatenate([band_keys(utf8(part), words, bands, rows) for part in parts(texts)])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * bands, pa.int32()), pa.array(keys.ravel()))

    source = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    load = (1 + F.octet_length("text") / 8192).alias("load")
    signed = keep(spark, source.select("id", F.md5("text").alias("digest"), load, bands_of("text").alias("bands")), "signatures")
    distinct = signed.where("id is not null").groupBy("digest").agg(*[F.min(c).alias(n) for c, n in (("id", "first"), ("bands", "bands"), ("load", "load"))], F.count("*").alias("copies"))
    entries = distinct.where("size(bands) > 0").select("first", "load", F.explode("bands").alias("band"))
    ends = entries.groupBy("band").agg(F.min("first").alias("low"), F.max("first").alias("high"), F.count("*").alias("size")).where("low < high")
    shared = keep(spark, entries.join(ends, "band"), "shared-bands")
    company = shared.groupBy("first").agg(F.sum("size").alias("company"))
    centres = shared.join(company, "first").groupBy("band").agg(F.max(F.struct("company", "first"))["first"].alias("centre"))
    met = keep(spark, shared.join(centres, "band"), "met")
    tried = met.select(F.explode(F.array_distinct(F.array("low", "high", "centre"))).alias("a"), F.col("first").alias("b")).where("a <> b")
    pairs = keep(spark, tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "candidates")

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        seen: dict[bytes, tuple] = {}
        result = []
        for a, b in zip(each_utf8(left), each_utf8(right)):
            if a not in seen:  # neighbouring pairs share their first text
                seen = {a: shingles(a, words)}
            result.append(probability_jaccard(seen[a], shingles(b, words)))
        return pa.array(result, pa.float64())

    side = lambda name: source.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    compared = pairs.join(side("b"), "b").join(side("a"), "a").withColumn("similarity", compare("text_a", "text_b"))
    links = compared.where(F.col("similarity") >= similarity).select("a", "b")
    classes = components(links)

    # What is left of each band: texts that have not met each other, if they are of several classes.
    named = classes.select(F.col("id").alias("first"), "class_id")
    left = met.where("first not in (low, high, centre)").select("band", "first", "load").join(named, "first", "left")
    left = keep(spark, left.withColumn("class_id", F.coalesce("class_id", "first")), "unmet")
    sizes = left.groupBy("band", "class_id").agg(F.sum("load").alias("load"))
    largest = F.max(F.struct("load", "class_id"))
    mixed = sizes.groupBy("band").agg(largest["class_id"].alias("main"), largest["load"].alias("most"), F.sum("load").alias("all"), F.count("*").alias("n"))
    blocks = lambda total: F.ceil(total / BLOCK_LOAD).cast("int")
    mixed = mixed.where("n > 1").select("band", "main", blocks(F.col("all") - F.col("most")).alias("others"), blocks(F.col("most")).alias("mains"))
    # The largest class needs no comparison within itself, so its blocks only meet those of the others.
    is_main, salt = F.col("class_id") == F.col("main"), F.xxhash64("first")
    block = F.when(is_main, F.col("others") + F.pmod(salt, "mains")).otherwise(F.pmod(salt, "others")).cast("int")
    partners = F.sequence(F.lit(0), F.when(is_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1)
    dealt = left.join(mixed, "band").select("band", "first", "class_id", block.alias("block"), F.explode(partners).alias("partner"))
    dealt = dealt.join(distinct.select("first", "bands"), "first").join(source.withColumnRenamed("id", "first"), "first")

    def compare_blocks(group: pa.Table) -> pa.Table:
        names = group["class_id"].to_pylist()
        number = {name: i for i, name in enumerate(dict.fromkeys(names))}
        sets = [shingles(t, words) for t in utf8(group["text"])]
        numbers = np.array([number[name] for name in names])
        found = missing_links(group["band"][0].as_py(), group["block"].to_numpy(), numbers, np.array(group["bands"].to_pylist()), sets, similarity)
        kind = group.schema.field("class_id").type
        return pa.table({side: pa.array([names[pair[at]] for pair in found], kind) for at, side in enumerate("ab")})

    kind = source.schema["id"].dataType.simpleString()
    meetings = dealt.groupBy("band", F.least("block", "partner").alias("lower"), F.greatest("block", "partner").alias("upper"))
    joined = components(meetings.applyInArrow(compare_blocks, f"a {kind}, b {kind}"))

    # Every distinct text's class, and from it every row's: a text may have any number of copies.
    placed = distinct.select("digest", "first", "copies").join(named, "first", "left").withColumn("class", F.coalesce("class_id", "first")).drop("class_id")
    placed = placed.join(joined.withColumnRenamed("id", "class"), "class", "left").select("digest", F.coalesce("class_id", "class").alias("class_id"), "copies")
    result = join_groups(signed.where("id is not null").select("id", "digest"), placed, ["digest"], "copies").select(F.col("id").alias(key), "class_id")
    return result.union(signed.where("id is null").select("id", "id"))
