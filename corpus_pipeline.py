"""Cleaning a corpus for training, from raw documents to packed token sequences.

Each stage takes (spark, docs, root) and returns the documents it keeps, in
the columns of ``documents``; the last returns token pieces and their places.
Repeated rows are documents of their own, further columns are kept whatever
they are called, and an empty table passes through every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxdemand.llm import classifier, line_dedup, near_duplicates, packing, quality_rules
from rxdemand.llm.texts import keep


def _set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """Rename all columns but the used ones, so that no operator's figures replace them; and the columns that undo it."""
    names = {c: c if c in used else f"_given_{i}" for i, c in enumerate(docs.columns)}
    return docs.select([F.col(f"`{c}`").alias(name) for c, name in names.items()]), [F.col(name).alias(c) for c, name in names.items()]


def reject_unusual_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject, among them null and empty texts."""
    rows, given = _set_aside(docs, "text", "lang")
    return quality_rules.judge(rows, quality_rules.learn_references(rows)).where("kept").select(given)


def reject_poor_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    It learns from all labelled documents, as few poor ones are left at this
    stage.  Null and empty texts are judged by the bias alone, and without any
    label every document stays.
    """
    raw, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    rows, given = _set_aside(docs, "text")
    return classifier.score(rows, classifier.train(raw, labels)).where("predicted = 1").select(given)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines found in ten or more documents; every document stays, a null text as an empty one."""
    rows, given = _set_aside(docs, "text", "n_chars")
    cleaned = line_dedup.drop_frequent_lines(rows, line_dedup.index_frequent_lines(rows))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(given)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of copies and near copies, the one with the smallest doc_id.

    Every row is a document of its own, also without a doc_id or with a repeated one.
    """
    rows, given = _set_aside(docs, "text", "doc_id")
    rows = keep(spark, rows.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    classes = near_duplicates.near_duplicates(rows, key="_row")
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    first = rows.select("doc_id", "_row").join(classes, "_row").groupBy("class_id").agg(smallest["_row"].alias("_row"))
    return rows.join(first, "_row", "left_semi").select(given)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, cut and packed into sequences of 1,024 tokens; an empty text is its end id."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer, end_id=2))


STAGES = [
    ("quality rules", reject_unusual_text),
    ("quality classifier", reject_poor_quality),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored before the next reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(spark, stage(spark, docs, root), name.replace(" ", "-"))
    return docs
