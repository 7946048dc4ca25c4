"""The text operators applied to the stored tables.  Each function takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxdemand.llm import (
    bpe, classifier, infilling, line_dedup, near_duplicates, packing, quality_rules, token_counts, token_files, top_k, warc, window_packing,
)
from rxdemand.llm.texts import ids_crc32, keep
from rxdemand.session import run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from a classifier trained on two thirds of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = classifier.train(docs, _table(spark, root, "labels").where(~held_out))
    return classifier.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    return quality_rules.judge(docs, quality_rules.learn_references(docs)).drop("text", "lang")


def frequent_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines found in ten or more documents, as counts and a digest."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    kept = line_dedup.drop_frequent_lines(docs, line_dedup.index_frequent_lines(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of every document in key order and describe each row as read back."""
    path = run_dir(spark, "token-ids")
    token_files.write_token_files(_table(spark, root, "documents"), path, _tokenizer("byte_bpe_50k.json"), end_id=0)
    rows = token_files.with_starts(spark, path, ids_crc32("ids"), "ids_crc32")
    return rows.select("doc_id", "start", F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in packed sequences of 1,024 tokens."""
    pieces = packing.token_pieces(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=2)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", ids_crc32("ids").alias("ids_crc32")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to web archives and describe each record as read back."""
    folder = run_dir(spark, "archives")
    index = warc.write_archives(_table(spark, root, "pages"), folder, date="2025-01-01T00:00:00Z")
    number = lambda name: F.col(name).cast("long").alias(name)
    return warc.read_records(index, folder).select(
        number("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to")
    )


def encoded_and_decoded(spark: SparkSession, root: str) -> DataFrame:
    """Word-level BPE ids of every document and the text they decode to, as counts and digests."""
    return bpe.round_trip(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    vectors = keep(spark, top_k.quantise(_table(spark, root, "embeddings")), "quantised-vectors")
    return top_k.top_k(vectors, vectors.where("id % 20 = 0"), k=20)


def unigram_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document under a unigram vocabulary."""
    return _table(spark, root, "documents").select(
        "doc_id", token_counts.token_count(F.col("text"), _tokenizer("piece_bpe_32k.model")).alias("n_tokens")
    )


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of copies and near copies that every document belongs to, named by its smallest doc_id."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def packed_windows(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training windows of 2,048 tokens."""
    pieces = window_packing.pack_documents(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def infilling_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, as digests of the example and of the text restored from it."""
    made = infilling.fill_in_middle(_table(spark, root, "documents"))
    digest = lambda column, name: F.sha2(column, 256).alias(name)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest("output", "output_sha256"), digest(infilling.restore(F.col("output"), F.col("form")), "restored_sha256"),
    )
