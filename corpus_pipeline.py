"""Turns a table of raw documents into packed training sequences.

Every stage takes ``(spark, docs, folder)`` and works on all documents that the
stage before it kept; all but the last return the columns of ``docs``.  ``docs`` is
read several times, so it should be a stored table.

A document without text, or with nothing but white space, fails the quality rules.
Repeated rows count as copies of each other, with or without a ``doc_id``: one of
them stays.  An empty table gives an empty result in every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderloom.llm import contamination, host_rules, line_dedup, near_duplicates, sequence_packing
from orderloom.session import cut_lineage


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, which is unique, never null, and in the order of ``doc_id``.

    Unique ids are enough for that.  Otherwise rows are numbered, and stored so that they keep their numbers.
    """
    found = docs.agg(F.count("*").alias("rows"), F.countDistinct("doc_id").alias("ids")).first()
    if found["rows"] == found["ids"]:
        return docs.withColumn("_row", F.struct("doc_id", F.lit(0).cast("bigint").alias("number")))
    return cut_lineage(docs.withColumn("_row", F.struct("doc_id", F.monotonically_increasing_id().alias("number"))))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules of their host."""
    return host_rules.apply_host_rules(docs).where("kept").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines out that stood in an earlier document, and drop documents of which no word is left."""
    rows = _with_row_keys(docs)
    left = line_dedup.remove_lines(rows, line_dedup.repeated_lines(rows, "_row"), "_row").where(F.col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]"))
    left = left.select(docs.columns)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of near-duplicates."""
    rows = _with_row_keys(docs)
    first = near_duplicates.near_duplicate_classes(rows, "_row").where("_row = class_id").select("_row")
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return contamination.with_findings(docs, benchmark).where("n_hit = 0").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = sequence_packing.token_pieces(docs.select("doc_id", "text"), tokenizer)
    return sequence_packing.pack(pieces, ["doc_id", "piece"], sequence_packing.packing_partitions(docs))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in ``folder``, each written to the shared folder before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
