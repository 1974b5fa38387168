"""The corpus operators applied to whole tables in a folder, as ``(spark, folder)`` functions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderloom.llm import (centroid_clusters, contamination, hash_ring, host_rules, lexical_search, license_scan, line_dedup,
                           near_duplicates, repeated_passages, sequence_packing, token_counts, url_templates)

#: Verdicts for whole domains or parts of them, which come before what is learnt from labels.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: Phrases whose every mention is counted, whatever else the signature rules find.
COUNTED_PHRASES = ("mit license", "apache license", "general public license")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the host-aware rules keep it."""
    m = F.col("quality_measures")
    return host_rules.apply_host_rules(_table(spark, folder, "documents").select("doc_id", "text", "source")).select(
        "doc_id", m.n_words.alias("n_words"), m.word_chars.alias("word_chars"), m.n_symbols.alias("n_symbols"),
        m.n_dup_lines.alias("n_dup_lines"), m.n_repeat_words.alias("n_repeat_words"), "base_failed", "kept", "host_failure_rate")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document piece in a training sequence, with a checksum of its token ids."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    pieces = sequence_packing.token_pieces(docs, _tokenizer())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return sequence_packing.pack(digests, ["doc_id", "piece"], sequence_packing.packing_partitions(docs))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that repeat passages of benchmark items, and a checksum of the items found."""
    found = contamination.with_findings(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("found_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found_items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 24 shards with equal row counts, and a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return hash_ring.assign_shards(docs, "doc_id", 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 2048-token sequence."""
    return token_counts.with_token_counts(_table(spark, folder, "documents").select("doc_id", "text"), _tokenizer()).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL.  A page's last number is the document it shows, which may have a quality label."""
    document = F.regexp_extract("url", r"/([0-9]{1,18})(?:\.[a-z]+)?/?(?:[?#].*)?$", 1).try_cast("long")
    pages = _table(spark, folder, "pages").select("page_id", "url", document.alias("doc_id"))
    labels = _table(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    judged = url_templates.judge_urls(pages.join(labels, "doc_id", "left"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and labels of every document."""
    found = license_scan.scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    counted = F.filter("detections", lambda d: d["phrase"].isin(*COUNTED_PHRASES) & (d["priority"] == 1) & (d["score"] == 0.5))
    labels = lambda entries: F.array_join(F.array_sort(F.array_distinct(F.transform(entries, lambda d: d["label"]))), ",")
    own = F.filter("detections", lambda d: ~d["suppressed"])
    return found.withColumn("_base", counted).select(
        "doc_id", "n_words", F.size("_base").cast("long").alias("n_base"),
        F.array_min(F.transform("_base", lambda d: d["first_word"])).cast("long").alias("first_word"),
        F.array_max(F.transform("_base", lambda d: d["first_word"])).cast("long").alias("last_word"),
        labels(F.col("_base")).alias("base_labels"), labels(F.concat("_base", own)).alias("labels"),
        F.least("license_score", F.lit(1.0)).alias("score"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its lines that match an earlier line of the corpus, where that line stands, and how many different lines each matches."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    repeated = line_dedup.repeated_lines(docs).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("line", "of_doc", "of_line", "n_similar"))).alias("repeated"))
    return docs.select("doc_id").join(repeated, "doc_id", "left").select(
        "doc_id", F.coalesce(F.size("repeated"), F.lit(0)).alias("n_repeated"), "repeated")


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words an earlier document's passages cover, and a checksum of the words left."""
    found = repeated_passages.without_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_searches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item."""
    return lexical_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).select(
        "item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with a checksum of its centroid."""
    centroid = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    return centroid_clusters.cluster_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(centroid, 256).alias("centroid_sha256"))
