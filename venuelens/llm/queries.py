"""The text operators applied to whole tables, with the columns that reports and checks use."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm import (
    byte_bpe,
    fingerprints,
    harmonic_packing,
    line_dedup,
    near_duplicates,
    packing,
    phrases,
    pii,
    quality_rules,
    token_files,
    url_filter,
)
from venuelens.sources.storage import fresh_workspace

ALLOWED_URLS = ["org/", "com/fr/"]
BLOCKED_URLS = ["example.org/es/", "example.org/en/1", "com/de/"]


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that came earlier, and how many lines that took."""
    found = line_dedup.delete_repeated_passages(_documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "removed_lines", "text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(_documents(spark, folder), _tokenizer_file("byte_bpe_50k.json"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = pii.find_personal_data(_documents(spark, folder))
    counts = [F.size(F.filter("base", _is(kind))).cast("long").alias(f"n_{kind}") for kind in pii.PATTERNS]
    digest = F.sha2(pii.spans_text(F.col("base")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, pii.spans_text(F.col("spans")).alias("spans"))


def _is(kind: str):
    return lambda span: span["kind"] == kind


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as compressed token files and lists what reading them back gives."""
    files = fresh_workspace(spark, "token_files")
    token_files.write_token_files(_documents(spark, folder), files, _tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_documents(spark, files, with_ids=False)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict. The number in a page's path names its document, whose labels tell whether it is good."""
    pages, labels = spark.read.parquet(f"{folder}/pages.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    number = F.regexp_extract(url_filter.url_path(F.col("url")), "/([0-9]{1,18})", 1)
    good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int")
    labels = labels.groupBy("doc_id").agg(F.min(good).alias("good"))
    pages = pages.select("page_id", "url", number.try_cast("long").alias("doc_id"))
    return url_filter.judge_urls(pages.join(labels, "doc_id", "left"), ALLOWED_URLS, BLOCKED_URLS)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word counts, whether the quality rules keep it, and its text where it loses common lines."""
    docs = _documents(spark, folder)
    judged = quality_rules.remove_common_lines(docs, quality_rules.judge_documents(docs))
    return judged.select("doc_id", *quality_rules.MEASURES, "base_failed", "kept", "common_words", "left_text")


def near_duplicates_by_word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates: 80 % of all different word pairs in common."""
    return near_duplicates.near_duplicate_groups(_documents(spark, folder), shingle_words=2, percent=80)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document by token ranks, decodes the ids, and gives digests of both and where tokens begin."""
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(_documents(spark, folder), ranks)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "starts",
    )


def winnowed_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to an edited copy's and the next document's."""
    return fingerprints.fingerprint_with_edits(_documents(spark, folder))


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most firmly."""
    return phrases.collocations(_documents(spark, folder))


def sequences_without_padding(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return harmonic_packing.pack_harmonically(_documents(spark, folder), _tokenizer_file("word_bpe_49k.json"))
