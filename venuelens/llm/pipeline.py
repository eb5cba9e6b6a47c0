"""Stages that turn a table of documents into packed training sequences.

Each stage takes (spark, docs, folder) and returns what it keeps, with the columns
of ``docs``; only the last returns something else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm import line_dedup, near_duplicates, packing, pii, quality_rules
from venuelens.llm.tables import unused_name


def _kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id, null or not, is ``kept`` in one of ``verdicts``."""
    kept = verdicts.where("kept").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality rules reject; the others stay as they are.

    Rows that share a doc_id stay if one of them passes.
    """
    return _kept(docs, quality_rules.judge_documents(docs))


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deletes passages of 50 words or more that came earlier, and documents of which nothing is left."""
    counter = unused_name(docs, "removed_lines")
    found = line_dedup.delete_repeated_passages(docs, counter=counter)
    found = found.where((F.col(counter) == 0) | (F.trim("text") != ""))
    n_chars = F.when(F.col(counter) > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return found.withColumn("n_chars", n_chars).select(*docs.columns)


def duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest doc_id.

    Sets have runs of five words; documents are linked at a similarity of 0.8.
    """
    return _kept(docs, near_duplicates.near_duplicate_groups(docs, shingle_words=5, percent=80))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks emails, IP addresses, card and phone numbers; texts without them stay as they are."""
    return pii.mask_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the tokenized documents into sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
