"""Turns a table of documents into packed training sequences, one written table after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuelens.llm import pipeline
from venuelens.llm.tables import stored

STAGES = [
    ("quality rules", pipeline.quality),
    ("line deduplication", pipeline.lines),
    ("near duplicates", pipeline.duplicates),
    ("personal data", pipeline.personal_data),
    ("sequence packing", pipeline.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies ``STAGES`` to the documents in ``sf_dir``; each reads what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
