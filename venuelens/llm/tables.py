"""Small helpers shared by the text operators: written intermediate tables and row batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from venuelens.sources.storage import fresh_workspace, stage

#: Rows that tasks hand to Python at a time. Texts are long, and Spark's default of 10,000 takes much memory on both sides.
ROWS_AT_A_TIME = 256


@contextmanager
def _small_transfers(spark: SparkSession) -> Iterator[None]:
    """Keeps what Spark hands to Python at a time small for as long as the context lasts."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, ROWS_AT_A_TIME)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage, so that later passes and retries after a lost executor
    start from the files instead of repeating the work.
    """
    with _small_transfers(df.sparkSession):
        return stage(df, fresh_workspace(df.sparkSession, "llm"))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_A_TIME) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, to bound a task's Python memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called so, in whatever case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
