"""Delimited-text and Parquet outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True, mode: str = "errorifexists") -> str:
    """Writes delimited text: a folder of part files, nulls as empty fields.

    White space around values is kept, empty text is written as ``""``, and text
    with the separator, quotes or line breaks is quoted, so everything reads back
    unchanged with ``readers.DELIMITED``. An existing folder is an error unless
    the caller asks for another ``mode``.
    """
    (
        df.write.mode(mode)
        .option("header", str(header).lower())
        .option("sep", sep)
        .option("nullValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path


def write_tsv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> str:
    """Tab-separated text, without a header line by default."""
    return write_csv(df, path, sep="\t", header=header, mode=mode)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).parquet(path)
    return path
