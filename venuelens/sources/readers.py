"""Readers for the raw inputs, each with its declared schema.

Business and review records are read by name with a fixed schema: fields the
schema does not declare are ignored, and with a columnar format only the
declared (and later used) columns are read from storage. The census CSV is
bound by position.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from venuelens.schemas import CENSUS_SCHEMA, REVIEW_SCHEMA, business_schema

# Options that read delimited text as it was written: doubled quotes, and empty
# fields (null) apart from quoted empty text. No value equals the null marker.
DELIMITED = {"header": "true", "escape": '"', "nullValue": "\x01"}


@dataclass(frozen=True)
class SourcePaths:
    """Locations of the six raw inputs of the analysis, and their file formats.

    Businesses and reviews come in ``record_format`` (parquet or json), in any
    subfolders of their location; the postal-area tables come in ``area_format``
    (parquet or csv with a header line).
    """

    businesses: str
    reviews: str
    housing_prices: str
    survey_export: str
    zip_county: str
    counties: str
    record_format: str = "parquet"
    area_format: str = "parquet"

    @classmethod
    def under(cls, root: str, suffix: str = ".parquet") -> SourcePaths:
        """Inputs stored side by side under one folder as ``<root>/<name><suffix>``."""
        root = root.rstrip("/")
        names = ["businesses", "reviews", "housing_prices", "survey_export", "zip_county", "counties"]
        return cls(*[f"{root}/{n}{suffix}" for n in names])


def _reader(spark: SparkSession, schema: StructType | None, recursive: bool, options: dict | None):
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    if recursive:
        r = r.option("recursiveFileLookup", "true")
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r


def scan_businesses(
    spark: SparkSession,
    path: str,
    wide: bool = False,
    fmt: str = "parquet",
    schema: StructType | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Business records with the narrow (or wide) declared nested schema.

    For JSON lines, pass ``fmt="json"``; a malformed line yields an all-null row
    (PERMISSIVE) unless ``options={"mode": ...}`` says otherwise.
    """
    s = schema or business_schema(wide)
    return _reader(spark, s, False, options).format(fmt).load(path)


def scan_reviews(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    recursive: bool = False,
    schema: StructType | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Review records with the declared schema.

    With ``recursive=True`` files in subfolders at any depth are read too, and
    folder names are not turned into partition columns.
    """
    return _reader(spark, schema or REVIEW_SCHEMA, recursive, options).format(fmt).load(path)


def scan_recursive(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Files of one format in ``path`` and every subfolder below it; folder names add no columns."""
    return _reader(spark, schema, True, None).format(fmt).load(path)


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Any of the postal-area tables (housing prices, survey export, crosswalk, counties).

    From delimited text every column is text, exactly as in the file.
    """
    options = {**DELIMITED, "multiLine": "true"} if fmt == "csv" else None
    return _reader(spark, schema, False, options).format(fmt).load(path)


def scan_census_csv(spark: SparkSession, path: str) -> DataFrame:
    """The census CSV: header skipped, 30 fields bound by position to the census schema.

    Quoted fields keep their commas (and line breaks); empty fields are null and
    quoted empty ones empty text; codes stay text.
    """
    return (
        spark.read.schema(CENSUS_SCHEMA)
        .options(**DELIMITED)
        .option("enforceSchema", "true")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def scan_csv(spark: SparkSession, path: str, string_cols: Sequence[str] = (), sep: str = ",") -> DataFrame:
    """A headed CSV with inferred types, except that key columns stay text.

    Inference alone would turn a code such as ``00601`` into the number 601, so
    the inferred schema is patched to read ``string_cols`` as strings and the
    file is read a second time with that schema.
    """
    reader = spark.read.options(**DELIMITED, multiLine="true", sep=sep)
    inferred = reader.option("inferSchema", "true").csv(path).schema
    keep = set(string_cols)
    schema = StructType(
        [StructField(f.name, StringType() if f.name in keep else f.dataType, True) for f in inferred.fields]
    )
    return spark.read.options(**DELIMITED, multiLine="true", sep=sep).schema(schema).csv(path)


def scan_crosswalk(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The postal-code to county crosswalk with columns ``zip`` and ``county`` as text."""
    if fmt == "csv":
        df = scan_csv(spark, path, string_cols=("zip", "county", "ZIP", "COUNTY"))
    else:
        df = scan_table(spark, path, fmt)
    for c in df.columns:
        if c.lower() in ("zip", "county") and c != c.lower():
            df = df.withColumnRenamed(c, c.lower())
    return df
