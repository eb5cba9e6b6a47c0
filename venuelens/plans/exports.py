"""Delimited-text exports for plotting and the county map, and the stored-table queries.

Each export writes a fresh folder under the shared workspace and returns the
rows read back from what was written, so the result shows exactly what a
downstream reader of the file sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from venuelens.functions import col, plain_decimal_text
from venuelens.operators import reports
from venuelens.plans.analysis import SuccessAnalysis
from venuelens.plans.tables import TableStore
from venuelens.schemas import SURVEY_CLEAN_SCHEMA
from venuelens.sources.readers import DELIMITED, scan_table
from venuelens.sources.sinks import write_csv, write_tsv
from venuelens.sources.storage import fresh_workspace

ZIP_SUCCESS_FILE = StructType(
    [
        StructField("zipcode", StringType()),
        StructField("num_restaurants", LongType()),
        StructField("success_avg", DoubleType()),
    ]
)
MEAN_SUCCESS_HOUSING_FILE = StructType(
    [
        StructField("_c0", DoubleType()),
        StructField("2016_02", DecimalType(10, 0)),
        StructField("zipcode", StringType()),
    ]
)
BUSINESS_SCORES_FILE = StructType(
    [StructField("success_metric", DoubleType()), StructField("zipcode", StringType())]
)
COUNTY_MAP_FILE = StructType(
    [
        StructField("county", StringType()),
        StructField("state", StringType()),
        StructField("mean_score", DoubleType()),
        StructField("norm", DoubleType()),
        StructField("bin", IntegerType()),
        StructField("color", StringType()),
    ]
)


def _read_back(spark: SparkSession, path: str, schema: StructType, sep: str = ",", header: bool = True) -> DataFrame:
    return spark.read.options(**DELIMITED | {"header": header, "sep": sep}).schema(schema).csv(path)


def export_zip_success_file(spark: SparkSession, root: str) -> DataFrame:
    """Per postal code: restaurants and success share as headerless tab-separated text.

    The share is written in plain decimal notation, never with an exponent.
    """
    area = SuccessAnalysis.under(spark, root, stored=True).area
    out = fresh_workspace(spark, "exports", "zip_success")
    write_tsv(area.select("zipcode", "num_restaurants", plain_decimal_text(F.col("success_avg")).alias("success_avg")), out)
    return _read_back(spark, out, ZIP_SUCCESS_FILE, sep="\t", header=False)


def export_mean_success_housing(spark: SparkSession, root: str) -> DataFrame:
    """Mean score and February 2016 price per postal code as headed CSV (_c0, 2016_02, zipcode)."""
    means = SuccessAnalysis.under(spark, root, stored=True).area_means
    out = fresh_workspace(spark, "exports", "mean_success_housing")
    write_csv(means.select(F.col("success_metric").alias("_c0"), col("2016_02"), "zipcode"), out)
    return _read_back(spark, out, MEAN_SUCCESS_HOUSING_FILE)


def export_business_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row's success score and postal code as headed CSV, the county map's input."""
    fact = SuccessAnalysis.under(spark, root, stored=True).fact
    out = fresh_workspace(spark, "exports", "business_scores")
    write_csv(fact.select("success_metric", "zipcode"), out)
    return _read_back(spark, out, BUSINESS_SCORES_FILE)


def county_success_map(spark: SparkSession, root: str) -> DataFrame:
    """Colour table of the county map, written as headed CSV and read back."""
    table = SuccessAnalysis.under(spark, root, stored=True).county_map
    out = fresh_workspace(spark, "exports", "county_success_map")
    write_csv(table, out)
    return _read_back(spark, out, COUNTY_MAP_FILE)


def class_scatter_points(spark: SparkSession, root: str) -> DataFrame:
    """Scatter points in 'success'/'fail' series; also exports class, score and price as CSV."""
    fact = SuccessAnalysis.under(spark, root, stored=True).fact
    out = fresh_workspace(spark, "exports", "class_scatter")
    write_csv(fact.select("success_class", "success_metric", col("2016_02")), out)
    return reports.class_scatter_points(fact)


# stored tables ---------------------------------------------------------------


def register_source_tables(spark: SparkSession, root: str) -> DataFrame:
    """Names the business, review and census folders as external tables; their row counts."""
    return TableStore.under(spark, root).register_sources()


def build_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """Builds every stored table in dependency order, skipping those already stored."""
    return TableStore.under(spark, root).build_all()


def clean_survey_export(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned survey export, written once as headed CSV and read back from that file."""
    path = TableStore.under(spark, root).survey_clean_csv()
    return scan_table(spark, path, "csv", SURVEY_CLEAN_SCHEMA)


def build_census(spark: SparkSession, root: str) -> DataFrame:
    """The census written as CSV (and registered as census_data), read back by position."""
    store = TableStore.under(spark, root)
    store.register_sources()
    return store.census_data()


def read_census_csv(spark: SparkSession, root: str) -> DataFrame:
    """The census CSV written by the census build, read back by position."""
    return TableStore.under(spark, root).read_census()


def business_flags(spark: SparkSession, root: str) -> DataFrame:
    """The stored flattened business table (trunc_rest)."""
    return TableStore.under(spark, root).trunc_rest()


def review_summary(spark: SparkSession, root: str) -> DataFrame:
    """The stored per-business review summary (reviews_agg)."""
    return TableStore.under(spark, root).reviews_agg()


def business_review_span(spark: SparkSession, root: str) -> DataFrame:
    """The stored businesses with review span (rest_rev_merge)."""
    return TableStore.under(spark, root).rest_rev_merge()


def business_census_merge(spark: SparkSession, root: str) -> DataFrame:
    """The stored scored businesses with census (census_rest_merge)."""
    return TableStore.under(spark, root).census_rest_merge()


def build_success_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored business fact table (census_rest_success), built with all its inputs."""
    return TableStore.under(spark, root).census_rest_success()


def area_success(spark: SparkSession, root: str) -> DataFrame:
    """The stored postal-code success roll-up (zipcode_success)."""
    return TableStore.under(spark, root).zipcode_success()


def area_census_merge(spark: SparkSession, root: str) -> DataFrame:
    """The stored postal-code roll-up with census (zipcode_merge)."""
    return TableStore.under(spark, root).zipcode_merge()
