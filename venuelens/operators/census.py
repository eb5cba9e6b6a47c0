"""Postal-area census table built from the raw survey export and housing prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions import col, strip_edges
from venuelens.schemas import (
    CENSUS_DECIMAL,
    HOUSING_PRICE_SOURCES,
    SURVEY_ESTIMATES,
    SURVEY_RAW_COLUMNS,
)

# Characters the survey export wraps around its area label and code.
_EXPORT_MARKS = r'[\[\]"]'


def clean_survey_export(survey: DataFrame) -> DataFrame:
    """Strips export brackets and quotes from the label and code; drops ``extra``.

    Only ``[``, ``]`` and ``"`` are removed; inner spaces stay and values stay text.
    """
    return survey.select(
        F.regexp_replace("geo_name", _EXPORT_MARKS, "").alias("geo_name"),
        *SURVEY_RAW_COLUMNS,
        F.regexp_replace("zip_code_tabulation_area", _EXPORT_MARKS, "").alias(
            "zip_code_tabulation_area"
        ),
    )


def conform_columns(df: DataFrame, mapping: list[tuple[str, str]]) -> DataFrame:
    """Selects, orders and renames columns: ``mapping`` holds (source name, output name) pairs.

    Names are quoted, so sources such as ``zip.code`` or ``2016_02`` are taken literally.
    """
    return df.select(*[col(src).alias(dst) for src, dst in mapping])


def _whole_number(c):
    return strip_edges(c).try_cast(CENSUS_DECIMAL)


def build_census(housing: DataFrame, survey_clean: DataFrame) -> DataFrame:
    """The 30-column census: every survey area, with housing prices where they exist.

    A left join from the survey keeps every area (the housing side is the
    optional one); a housing region matches only on exactly the same code text.
    Prices are rounded to whole dollars, halves away from zero; estimates are read
    as whole numbers and unreadable text becomes null.
    Both inputs are bounded by the number of postal areas, so this never grows
    with the business or review data.
    """
    h = conform_columns(
        housing.withColumn("regionid", F.col("regionid").cast("string")),
        [
            ("regionid", "regionid"),
            ("regionname", "h_regionname"),
            ("city", "city"),
            ("state", "state"),
            ("metro", "metro"),
            ("countyname", "countyname"),
            *[(src, src) for src, _ in HOUSING_PRICE_SOURCES],
        ],
    )
    joined = survey_clean.join(
        h, survey_clean["zip_code_tabulation_area"] == h["h_regionname"], "left"
    )
    return joined.select(
        "regionid",
        F.col("zip_code_tabulation_area").alias("regionname"),
        "city",
        "state",
        "metro",
        "countyname",
        *[F.round(F.col(src).cast("double"), 0).cast(CENSUS_DECIMAL).alias(dst) for src, dst in HOUSING_PRICE_SOURCES],
        *[_whole_number(col(raw)).alias(name) for raw, name in SURVEY_ESTIMATES],
    )
