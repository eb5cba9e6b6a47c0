"""The business fact table: review span, census, success score and success class.

The chain mirrors the stored tables of the analysis:
``business_flags`` -> ``business_review_span`` -> ``business_census_merge`` ->
``success_table``. Each step is a lazy DataFrame, so one action plans the
whole chain and Catalyst prunes every column the caller does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions import above, col, strip_edges, success_score, sum_or_null
from venuelens.schemas import (
    CENSUS_COLUMNS,
    POPULATION_TERMS,
    SUCCESS_THRESHOLD,
)


def population(terms: list[str] | None = None):
    """Sum of the race and hispanic-origin counts, null if any is null."""
    return sum_or_null([col(c) for c in (terms or POPULATION_TERMS)]).cast("bigint")


def business_review_span(flags: DataFrame, summary: DataFrame) -> DataFrame:
    """Adds each business's review span in days; businesses without reviews drop out.

    The review summary has one row per business, so the join never multiplies
    reviews: the heavy side was aggregated before the shuffle, and a business
    with a huge share of reviews is a single row here.
    """
    spans = summary.select("business_id", "days_open")
    return flags.join(spans, "business_id", "inner").select(*flags.columns, "days_open")


def business_census_merge(span: DataFrame, census: DataFrame) -> DataFrame:
    """Joins each business to the census of its postal code and scores it.

    Matching is on exact text (``zipcode = regionname``); null never matches.
    Adds ``success_metric`` (rating * review_count / (days_open + 1) when open,
    else 0.0) and ``population``.
    """
    joined = span.join(census, span["zipcode"] == census["regionname"], "inner")
    return joined.select(
        *[col(c) for c in span.columns],
        *[col(c) for c in CENSUS_COLUMNS],
        success_score(F.col("open"), F.col("stars"), F.col("review_count"), F.col("days_open")).alias(
            "success_metric"
        ),
        population().alias("population"),
    )


def success_class(merged: DataFrame, threshold: float = SUCCESS_THRESHOLD) -> DataFrame:
    """Adds ``success_class``: 1 when the score is strictly above the threshold, else 0."""
    return merged.withColumn("success_class", above(F.col("success_metric"), threshold))


def success_table(
    flags: DataFrame,
    summary: DataFrame,
    census: DataFrame,
    threshold: float = SUCCESS_THRESHOLD,
) -> DataFrame:
    """The 58-column fact table from flattened businesses, review summary and census."""
    merged = business_census_merge(business_review_span(flags, summary), census)
    return success_class(merged, threshold)


def lost_businesses(businesses: DataFrame, summary: DataFrame, census: DataFrame) -> DataFrame:
    """The business records that the joins to reviews and census drop, with the reason.

    The first that holds: ``no_reviews``, ``no_postal_code`` (null) or ``no_census``
    (no area has exactly this code). ``matching_zipcode`` is the code without
    surrounding white space and without a four-digit extension, where an area has
    it, else null. Repeated records each give a row.
    """
    code = strip_edges(F.col("zipcode"))
    records = businesses.select(
        "business_id",
        "zipcode",
        F.when(code.rlike(r"\A[0-9]{5}-[0-9]{4}\z"), F.substring(code, 1, 5)).otherwise(code).alias("plain_code"),
    )
    areas = census.select(F.col("regionname").alias("area")).where(F.col("area").isNotNull()).distinct()
    reviewed = summary.select("business_id", F.lit(True).alias("reviewed"))
    exact = areas.select(F.col("area").alias("zipcode"), F.lit(True).alias("matched"))
    plain = areas.select(F.col("area").alias("plain_code"), F.col("area").alias("matching_zipcode"))
    found = records.join(reviewed, "business_id", "left").join(exact, "zipcode", "left").join(plain, "plain_code", "left")
    reason = (
        F.when(F.col("reviewed").isNull(), "no_reviews")
        .when(F.col("zipcode").isNull(), "no_postal_code")
        .when(F.col("matched").isNull(), "no_census")
    )
    lost = found.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return lost.select("business_id", "zipcode", "reason", "matching_zipcode")
