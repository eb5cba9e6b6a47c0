"""County map and scatter-plot tables derived from the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions import col
from venuelens.schemas import (
    EXCLUDED_MAP_STATES,
    MAP_BIN_STEPS,
    MAP_COLORS,
    MAP_TOP_BIN,
    NO_DATA_COLOR,
)


def business_scores_by_county(fact: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """One row per fact row and county its postal code touches; unmatched rows drop out.

    The crosswalk is bounded by the postal universe, so it is broadcast after a
    size check and the busiest postal code never lands in one shuffle task.
    """
    scores = fact.select("zipcode", "business_id", "success_metric")
    cw = crosswalk.select("zip", "county")
    joined = scores.join(cw, scores["zipcode"] == cw["zip"], "inner")
    return joined.select("county", "zipcode", "business_id", "success_metric")


def weighted_county_scores(fact: DataFrame, crosswalk: DataFrame, weight: str = "bus_ratio") -> DataFrame:
    """Per county: crosswalked rows, total weight and the weight-averaged score.

    Each business row counts in each county its postal code touches by that
    county's share of the postal code's business addresses, so a postal code
    split between counties is not counted whole in every one of them. Rows
    with a null score or weight are left out of the average.
    """
    scores = fact.select("zipcode", "success_metric")
    cw = crosswalk.select("zip", "county", F.col(weight).alias("w"))
    joined = scores.join(cw, scores["zipcode"] == cw["zip"], "inner")
    both = F.col("success_metric").isNotNull() & F.col("w").isNotNull()
    return joined.groupBy("county").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(both, F.col("w"))).alias("weight"),
        F.try_divide(
            F.sum(F.when(both, F.col("w") * F.col("success_metric"))), F.sum(F.when(both, F.col("w")))
        ).alias("weighted_mean_score"),
    )


def county_mean_score(county_scores: DataFrame) -> DataFrame:
    """Per county: crosswalked rows and the unweighted mean score (nulls skipped)."""
    return county_scores.groupBy("county").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("success_metric").alias("mean_score")
    )


def minmax_normalize(df: DataFrame, value: str, out: str = "norm") -> DataFrame:
    """Rescales ``value`` to 0-1 with the minimum and maximum over all rows.

    The bounds are one scalar subquery computed once, not per row; equal bounds
    or a null value give null.
    """
    bounds = df.select(F.struct(F.min(value).alias("lo"), F.max(value).alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    return df.withColumn(out, F.try_divide(F.col(value) - lo, hi - lo))


def county_score_normalized(county_means: DataFrame) -> DataFrame:
    """County mean scores rescaled to 0-1 over every county with a score."""
    return minmax_normalize(county_means, "mean_score").select("county", "mean_score", "norm")


def map_bin(norm):
    """Bin 0-5 of a 0-1 value: ``min(floor(7 * v), 5)``; null stays null."""
    return F.when(
        norm.isNotNull(), F.least(F.floor(norm * MAP_BIN_STEPS), F.lit(MAP_TOP_BIN))
    ).cast("int")


def bin_color(bin_):
    """The map colour of a bin; black when there is no bin."""
    return F.coalesce(F.get(F.array(*[F.lit(c) for c in MAP_COLORS]), bin_), F.lit(NO_DATA_COLOR))


def exclude_states(df: DataFrame, codes: list[str] = EXCLUDED_MAP_STATES, state: str = "state") -> DataFrame:
    """Drops rows whose state code, in any case, is one of ``codes``."""
    return df.where(~F.lower(F.col(state)).isin([c.lower() for c in codes]))


def xy_series(df: DataFrame, x: str, y: str, key: str) -> DataFrame:
    """One (key, x, y) point per row, x and y as doubles, for a scatter plot."""
    return df.select(key, col(x).cast("double").alias("x"), col(y).cast("double").alias("y"))


def county_success_map(counties: DataFrame, normalized: DataFrame) -> DataFrame:
    """Every mainland county with its normalised score, bin and colour.

    Counties in excluded states are left off the map but still counted in the
    minimum and maximum, because ``normalized`` is computed before this filter.
    Both sides have one row per county; ``normalized`` is derived from the fact
    table, so it is not counted up front (that would compute the whole chain
    twice) and adaptive execution broadcasts it from its measured size.
    """
    mainland = exclude_states(counties).select("county", "state")
    joined = mainland.join(normalized, "county", "left")
    b = map_bin(F.col("norm"))
    return joined.select(
        "county", "state", "mean_score", "norm", b.alias("bin"), bin_color(b).alias("color")
    )


def class_scatter_points(fact: DataFrame) -> DataFrame:
    """Price-versus-score points split into 'success' and 'fail' series."""
    return fact.select(
        "business_id",
        col("2016_02").cast("double").alias("price"),
        "success_metric",
        F.when(F.col("success_class") == 1, F.lit("success")).otherwise(F.lit("fail")).alias("series"),
    )
