"""Correlation screens, column coverage and score percentiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.functions import col, pair_count, pearson

# Rank accuracy of the approximate percentile sketch: the rank error is at most
# n / accuracy, well inside the 0.001 * n tolerance the threshold review uses.
APPROX_ACCURACY = 10_000
# The exact percentile narrows its bracket while more values than this lie inside.
MAX_BRACKET_VALUES = 1_000_000


def _pairs(screens: Sequence[tuple[str, Sequence[str], str]]):
    """One struct per (screen, feature, target): its position and the (x, y) pair as doubles."""
    entries = []
    for screen, features, target in screens:
        for name in features:
            entries.append(
                F.struct(
                    F.lit(len(entries)).alias("ordinal"),
                    F.lit(screen).alias("screen"),
                    F.lit(name).alias("feature"),
                    F.lit(target).alias("target"),
                    col(name).cast("double").alias("x"),
                    col(target).cast("double").alias("y"),
                )
            )
    return F.array(*entries)


def _screen_rows(df: DataFrame, screens: Sequence[tuple[str, Sequence[str], str]]) -> DataFrame:
    """(ordinal, screen, feature, target, n, r) for every pair of every screen, from one scan.

    Each fact row is unpivoted into one (x, y) row per pair and grouped by the
    pair. The aggregate is partial per input partition, so the shuffle carries
    one row per pair and partition however many rows there are, and the
    generated code stays small however many pairs are screened.
    """
    long = df.select(F.inline(_pairs(screens)))
    x, y = F.col("x"), F.col("y")
    return long.groupBy("ordinal", "screen", "feature", "target").agg(
        pair_count(x, y).alias("n"), pearson(x, y).alias("r")
    )


def correlate(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Pearson r of each feature with the target, one row per feature: (feature, n, r).

    Each pair skips rows where either side is null; a constant side, or fewer
    than two rows, gives null.
    """
    rows = _screen_rows(df, [("", features, target)])
    return rows.orderBy("ordinal").select("feature", "n", "r")


def correlation_report(df: DataFrame, screens: Sequence[tuple[str, Sequence[str], str]]) -> DataFrame:
    """Several screens from one scan: rows of (screen, feature, target, n, r).

    ``screens`` holds (screen name, features, target) triples.
    """
    return _screen_rows(df, screens).orderBy("ordinal").select("screen", "feature", "target", "n", "r")


def non_null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Non-null values of every column in one aggregate: rows of (column_name, non_null).

    NaN counts as present.
    """
    columns = list(columns or df.columns)
    one_row = df.agg(*[F.count(col(c)).alias(f"n{i}") for i, c in enumerate(columns)])
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("non_null"))
        for i, c in enumerate(columns)
    ]
    return one_row.select(F.inline(F.array(*entries)))


def approx_percentile(df: DataFrame, value: str, p: float, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row: an input value whose rank is within n / accuracy of p * n, and n.

    A mergeable sketch per partition, so memory stays bounded at any row count.
    """
    v = F.col(value)
    return df.where(v.isNotNull()).agg(
        F.percentile_approx(v, p, accuracy).cast("double").alias("threshold"),
        F.count(F.lit(1)).alias("n_scored"),
    )


def approx_quantiles(
    df: DataFrame, value: str, ps: Sequence[float], accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """One row per probability: (p, value), from a single sketch pass; no rows for empty input."""
    v = F.col(value)
    probs = F.array(*[F.lit(float(p)) for p in ps])
    one_row = df.where(v.isNotNull()).agg(F.percentile_approx(v, probs, accuracy).alias("values"))
    zipped = F.arrays_zip(probs.alias("p"), F.col("values").alias("value"))
    return one_row.select(F.explode(zipped).alias("q")).select(
        F.col("q.p").alias("p"), F.col("q.value").cast("double").alias("value")
    )


def exact_percentile(df: DataFrame, value: str, p: float, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row: the exact p-th percentile with linear interpolation, and n.

    With v(1) <= ... <= v(n) and f the integer part of p * (n - 1), the result is
    v(1 + f) + (p * (n - 1) - f) * (v(2 + f) - v(1 + f)).

    Spark's exact ``percentile`` keeps a count per distinct value for the whole
    input in one task. Here a sketch of fixed accuracy brackets the two order
    statistics between two values; while many values lie inside, a sketch of those
    alone narrows the bracket. The few distinct values left are ranked exactly. A
    narrower bracket is taken only if it holds both order statistics, so the answer
    is exact at any size.
    """
    spark = df.sparkSession
    v = F.col("v")
    values = df.select(F.col(value).cast("double").alias("v")).where(v.isNotNull()).persist()
    try:
        extent = values.agg(F.count(F.lit(1)).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi")).first()
        n, lo, hi = extent
        if n == 0:
            return spark.createDataFrame([(None, 0)], "threshold double, n_scored bigint")
        pos = p * (n - 1)
        f = int(math.floor(pos))
        frac = pos - f
        k1, k2 = f + 1, min(f + 2, n)
        below, upto, between = 0, n, n
        while between > MAX_BRACKET_VALUES:
            inside, slack = upto - below, 3.0 / accuracy
            shares = [max(0.0, (k1 - below) / inside - slack), min(1.0, (k2 - below) / inside + slack)]
            quantiles = F.percentile_approx(v, F.array(*map(F.lit, shares)), accuracy)
            low, high = values.where(v.between(lo, hi)).agg(quantiles).first()[0]
            counts = [F.count_if(v < low), F.count_if(v <= high), F.count_if((v > low) & (v < high))]
            less, most, between = values.agg(*counts).first()
            if less >= k1 or most < k2 or (low, high) == (lo, hi):
                break
            lo, hi, below, upto = low, high, less, most
        inside = values.where(v.between(lo, hi)).groupBy("v").agg(F.count(F.lit(1)).alias("c"))
        ordered = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = inside.withColumn("upto", F.sum("c").over(ordered) + F.lit(below))
        ranked = ranked.withColumn("start", F.col("upto") - F.col("c") + 1)

        def at(k: int):
            return F.min(F.when((F.col("start") <= k) & (F.col("upto") >= k), v))

        picked = ranked.agg(at(k1).alias("a"), at(k2).alias("b")).first()
    finally:
        values.unpersist()
    a, b = picked["a"], picked["b"]
    threshold = a + frac * (b - a) if frac else a
    return spark.createDataFrame([(float(threshold), n)], "threshold double, n_scored bigint")


def success_threshold(df: DataFrame, value: str = "success_metric", p: float = 0.7, exact: bool = False) -> DataFrame:
    """The p-th percentile of a score, the origin of the success threshold.

    ``exact=False`` gives the sketch value the original threshold came from;
    ``exact=True`` the interpolated exact percentile.
    """
    return exact_percentile(df, value, p) if exact else approx_percentile(df, value, p)


def preview(df: DataFrame, order_by: Sequence, n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order; ``n = 0`` keeps only the columns.

    A distributed top-k: each partition keeps its own first ``n`` before merging.
    """
    return df.orderBy(*order_by).limit(n)
