"""Model inputs: population shares, established businesses, feature rows and splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions import col, split_label
from venuelens.schemas import BUSINESS_FEATURES, SHARE_SOURCES, SPLIT_SEED, TRAIN_SHARE


def share_columns():
    """The seven population shares as fractions; null for a null count or a zero population."""
    return [
        F.try_divide(col(src).cast("double"), F.col("population").cast("double")).alias(name)
        for name, src in SHARE_SOURCES
    ]


def population_shares(fact: DataFrame) -> DataFrame:
    """Each fact row's postal-area shares of population by race and hispanic origin."""
    return fact.select("business_id", "zipcode", "population", *share_columns())


def with_shares(fact: DataFrame) -> DataFrame:
    """All fact columns plus the seven shares."""
    return fact.select("*", *share_columns())


def established_businesses(fact: DataFrame, min_days: int = 365) -> DataFrame:
    """Fact rows whose reviews span strictly more than ``min_days`` days."""
    return fact.where(F.col("days_open") > min_days)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drops rows with a null or NaN in any column (or in ``subset``)."""
    return df.dropna(subset=list(subset) if subset else None)


def business_feature_rows(fact: DataFrame, min_days: int = 365) -> DataFrame:
    """Established fact rows with shares, complete in all 65 columns, used or not."""
    return drop_incomplete(with_shares(established_businesses(fact, min_days)))


def feature_array(features: Sequence[str] = BUSINESS_FEATURES):
    """The model features of a row as an array of doubles, in model order."""
    return F.array(*[col(c).cast("double") for c in features])


def business_feature_vectors(rows: DataFrame, features: Sequence[str] = BUSINESS_FEATURES) -> DataFrame:
    """(business_id, label, features) from complete feature rows."""
    return rows.select(
        "business_id",
        F.col("success_class").alias("label"),
        feature_array(features).alias("features"),
    )


def with_split(
    df: DataFrame, key: str, seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Adds ``split`` ('train'/'test') from a seeded hash of ``key``; no shuffle."""
    return df.withColumn("split", split_label(F.col(key), seed, train_share))


def train_test_split(
    df: DataFrame,
    key: str | None = None,
    train_share: float = TRAIN_SHARE,
    seed: int = SPLIT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Training and test frames.

    With a ``key`` the split is the seeded hash split of ``with_split`` and does
    not depend on partitioning; without one it is Spark's seeded ``randomSplit``,
    which is only reproducible for the same partitioning.
    """
    if key is None:
        train, test = df.randomSplit([train_share, 1.0 - train_share], seed)
        return train, test
    labelled = with_split(df, key, seed, train_share)
    return (
        labelled.where(F.col("split") == "train").drop("split"),
        labelled.where(F.col("split") == "test").drop("split"),
    )


def area_regression_rows(area_means: DataFrame) -> DataFrame:
    """Complete postal-code rows for the price regression: zipcode, x (price), y (mean score)."""
    return area_means.where(F.col("success_metric").isNotNull() & col("2016_02").isNotNull()).select(
        "zipcode",
        col("2016_02").cast("double").alias("x"),
        F.col("success_metric").alias("y"),
    )


def area_classifier_rows(area_classes: DataFrame) -> DataFrame:
    """Postal-code rows with a price for the area classifier: zipcode, x, label."""
    return area_classes.where(col("2016_02").isNotNull()).select(
        "zipcode", col("2016_02").cast("double").alias("x"), F.col("success_class").alias("label")
    )
