"""Business records: flattening into flags and the raw success of a record."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions import flag, strip_edges, success_score
from venuelens.schemas import BUSINESS_BASE_COLUMNS, FLAG_SOURCES

WEEKEND = ["Saturday", "Sunday"]
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday"]
_CLOCK_TIME = r"\A\s*([01]?[0-9]|2[0-3]):([0-5][0-9])\s*\z"


def encode_flags(df: DataFrame, flags: list[tuple[str, str]] = FLAG_SOURCES, keep: list | None = None) -> DataFrame:
    """``keep`` columns plus one 0/1 column per (name, nested boolean path) in ``flags``."""
    return df.select(*(keep or []), *[flag(F.col(path)).alias(name) for name, path in flags])


def business_flags(businesses: DataFrame) -> DataFrame:
    """One row per business record with its price range and 17 attribute flags as 0/1.

    A flag is 1 only when its attribute is true; false, null or a null parent
    struct all give 0. Repeated records stay repeated. This is a narrow,
    map-only projection: with a columnar source only the nested fields it names
    are read.
    """
    keep = [*BUSINESS_BASE_COLUMNS, F.col("attributes.PriceRange").alias("pricerange")]
    return encode_flags(businesses, FLAG_SOURCES, keep=keep)


def wide_business_score(businesses: DataFrame) -> DataFrame:
    """Raw success of every record: rating times review count when open, else 0.0.

    Uses no review or census data; an unreadable rating on an open business gives null.
    """
    return businesses.select(
        success_score(F.col("open"), F.col("stars"), F.col("review_count"), None).alias("success"),
        "business_id",
    )


def _minutes(time: Column) -> Column:
    """Minutes since midnight of ``H:MM`` or ``HH:MM``; null for any other text."""
    hour, minute = (F.regexp_extract(time, _CLOCK_TIME, i).try_cast("int") for i in (1, 2))
    return hour * 60 + minute


def opening_pattern(hours: Column) -> list[Column]:
    """``days_per_week``, ``open_weekend`` and ``open_late`` from the hours of a record.

    A day counts as open when it has an opening and a closing time, and as late
    when it closes at midnight or beyond, so no later on the clock than it opens.
    An unreadable time is never late. Null hours give three nulls.
    """
    times = {day: (hours[day]["open"], hours[day]["close"]) for day in [*WEEKDAYS, *WEEKEND]}
    is_open = {day: opens.isNotNull() & closes.isNotNull() for day, (opens, closes) in times.items()}
    late = [F.coalesce(_minutes(closes) <= _minutes(opens), F.lit(False)) for opens, closes in times.values()]
    days = functools.reduce(operator.add, [is_open[day].cast("int") for day in is_open])
    known = hours.isNotNull()
    return [
        F.when(known, days).alias("days_per_week"),
        F.when(known, is_open["Saturday"] | is_open["Sunday"]).alias("open_weekend"),
        F.when(known, functools.reduce(operator.or_, late)).alias("open_late"),
    ]


def scored_openings(businesses: DataFrame) -> DataFrame:
    """Each record's opening pattern beside the columns its success score needs."""
    return businesses.select(
        "business_id", "zipcode", "open", "review_count", "stars", *opening_pattern(F.col("hours"))
    )


def restaurant_categories(categories: DataFrame) -> DataFrame:
    """business_id and its different categories, trimmed and in lower case, for those that are restaurants."""
    clean = F.transform("categories", lambda entry: strip_edges(F.lower(entry)))
    clean = F.array_distinct(F.filter(clean, lambda entry: entry != ""))
    named = categories.select("business_id", clean.alias("categories"))
    return named.where(F.array_contains("categories", "restaurants"))
