"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuelens.schemas import SPLIT_SEED, TRAIN_SHARE

_EDGE_SPACE = r"^\s+|\s+$"
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(name: str) -> Column:
    """A column by its exact name, safe for names such as ``2016_02`` or ``a.b``."""
    return F.col(f"`{name}`")


def strip_edges(c: Column) -> Column:
    """Removes white space (spaces, tabs, line breaks) at both ends of a text."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_rating(c: Column) -> Column:
    """Reads a rating written as text ("4.5", " 3.50", "4") as a double.

    Only finite decimal numbers count: empty, non-numeric, NaN or infinite text
    gives null, so a dirty rating never raises under ANSI mode.
    """
    return strip_edges(c).try_cast("decimal(38,18)").cast("double")


def parse_iso_day(c: Column) -> Column:
    """Reads ``YYYY-MM-DD`` text as a date; any other form or an impossible day is null.

    The parsed day must format back to the same text, so a lenient date parser
    (a session on the legacy parser policy) cannot turn ``2014-02-30`` into a
    day in March.
    """
    text = strip_edges(c)
    day = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(text.rlike(_ISO_DAY) & (F.date_format(day, "yyyy-MM-dd") == text), day)


def flag(c: Column) -> Column:
    """1 when a boolean is true; 0 when it is false, null or under a null struct."""
    return F.when(c, F.lit(1)).otherwise(F.lit(0))


def sum_or_null(columns: Sequence[Column]) -> Column:
    """Sum of the columns, null as soon as one of them is null."""
    return functools.reduce(operator.add, columns)


def success_score(open_: Column, stars: Column, review_count: Column, days_open: Column | None) -> Column:
    """Rating times review count, per day of review span when a span is given.

    Open businesses get ``rating * review_count / (days_open + 1)``; closed ones
    and those with unknown status get 0.0. An unreadable rating or a missing span
    makes an open business's score null.
    """
    raw = parse_rating(stars) * review_count
    if days_open is not None:
        raw = raw / (days_open + F.lit(1))
    return F.when(open_, raw).otherwise(F.lit(0.0))


def above(c: Column, threshold: float) -> Column:
    """1 when the value is strictly above the threshold, else 0 (null gives 0)."""
    return F.when(c > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def split_hash(key: Column, seed: int = SPLIT_SEED) -> Column:
    """First 32 bits of ``md5('<seed>:' + key)`` as an unsigned integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_label(key: Column, seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE) -> Column:
    """'train' or 'test' from a seeded hash of the key.

    The split depends only on the key, never on partitioning, row order or other
    rows, so it is reproducible on any cluster layout.
    """
    cut = float(train_share) * 2.0**32
    return F.when(split_hash(key, seed).cast("double") < F.lit(cut), F.lit("train")).otherwise(F.lit("test"))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over the rows where both sides are non-null.

    Built from the regression sums so that null pairs are skipped and a constant
    side (or fewer than two rows) gives null instead of a division error.
    The result is clamped to [-1, 1] against rounding.
    """
    x = x.cast("double")
    y = y.cast("double")
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    # Sums merged from several partitions leave a constant side a tiny spread, so test for one exactly.
    r = F.when(varies(x, y.isNotNull()) & varies(y, x.isNotNull()), r)
    # greatest/least skip nulls, so clamp only a defined coefficient.
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def varies(x: Column, where: Column) -> Column:
    """Aggregate: whether ``x`` has two different values among the rows that meet ``where``."""
    x = F.when(where, x)
    return F.min(x) < F.max(x)


def pair_count(x: Column, y: Column) -> Column:
    """Number of rows where both sides are non-null."""
    return F.regr_count(y.cast("double"), x.cast("double"))


def plain_decimal_text(c: Column) -> Column:
    """A double below 1e8 in magnitude as plain decimal text (no exponent) that reads back to the same value."""
    text = c.cast("decimal(38,30)").cast("string")
    text = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(text, r"\.$", ".0")
