"""Reusable column expressions."""

from venuelens.functions.expressions import (
    above,
    col,
    flag,
    pair_count,
    parse_iso_day,
    parse_rating,
    pearson,
    plain_decimal_text,
    split_hash,
    split_label,
    strip_edges,
    success_score,
    sum_or_null,
)

__all__ = [
    "above",
    "col",
    "flag",
    "pair_count",
    "parse_iso_day",
    "parse_rating",
    "pearson",
    "plain_decimal_text",
    "split_hash",
    "split_label",
    "strip_edges",
    "success_score",
    "sum_or_null",
]
