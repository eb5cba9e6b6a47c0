"""Readers, writers, shared storage and named tables."""

from venuelens.sources.catalog import drop_tables, materialize, register_external
from venuelens.sources.readers import (
    SourcePaths,
    scan_businesses,
    scan_census_csv,
    scan_crosswalk,
    scan_csv,
    scan_reviews,
    scan_table,
)
from venuelens.sources.sinks import write_csv, write_parquet, write_tsv

__all__ = [
    "SourcePaths",
    "drop_tables",
    "materialize",
    "register_external",
    "scan_businesses",
    "scan_census_csv",
    "scan_crosswalk",
    "scan_csv",
    "scan_reviews",
    "scan_table",
    "write_csv",
    "write_parquet",
    "write_tsv",
]
