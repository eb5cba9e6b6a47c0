"""Named tables: external tables over existing folders and stored query results.

A stored table's committed data folder is the source of truth. The catalog
entry is only a name for it, so a restarted session re-registers what was
committed before and builds only what is missing or was left half-written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from venuelens.sources.storage import latest_committed, new_version_name, require_committed


def ensure_database(spark: SparkSession, database: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return database


def qualified(database: str | None, name: str) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def table_exists(spark: SparkSession, name: str, database: str | None = None) -> bool:
    return spark.catalog.tableExists(f"{database}.{name}" if database else name)


def register_external(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    options: dict | None = None,
    database: str | None = None,
    replace: bool = False,
) -> bool:
    """Names an existing folder as an external table; returns True when it registered it.

    An existing name is left as it is unless ``replace`` is set, in which case
    only the catalog entry is dropped and recreated: the data files are never
    moved or changed.
    """
    if database:
        ensure_database(spark, database)
    if table_exists(spark, name, database):
        if not replace:
            return False
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, name)}")
    kwargs = dict(options or {})
    spark.catalog.createTable(
        f"{database}.{name}" if database else name, path=path, source=fmt, schema=schema, **kwargs
    )
    return True


def drop_tables(spark: SparkSession, names: Iterable[str], database: str | None = None) -> None:
    """Drops tables if they exist; the files of external tables stay in place."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, name)}")


def stored_version(spark: SparkSession, table_dir: str) -> str | None:
    """The committed data folder of a stored table, or None when it has none yet."""
    return latest_committed(spark, table_dir)


def open_stored(
    spark: SparkSession, name: str, table_dir: str, database: str | None = None, since: str = ""
) -> DataFrame | None:
    """The committed table under ``table_dir`` by its name, or None when there is none.

    Versions from before ``since`` (a version name) don't count.
    """
    current = stored_version(spark, table_dir)
    if current is None or current.rsplit("/", 1)[-1] < since:
        return None
    if database:
        ensure_database(spark, database)
    registered = _registered_location(spark, name, database)
    if registered is None or registered.rstrip("/") != _normalize(current):
        register_external(spark, name, current, "parquet", database=database, replace=True)
    return spark.table(qualified(database, name))


def materialize(
    df: DataFrame,
    name: str,
    table_dir: str,
    database: str | None = None,
    mode: str = "ignore",
) -> DataFrame:
    """Stores a result as a Parquet table under ``table_dir`` and returns the stored table.

    Each write goes to a new version folder under ``table_dir`` and counts only
    once Spark commits it, so a stopped job leaves the table either complete or
    absent, and two concurrent writers never mix their files. ``mode="ignore"``
    keeps a committed table and only (re)registers its name; ``"overwrite"``
    writes a new version and points the name at it. Reading back the stored
    table cuts the lineage, so later steps restart from storage, not from the
    raw inputs, when an executor is lost.
    """
    spark = df.sparkSession
    if mode not in ("ignore", "overwrite"):
        raise ValueError("mode must be 'ignore' or 'overwrite'")
    stored = open_stored(spark, name, table_dir, database) if mode == "ignore" else None
    if stored is not None:
        return stored
    current = f"{table_dir.rstrip('/')}/{new_version_name()}"
    df.write.mode("errorifexists").parquet(current)
    register_external(spark, name, require_committed(spark, current), "parquet", database=database, replace=True)
    return spark.table(qualified(database, name))


def _normalize(path: str) -> str:
    return path.rstrip("/").removeprefix("file:")


def _registered_location(spark: SparkSession, name: str, database: str | None) -> str | None:
    if not table_exists(spark, name, database):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, name)}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return _normalize(r["data_type"])
    return None
