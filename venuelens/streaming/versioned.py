"""A stored table that takes changes batch by batch and writes no more than what changed.

Each batch adds one folder, named ``v<number>-<tag>-<nonce>``, with its own rows and
the column ``change_number``. Reading puts the changes together: the newest rows of
each key, or whatever else the table's ``merge`` does. After every ``compact_after``
changes the whole table is written once as ``full-<number>-<nonce>``, and reading
starts from there; folders before it are no longer needed.

A folder counts only once Spark has committed it. So a stopped write leaves a folder
that readers skip, and a batch whose tag is already there is not applied again, which
makes retries and replays harmless. This class deletes nothing. It takes one writer
for each table, such as a stream's ``foreachBatch`` or one job.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.sources.storage import is_committed, list_dirs, require_committed

CHANGE = "change_number"
#: Changes that reading puts together at most. At one a minute the table is written as a whole every hour.
COMPACT_AFTER = 60


def newest_rows(key: str) -> Callable[[DataFrame], DataFrame]:
    """Puts changes together so that each one replaces all earlier rows of its keys."""

    def merge(changes: DataFrame) -> DataFrame:
        newest = F.max(CHANGE).over(Window.partitionBy(key))
        return changes.withColumn("newest_change", newest).where(f"{CHANGE} = newest_change").drop("newest_change", CHANGE)

    return merge


class VersionedTable:
    """A table stored as its changes under one folder; ``merge`` makes the table of them."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge: Callable[[DataFrame], DataFrame],
        compact_after: int = COMPACT_AFTER,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.merge = merge
        self.compact_after = compact_after

    def _folders(self, kind: str) -> list[tuple[int, str, str]]:
        """(number, tag, path) of the folders of changes (``v``) or whole tables (``full-``), oldest first."""
        found = []
        for name in list_dirs(self.spark, self.folder):
            number, _, rest = name.removeprefix(kind).partition("-")
            if name.startswith(kind) and number.isdigit():
                found.append((int(number), rest.rpartition("-")[0], f"{self.folder}/{name}"))
        return sorted(found)

    def _current(self) -> list[str]:
        """The newest whole table, if any, and the committed changes after it."""
        whole = next((f for f in reversed(self._folders("full-")) if is_committed(self.spark, f[2])), None)
        changes = [f for f in self._folders("v") if whole is None or f[0] > whole[0]]
        return [path for _, _, path in ([whole] if whole else []) + changes if is_committed(self.spark, path)]

    def applied(self, tag: str) -> bool:
        """True when the batch ``tag`` is in the table."""
        return any(t == str(tag) and is_committed(self.spark, path) for _, t, path in self._folders("v"))

    def read(self, only: DataFrame | None = None) -> DataFrame | None:
        """The table, or None before the first change; with ``only``, its rows for these keys."""
        paths = self._current()
        if not paths:
            return None
        changes = self.spark.read.parquet(*paths)
        return self.merge(changes if only is None else changes.join(only, only.columns, "left_semi"))

    def add(self, changes: DataFrame, tag: str) -> bool:
        """Writes the rows that the batch ``tag`` changes; False, and nothing written, if it was applied before."""
        folders = self._folders("v")
        if any(t == str(tag) and is_committed(self.spark, path) for _, t, path in folders):
            return False
        number = folders[-1][0] + 1 if folders else 0
        self._write(changes, number, f"v{number:010d}-{tag}")
        if len(self._current()) > self.compact_after:
            self._write(self.read(), number, f"full-{number:010d}")
        return True

    def _write(self, rows: DataFrame, number: int, name: str) -> None:
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"
        rows.withColumn(CHANGE, F.lit(number)).write.mode("errorifexists").parquet(path)
        require_committed(self.spark, path)
