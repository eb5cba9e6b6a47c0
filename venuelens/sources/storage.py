"""Where jobs keep what they write, and how they tell a finished write from a partial one.

Everything lives under the shared folder the session names in
``spark.checkpoint.dir``, so any executor (and a restarted driver) sees it. A
folder written by a Spark job counts as complete only when the job committed
its ``_SUCCESS`` marker. Stored tables keep each write in its own version
folder, so a stopped job leaves an uncommitted version that readers skip and
the next run simply writes a new one; nothing is ever deleted.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
APP_FOLDER = "venuelens"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    The configured folder itself is used, not the per-application subfolder
    Spark creates inside it for RDD checkpoints, so a restarted application
    finds what an earlier run committed. When a local session names no folder, a
    fresh one is created and set, the only case where this library chooses a
    location itself; on a cluster that is an error, as executors would each write
    to their own disk.
    """
    sc = spark.sparkContext
    base = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if base:
        return base.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="venuelens-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def source_key(*parts: str) -> str:
    """A short stable name for what ``parts`` say, such as input locations and versions."""
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:12]


def new_version_name() -> str:
    """A folder name for one write: sorts by time, unique across writers."""
    return f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root for this library's outputs."""
    return "/".join([shared_root(spark), APP_FOLDER, *parts])


def fresh_workspace(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the shared root (for one run's outputs)."""
    return workspace(spark, *parts, uuid.uuid4().hex[:12])


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished and committed."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def require_committed(spark: SparkSession, path: str) -> str:
    """``path``, whose write has just finished; an error where it left no commit marker.

    Some sessions switch the marker off. Their tables would count as unfinished
    and be left out without a word.
    """
    if not is_committed(spark, path):
        raise RuntimeError(
            f"no _SUCCESS marker in {path}: set mapreduce.fileoutputcommitter.marksuccessfuljobs to true"
        )
    return path


def latest_committed(spark: SparkSession, table_dir: str) -> str | None:
    """The newest committed version folder under ``table_dir``, or None.

    Versions left without a commit marker by a stopped write are skipped, never
    removed.
    """
    for name in reversed(list_dirs(spark, table_dir)):
        candidate = f"{table_dir.rstrip('/')}/{name}"
        if name.startswith("v") and is_committed(spark, candidate):
            return candidate
    return None


def input_sizes(spark: SparkSession, *paths: str) -> list[tuple[str, int, int, int]]:
    """(path, total bytes, file count, newest modification time) of each input location; -1s when missing."""
    out = []
    for path in paths:
        fs, p = _fs_path(spark, path)
        if not fs.exists(p):
            out.append((path, -1, -1, -1))
            continue
        summary = fs.getContentSummary(p)
        newest = fs.getFileStatus(p).getModificationTime()
        files = fs.listFiles(p, True)  # a file rewritten in a subfolder leaves the folder's own time as it was
        while files.hasNext():
            newest = max(newest, files.next().getModificationTime())
        out.append((path, summary.getLength(), summary.getFileCount(), newest))
    return out


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Size, file count and modification time of each input location, as one string.

    Part of a stored table's key, so tables built from inputs that have since
    changed are not reused.
    """
    return "|".join(":".join(str(x) for x in entry) for entry in input_sizes(spark, *paths))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def stage(df, folder: str):
    """Writes ``df`` once to ``folder`` (a new path) and returns it read back from storage.

    Cuts the lineage: later passes, and task retries after a lost executor,
    restart from the written files instead of recomputing from the raw inputs.
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def write_once(spark: SparkSession, folder: str, build):
    """The committed table under ``folder``, written from ``build()`` the first time only.

    For static inputs of a long-running job: read once, then every batch (and a
    restarted job) reads the same committed copy.
    """
    current = latest_committed(spark, folder)
    if current is None:
        current = f"{folder.rstrip('/')}/{new_version_name()}"
        build().write.mode("errorifexists").parquet(current)
        require_committed(spark, current)
    return spark.read.parquet(current)
