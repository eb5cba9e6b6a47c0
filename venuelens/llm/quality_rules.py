"""Quality rules for documents: word counts, repetition within a text, and lines that a host repeats everywhere."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.tables import small_batches, stored

WINDOW = 8
SYMBOL = re.compile(r"[#*$%&|<>]")
WHITE_SPACE = re.compile(r"[\x20\x09-\x0D]")
DIGITS = str.maketrans("123456789", "000000000")
TEXT_KEY = ["doc_id", "host", "text_hash"]
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_measures(text: str) -> tuple[int, ...]:
    """The values of ``MEASURES``; words are runs of anything but ASCII white space.

    n_dup_lines counts lines with a word that equal an earlier line, and
    n_repeat_words the words in windows of eight that the text has more than once.
    """
    words = text.encode("utf-8").split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if WHITE_SPACE.sub("", line)]
    return (
        len(words),
        len(text) - len(WHITE_SPACE.findall(text)),
        len(SYMBOL.findall(text)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
    )


def repeated_window_words(words: list[bytes]) -> int:
    """How many of ``words`` lie in a window of eight words that occurs twice or more."""
    if len(words) <= WINDOW:
        return 0
    number = {word: i for i, word in enumerate(words)}
    names = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    for step in (1, 2, 4):  # names of one word become names of windows of two, four and eight
        pairs = names[:-step] * len(words) + names[step:]
        _, names, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[names] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges) > 0))


def _hashed_lines(text: str) -> Iterator[tuple[int | None, int]]:
    """Hash and words of each line, ignoring case, spacing and which digits; a line without words has no hash."""
    for line in text.lower().translate(DIGITS).split("\n"):
        words = line.split()
        yield xxhash.xxh3_64_intdigest(" ".join(words)) - 2**63 if words else None, len(words)


def line_hashes(text: str) -> dict[int, int]:
    """Words by hash of each different line."""
    found = {}
    for line_hash, words in _hashed_lines(text):
        if line_hash is not None:
            found[line_hash] = found.get(line_hash, 0) + words
    return found


def without_lines(text: str, lost: set[int]) -> str:
    """``text`` without the lines whose hashes are in ``lost``."""
    return "\n".join(line for line, (line_hash, _) in zip(text.split("\n"), _hashed_lines(text)) if line_hash not in lost)


def _texts(docs: DataFrame, host: str) -> DataFrame:
    """What names a text here, ``TEXT_KEY``, and the text itself; a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long"), F.col(host).cast("string").alias("host"), F.xxhash64(text).alias("text_hash"), text.alias("text")
    )


def _measured(docs: DataFrame, host: str) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column(3).to_pylist()
            measures = zip(*map(text_measures, texts))
            lines = [list(line_hashes(text).items()) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:3],
                    pa.array(lines, pa.map_(pa.int64(), pa.int64())),
                    *[pa.array(m, pa.int64()) for m in measures],
                ],
                [*TEXT_KEY, "lines", *MEASURES],
            )

    measures = "".join(f", {m} long" for m in MEASURES)
    return _texts(docs, host).mapInArrow(measure, "doc_id long, host string, text_hash long, lines map<long,long>" + measures)


def judge_documents(
    docs: DataFrame,
    host: str = "source",
    most_documents: int = 20,
    most_percent: float = 5.0,
    least_words: int = 20,
    most_repeated_percent: int = 30,
    least_left_percent: int = 10,
) -> DataFrame:
    """Each document's measures, ``common_lines`` (those it loses), their ``common_words``, ``base_failed`` and ``kept``.

    A line is common where more than ``most_percent`` of the host's different texts
    have it, and more than ``most_documents`` of them, as a share says little on a
    small host. Exact copies of a text count once, so copying a document doesn't
    make its lines common. The first document of the host that has a common line
    keeps it, so that shared passages survive once: the one with the smallest
    doc_id among those that pass the base rules, if any do.

    A document fails the base rules with fewer than ``least_words`` words or too
    many of them repeated, and is depleted where less than ``least_left_percent``
    of its words are outside the common lines that it loses.

    A null text has no words and fails. Documents without a host share one. Every
    row gives a row, repeated and null doc_ids too; other columns are ignored.
    ``remove_common_lines`` makes the texts that are left.
    """
    repeated = 100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")
    rows = _measured(docs, host).withColumn("base_failed", (F.col("n_words") < least_words) | repeated)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()))
    lost = _lost_lines(rows, most_documents, most_percent).groupBy("row")
    lost = lost.agg(F.sum("words").alias("common_words"), F.collect_list("line").alias("common_lines"))

    judged = rows.drop("lines").join(lost, "row", "left").fillna(0, ["common_words"]).drop("row")
    left = F.col("n_words") - F.col("common_words")
    kept = ~F.col("base_failed") & (100 * left >= least_left_percent * F.col("n_words"))
    return judged.withColumn("kept", kept)


def remove_common_lines(docs: DataFrame, judged: DataFrame, host: str = "source") -> DataFrame:
    """``judged``, the verdicts on ``docs``, with ``left_text``: the text without its common lines.

    It is null where a text has none to lose, as it then stays as it is. Texts are
    moved once, and joined by a merge at every size, as texts that lose lines grow
    with the input. Rows that repeat a document get the same text.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lines, texts = batch.column("common_lines").to_pylist(), batch.column("left_text").to_pylist()
            left = [without_lines(text, set(lost)) for text, lost in zip(texts, lines)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(left, pa.string())], batch.schema.names)

    judged = stored(judged)
    losing, texts = judged.where("common_lines IS NOT NULL").dropDuplicates(TEXT_KEY), _texts(docs, host)
    same = functools.reduce(lambda a, b: a & b, [texts[c].eqNullSafe(losing[c]) for c in TEXT_KEY])
    changed = texts.join(losing.hint("merge"), same).select(*[losing[c] for c in judged.columns], texts["text"].alias("left_text"))
    changed = changed.mapInArrow(remove, changed.schema)
    return changed.unionByName(judged.where("common_lines IS NULL"), allowMissingColumns=True)


def _lost_lines(rows: DataFrame, most_documents: int, most_percent: float) -> DataFrame:
    """The common lines (row, line, words) of each of ``rows``, without those that it has first."""
    rows = rows.withColumn("host", F.coalesce("host", F.lit("")))
    rank = F.struct("base_failed", F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    lines = rows.select("row", "host", "text_hash", rank.alias("rank"), F.explode("lines").alias("line", "words"))
    texts = lines.groupBy("host", "line", "text_hash").agg(F.min("rank").alias("first"))
    texts = texts.groupBy("host", "line").agg(F.count("*").alias("texts"), F.min("first").alias("first"))
    sizes = rows.select("host", "text_hash").distinct().groupBy("host").agg(F.count("*").alias("all"))
    common = texts.where(F.col("texts") > most_documents).join(sizes, "host")
    common = stored(common.where(100 * F.col("texts") > most_percent * F.col("all")).select("host", "line", "first"))
    return lines.join(common, ["host", "line"]).where(~F.col("rank").eqNullSafe(F.col("first"))).select("row", "line", "words")
