"""Deletes passages that an earlier document, or an earlier part of the same one, already has, line by line.

The corpus is one long sequence of lines in doc_id order. Prefix doubling sorts
its suffixes by their first 1, 2, 4, ... lines, as a suffix array has them: equal
beginnings share a rank, and beginnings that occur once drop out.
Two ranks that overlap compare beginnings of any length between. So the suffixes
that agree on at least ``least_words`` words, an interval of longest common
prefixes, are found by one grouping; its first suffix keeps its lines, and the
others lose theirs. Runs that repeat are longer than that as a rule: their lines
all lie in such a beginning, or in one that is read backwards from its last line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.llm.tables import small_batches, stored

LINES = "array<struct<line_hash:binary,ahead:int,back:int>>"


def passage_lengths(words: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For each line the fewest lines from it on, and up to it, with ``least_words`` words; 0 if there are too few."""

    def ahead(words: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(words)])
        end = np.searchsorted(total, total[:-1] + max(1, least_words))
        return np.where(end < len(total), end - np.arange(len(words)), 0)

    return ahead(words), ahead(words[::-1])[::-1]


def _lines(docs: DataFrame, least_words: int) -> DataFrame:
    """doc_id, the text's hash and its lines: a hash each, and the lengths of the passages around."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = []
            for text in batch.column(2).to_pylist():
                lines = (text or "").encode("utf-8").split(b"\n")
                around = passage_lengths(np.fromiter((len(x.split()) for x in lines), np.int64, len(lines)), least_words)
                hashes = [xxhash.xxh3_128_digest(x.strip()) for x in lines]
                found.append([{"line_hash": h, "ahead": a, "back": b} for h, a, b in zip(hashes, *map(np.ndarray.tolist, around))])
            kind = pa.list_(pa.struct([("line_hash", pa.binary()), ("ahead", pa.int32()), ("back", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, kind)], ["doc_id", "text_hash", "lines"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return rows.mapInArrow(hashed, f"doc_id long, text_hash long, lines {LINES}")


def _ranked(named: DataFrame, name: list[str]) -> DataFrame:
    """``place`` and ``rank`` of the rows of ``named`` whose ``name`` isn't unique; ranks are in the order of the names."""
    named = stored(named)
    names = stored(named.groupBy(*name).agg(F.count("*").alias("n")).where("n > 1").select(*name))
    names = names.repartitionByRange(*name).sortWithinPartitions(*name)
    order = stored(names.withColumn("order", F.monotonically_increasing_id()))
    return stored(named.join(order, name).select("place", F.col("order").alias("rank")))


def repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """What is left of documents with repeated passages: doc_id, text_hash, ``kept``, ``kept_from`` and ``removed``.

    The lines to delete are those in runs of at least ``least_words`` words that
    occur earlier too, in doc_id order. ``kept`` has the runs of lines before and
    between them, as (start, length); from line ``kept_from`` on all lines stay, and
    ``removed`` lines go. Only documents with lines to delete have a row.
    """
    lines = _lines(docs, least_words).dropDuplicates(["doc_id", "text_hash"])
    lines = lines.repartitionByRange("doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash")
    lines = lines.select("doc_id", "text_hash", F.posexplode("lines").alias("line", "at")).select("*", "at.*").drop("at")
    lines = stored(lines.withColumn("place", F.monotonically_increasing_id()))  # consecutive within a document

    ahead = lines.where("ahead > 0").selectExpr("doc_id", "text_hash", "line", "place", "ahead AS length")
    back = lines.where("back > 1").selectExpr(
        "doc_id", "text_hash", "line - back + 1 AS line", "place - back + 1 AS place", "back AS length"
    )
    ranks = _ranked(lines.select("place", "line_hash"), ["line_hash"])
    passages = stored(ahead.union(back).distinct().join(ranks.select("place"), "place", "left_semi"))
    longest = passages.agg(F.max("length")).first()[0] or 0

    later, size = [], 1
    while size <= longest:
        some = passages.where(F.col("length").between(size, 2 * size - 1))
        some = some.join(ranks, "place").withColumn("last", F.col("place") + F.col("length") - size)
        some = stored(some.join(ranks.toDF("last", "last_rank"), "last"))
        name = ["length", "rank", "last_rank"]
        firsts = stored(some.groupBy(*name).agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1"))
        # A later copy may overlap the first one, as in a line said three times; what they share stays.
        shared = F.greatest(F.lit(0), F.col("first") + F.col("length") - F.col("place")).cast("int")
        copies = some.join(firsts, name).where("place > first").withColumn("shared", shared)
        later.append(copies.selectExpr("doc_id", "text_hash", "line + shared AS line", "length - shared AS length"))
        following = ranks.select((F.col("place") - size).alias("place"), F.col("rank").alias("next_rank"))
        size *= 2
        if size <= longest:
            ranks = _ranked(ranks.join(following, "place"), ["rank", "next_rank"])
    if not later:
        later = [passages.select("doc_id", "text_hash", "line", "length")]
    found = later[0]
    for more in later[1:]:
        found = found.union(more)
    earlier = Window.partitionBy("doc_id", "text_hash").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("end", F.col("line") + F.col("length"))
    found = found.withColumn("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    between = F.when(F.col("start") < F.col("line"), F.struct("start", (F.col("line") - F.col("start")).alias("length")))
    found = found.withColumn("between", between).groupBy("doc_id", "text_hash")
    removed = F.max("end") - F.coalesce(F.sum("between.length"), F.lit(0))
    kept = F.array_sort(F.collect_list("between")).alias("kept")
    return found.agg(kept, F.max("end").alias("kept_from"), removed.cast("int").alias("removed"))


def delete_repeated_passages(docs: DataFrame, least_words: int = 50, counter: str = "removed_lines") -> DataFrame:
    """``docs`` with its rows and columns, ``text`` without repeated passages, and in ``counter`` how many lines went.

    A passage is a run of whole lines with at least ``least_words`` words together;
    white space around lines doesn't count. Its first copy in doc_id order stays.
    Where all lines of a text go, it becomes empty. Null texts stay null. Rows that
    repeat a doc_id with its text are one document and stay alike; a null doc_id
    comes first. A column of ``docs`` with the name ``counter`` is replaced.
    """
    found = repeated_passages(docs, least_words)
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])

    def left(lines: Column) -> Column:
        runs = F.transform(found["kept"], lambda run: F.slice(lines, run["start"] + 1, run["length"]))
        return F.array_join(F.concat(F.flatten(runs), F.slice(lines, found["kept_from"] + 1, F.size(lines))), "\n")

    split_once = F.array(F.split(docs["text"], "\n", -1))  # a lambda's argument isn't computed anew for each run
    text = F.when(found["removed"].isNull(), docs["text"]).otherwise(F.transform(split_once, left)[0]).alias("text")
    columns = [text if c == "text" else docs[c] for c in docs.columns if c != counter]
    return docs.join(found, same, "left").select(*columns, F.coalesce(found["removed"], F.lit(0)).alias(counter))
