"""Finds phrases whose words occur together far more often than apart, in each language.

Counting all runs of up to four words takes a suffix tree of the corpus, cut off at
that depth. It is built in parts that fit into memory and don't depend on each other:

1. Each language's words and word pairs are counted. Pairs below the least count
   begin no phrase, so their part of the tree is left out.
2. The other suffixes, as far as all their pairs are frequent, are dealt out by ranges
   of their first three words, so that each group is of a bounded size.
3. Each group counts its leaves, and the inner nodes are the totals of their leaves.

Frequent pairs are recognised by a bitmap of fixed size. It takes some rare pairs for
frequent ones, the more the larger the corpus is; that costs time, but no count
changes, and phrases that turn out too rare are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.llm.tables import small_batches, stored

LONGEST = 4
#: Words that a task counts at a time.
WORDS_AT_A_TIME = 1 << 21
#: Distinct suffixes of a task's part of the tree, and rows that it hands on at a time.
SUFFIXES_A_GROUP = 1 << 21
ROWS_AT_A_TIME = 1 << 16
BITMAP_BITS = 1 << 26
BYTES = pa.schema([("byte", pa.int64()), ("bits", pa.int64())])

UPPER, BREAKS = bytes(range(65, 91)), b",;:!?\n\v\f\r"
#: Lower-cases A to Z, makes tabs spaces, and every end of a piece a full stop.
PLAIN = bytes.maketrans(UPPER + BREAKS + b"\t", UPPER.lower() + b"." * len(BREAKS) + b" ")


class Words(dict):
    """Numbers for the words of a language; 0 stands between pieces."""

    def __init__(self):
        super().__init__({b".": 0})
        self.texts: list[np.ndarray] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def add(self, text: bytes) -> int:
        words = text.translate(PLAIN).replace(b".", b" . ").split(b" ")
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        self.texts += [numbers[numbers != self[b""]], np.zeros(1, np.int64)]
        return len(words)


#: Gets a language, its words and their numbers in the texts' order; gives columns of an Arrow batch.
Count = Callable[[str, pa.Array, np.ndarray], dict[str, pa.Array]]


def _counted(docs: DataFrame, count: Count, schema: str) -> DataFrame:
    """What ``count`` gives for large blocks of texts, language by language."""
    most_words = WORDS_AT_A_TIME

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str, Words] = {}
        held = 0
        for batch in small_batches(batches):
            for language, text in zip(*(batch.column(i).to_pylist() for i in range(2))):
                held += languages.setdefault(language, Words()).add(text or b"")
            if held >= most_words:
                yield from counted(languages)
                languages, held = {}, 0
        yield from counted(languages)

    def counted(languages: dict[str, Words]) -> Iterator[pa.RecordBatch]:
        for language, words in languages.items():
            columns = count(language, pa.array(list(words), pa.binary()), np.concatenate(words.texts))
            rows = len(columns["count"])
            names = pa.array([language]).take(pa.array(np.zeros(rows, np.int64)))
            whole = pa.RecordBatch.from_pydict({"lang": names} | columns)
            for start in range(0, rows, ROWS_AT_A_TIME):
                yield whole.slice(start, ROWS_AT_A_TIME)

    language = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    return docs.select(language, F.col("text").cast("string").cast("binary")).mapInArrow(blocks, schema)


def _joined(*words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*words, b" ").cast(pa.string())


def _words_and_pairs(language: str, words: pa.Array, numbers: np.ndarray) -> dict[str, pa.Array]:
    """Counts of single words and of pairs, and of all words under an empty phrase."""
    single = np.bincount(numbers, minlength=len(words))
    single[0] = 0
    used = np.flatnonzero(single)
    left, right = numbers[:-1], numbers[1:]
    pairs, counts = np.unique((left * len(words) + right)[(left > 0) & (right > 0)], return_counts=True)
    phrases = [
        pa.array([""]),
        words.take(pa.array(used)).cast(pa.string()),
        _joined(words.take(pa.array(pairs // len(words))), words.take(pa.array(pairs % len(words)))),
    ]
    size = np.repeat(np.arange(3, dtype=np.int32), [1, len(used), len(pairs)])
    count = np.concatenate([[single.sum()], single[used], counts])
    return {"phrase": pa.concat_arrays(phrases), "words": pa.array(size), "count": pa.array(count)}


def _bits(language: str, hashes: np.ndarray, size: int) -> np.ndarray:
    """The place in a bitmap of ``size`` bits of each pair of neighbours among hashed words."""
    mixed = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:] + np.uint64(xxhash.xxh3_64_intdigest(language))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(32)) % np.uint64(size)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _frequent_pairs(counts: DataFrame) -> np.ndarray:
    """A bitmap of the pairs in ``counts``, of BITMAP_BITS bits however many there are."""
    size = BITMAP_BITS

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in range(2)))
            bits = [int(_bits(language, _hashes(phrase.encode().split(b" ")), size)[0]) for language, phrase in rows]
            yield pa.RecordBatch.from_pydict({"byte": [x >> 3 for x in bits], "bits": [1 << (x & 7) for x in bits]}, BYTES)

    pairs = counts.where("words = 2").select("lang", "phrase").mapInArrow(places, "byte long, bits long")
    found = pairs.groupBy("byte").agg(F.bit_or("bits").alias("bits")).toPandas()
    bitmap = np.zeros(size // 8, np.uint8)
    bitmap[found["byte"].to_numpy(np.int64)] = found["bits"].to_numpy(np.uint8)
    return bitmap


def _suffixes(bitmap: np.ndarray) -> Count:
    """Counts of three and four words in which all pairs are frequent."""

    def count(language: str, words: pa.Array, numbers: np.ndarray) -> dict[str, pa.Array]:
        bits = _bits(language, _hashes(words.to_pylist())[numbers], 8 * len(bitmap))
        frequent = (bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        frequent &= (numbers[:-1] > 0) & (numbers[1:] > 0)
        at = np.flatnonzero(frequent[:-1] & frequent[1:])
        # The fourth word, or 0 where the suffix ends before it.
        fourth = np.where(np.r_[frequent, False, False][at + 2], np.r_[numbers, 0][np.minimum(at + 3, len(numbers))], 0)
        n = len(words)
        firsts, first = np.unique(numbers[at] * n + numbers[at + 1], return_inverse=True)
        lasts, last = np.unique(numbers[at + 2] * n + fourth, return_inverse=True)
        suffixes, counts = np.unique(first * max(1, len(lasts)) + last, return_counts=True)
        first, last = firsts[suffixes // max(1, len(lasts))], lasts[suffixes % max(1, len(lasts))]
        one, two, three, four = (words.take(pa.array(x)) for x in (first // n, first % n, last // n, last % n))
        ended = pa.array(last % n == 0)
        return {
            "beginning": _joined(one, two, three),
            "last": pc.if_else(ended, pa.scalar(None, pa.string()), four.cast(pa.string())),
            "count": pa.array(counts),
        }

    return count


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """Every phrase of up to LONGEST words with at least ``least`` occurrences, and all words as an empty phrase.

    The columns are lang, phrase, words (how many) and count. A written table.
    """
    short = _counted(docs, _words_and_pairs, "lang string, phrase string, words int, count long")
    short = short.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))
    short = stored(short.where((F.col("count") >= least) | (F.col("words") == 0)))
    suffixes = _counted(docs, _suffixes(_frequent_pairs(short)), "lang string, beginning string, last string, count long")
    suffixes = stored(suffixes)
    groups = 1 + suffixes.count() // SUFFIXES_A_GROUP
    groups = max(groups, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    tree = suffixes.repartitionByRange(groups, "lang", "beginning")
    leaves = tree.groupBy("lang", "beginning", "last").agg(F.sum("count").alias("count"))
    three = leaves.groupBy("lang", F.col("beginning").alias("phrase")).agg(F.sum("count").alias("count"))
    four = leaves.where("last IS NOT NULL").select("lang", F.concat_ws(" ", "beginning", "last").alias("phrase"), "count")
    long = three.withColumn("words", F.lit(3)).unionByName(four.withColumn("words", F.lit(4)))
    return stored(short.unionByName(long.where(F.col("count") >= least)))


def _part(start: Column | int, length: Column | int) -> Column:
    """Some of a phrase's words."""
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(20,0)")


def collocations(docs: DataFrame, least: int = 30, covered_percent: int = 80, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to four words of each language by how firmly their words belong together.

    Texts are cut at ``.,;:!?`` and line breaks, and only A to Z are lower-cased. A
    phrase needs ``least`` occurrences. It is cut in two where its parts hold together
    least; the score is 2,000,000 times its count (``a``) over the sum of its parts'
    counts (``l`` and ``r``), so 1,000,000 means that the parts occur only together.
    Phrases that lie within a longer one in ``covered_percent`` of all cases are left
    out. ``n`` is the language's number of words.

    A null lang is ``und``. Null and empty texts have no words, repeated rows count
    again, further columns are ignored, and an empty table gives no rows. Equal scores
    go by count and then by phrase.
    """
    counts = phrase_counts(docs.select("lang", "text"), least)
    phrases = counts.where("words >= 2")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = phrases.select("lang", "phrase", F.col("count").alias("a"), "words", cut)
    cuts = cuts.withColumns({"left": _part(F.lit(1), F.col("k")), "right": _part(F.col("k") + 1, F.col("words"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    score = F.expr("CAST(a AS DECIMAL(20,0)) * 2000000 DIV (CAST(l AS DECIMAL(20,0)) + r)").alias("score")
    weakest = F.min(F.struct(score, "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r")

    inner = [(start, length) for length in (2, 3) for start in range(1, LONGEST - length + 2)]
    fits = [F.when(F.col("words") >= F.lit(max(s + n - 1, n + 1)), _part(F.lit(s), F.lit(n))) for s, n in inner]
    covered = phrases.select("lang", F.explode(F.array(*fits)).alias("phrase"), "count").where("phrase IS NOT NULL")
    covered = covered.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    left_out = _exact("longer") * 100 >= _exact("a") * covered_percent
    kept = scored.join(covered, ["lang", "phrase"], "left").where(~F.coalesce(left_out, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
