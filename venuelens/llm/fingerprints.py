"""Document fingerprints by winnowing, with built-in functions only.

A text is read as words. Every run of ``GRAM`` words is hashed, and of each
window of ``WINDOW`` such hashes the smallest is kept, the rightmost of equal
ones. So any run of ``GRAM + WINDOW - 1`` words that two texts share leaves at
least one hash in both fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 4
WINDOW = 8
POSITION_BITS = 24
#: Up to 16 characters of a word, or one character of a script that is written without spaces.
UNIT = r"[\x21-\x{24FF}]{1,16}|[^\s\x21-\x{24FF}]"


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def _with_later(values: Column, step: int, join: Callable[[Column, Column], Column]) -> Column:
    """Each value joined with the one ``step`` further on, which is null past the end."""
    return _named(values, lambda v: F.zip_with(v, F.slice(v, step + 1, F.size(v)), join))


def winnow(text: Column) -> Column:
    """The fingerprint of ``text``: hashes with their positions in the low bits, in order of position.

    An empty text, or one of white space only, has an empty fingerprint; one of
    fewer than ``GRAM`` words has the hash of them all. Positions count words, and
    start again after 2**POSITION_BITS of them.
    """
    last = (1 << POSITION_BITS) - 1

    def chosen(units: Column) -> Column:
        grams = F.transform(units, lambda u: F.xxhash64(u))
        step = 1
        while step < GRAM:
            grams = _with_later(grams, step, lambda a, b: F.xxhash64(a, b))
            step *= 2
        grams = F.slice(grams, 1, F.greatest(F.size(units) - (GRAM - 1), F.lit(1)))

        # Later positions have smaller low bits, so the smallest value is the rightmost of equal hashes.
        def packed(gram: Column, position: Column) -> Column:
            low = F.lit(last) - position.bitwiseAND(F.lit(last))
            return gram.bitwiseAND(F.lit(~last)).bitwiseOR(low.cast("long"))

        smallest = F.transform(grams, packed)
        step = 1
        while step < WINDOW:
            smallest = _with_later(smallest, step, lambda a, b: F.least(a, b))
            step *= 2
        windows = F.greatest(F.size(units) - (GRAM + WINDOW - 2), F.lit(1))
        return F.array_distinct(F.slice(smallest, 1, windows))

    units = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(0))
    return _named(units, chosen)


def hashes(fingerprint: Column) -> Column:
    """The different hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, POSITION_BITS)))


def likeness(one: Column, other: Column) -> Column:
    """The share of two fingerprints' hashes that they have in common; 1 for two empty ones."""
    one, other = hashes(one), hashes(other)
    common, union = F.size(F.array_intersect(one, other)), F.size(F.array_union(one, other))
    return F.coalesce(F.try_divide(common, union), F.lit(1.0))


def as_text(fingerprint: Column) -> Column:
    """``position:hash`` of each entry, comma-joined; hashes in hexadecimal."""
    last = (1 << POSITION_BITS) - 1

    def entry(value: Column) -> Column:
        position = F.lit(last) - value.bitwiseAND(F.lit(last))
        return F.concat_ws(":", position.cast("string"), F.hex(F.shiftrightunsigned(value, POSITION_BITS)))

    return F.array_join(F.transform(fingerprint, entry), ",")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` (doc_id, text and more) with ``next_`` copies of ``columns`` from the next lower doc_id.

    The last document is followed by the first. Rows are sorted in buckets of
    neighbouring ids; each bucket also gets the first rows of the one after it. A
    null doc_id comes last, and rows that share a doc_id are ordered by text.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    descending = docs.withColumn("descending", -F.col("doc_id").cast("double"))
    shares = [i / buckets for i in range(1, buckets)]
    limits = descending.approxQuantile("descending", shares, 0.25 / buckets) or [0.0]
    bucketizer = Bucketizer(
        splits=[float("-inf"), *sorted(set(limits)), float("inf")], inputCol="descending", outputCol="bucket"
    )
    rows = bucketizer.transform(descending.fillna(float("inf"), ["descending"])).drop("descending")

    # At most one row for each bucket comes to the driver.
    heads = sorted(tuple(r) for r in rows.groupBy("bucket").agg(F.max("doc_id")).collect())
    following = [(head, bucket) for (bucket, _), (_, head) in zip(heads, [*heads[1:], *heads[:1]])]
    following = spark.createDataFrame(following, "head long, for_bucket double")
    guests = rows.join(F.broadcast(following), F.col("doc_id").eqNullSafe(F.col("head")))
    guests = guests.withColumn("bucket", F.col("for_bucket")).drop("head", "for_bucket")
    both = rows.withColumn("guest", F.lit(False)).union(guests.withColumn("guest", F.lit(True)))
    order = Window.partitionBy("bucket").orderBy("guest", F.desc_nulls_last("doc_id"), "text")
    both = both.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return both.where(~F.col("guest")).drop("guest", "bucket")


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint, and how it compares with an edited copy and with the next document.

    The edited text has its last half replaced by the beginning of the next lower
    doc_id's text. Every row gives a row; a null text is an empty one, and columns
    other than doc_id and text are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    pairs = with_next(rows.withColumn("print", winnow(F.col("text"))), ["text", "print"])
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next_text", F.lit(1), half))
    pairs = pairs.withColumn("n_chars", n_chars.cast("long")).withColumn("edited", edited)
    pairs = pairs.withColumn("edited_print", winnow(F.col("edited")))
    return pairs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
