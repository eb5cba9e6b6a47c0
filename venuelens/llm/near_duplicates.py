"""Groups near-duplicate documents: MinHash bands find candidates, odd sketches sift them, full sets decide.

A text's set holds the hashes of its word shingles. Texts with equal sets form a
class, and only one of each class is compared. MinHash samples of its set are cut
into bands; equal bands put classes into one bucket. The samples are also folded
into an odd sketch: a bitmap with the parity of how many samples fell on each bit.
Two sketches' exclusive or tells precisely how much very similar sets differ.

Buckets of many copies are not expanded into pairs. Every member is first compared
with the bucket's centre, the member with most company. Only members that this
leaves outside the centre's component are compared with all others, so no link
between components is missed.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.components import connected_components
from venuelens.llm.tables import small_batches, stored

BANDS, ROWS = 40, 5  # a pair with a similarity of 0.8 shares no band once in ten million times
SAMPLES = BANDS * ROWS
SKETCH_WORDS = 16
SKETCH_BITS = 64 * SKETCH_WORDS
#: The whole set is folded in the same way, into this many 64-bit words.
PARITY_WORDS = 16
#: Similarity that the sketch may take off a pair by chance: over five standard errors of SAMPLES samples.
SLACK = 0.17
CACHED_WORDS = 1 << 17


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_word_hash = _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the different runs of ``size`` words, with A-Z in lower case.

    Words are runs of anything but ASCII white space. Fewer words than ``size``
    form one shingle; without words the set is empty.
    """
    words = (text or "").encode("utf-8").lower().split()
    hashes = np.fromiter(map(_word_hash.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    shingles = np.full(len(words) - size + 1 if size else 0, size, np.uint64)
    for i in range(size):
        shingles = _mixed(shingles + hashes[i : i + len(shingles)])
    return np.unique(shingles)


@functools.cache
def _multipliers() -> np.ndarray:
    return np.random.default_rng(5).integers(0, 1 << 31, (SAMPLES, 1), np.uint32) * np.uint32(2) + np.uint32(1)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """``SAMPLES`` MinHash samples of a set that isn't empty."""
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(low), 4096):
        some = _multipliers() * low[at : at + 4096]
        some += high[at : at + 4096]
        np.minimum(least, some.min(axis=1), out=least)
    return least


def band_hashes(samples: np.ndarray) -> np.ndarray:
    bands = np.arange(BANDS, dtype=np.uint64)
    for column in samples.reshape(BANDS, ROWS).T:
        bands = _mixed(bands + column)
    return bands.view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The parity of how many samples fall on each of ``SKETCH_BITS`` bits, as signed 64-bit numbers."""
    bits = _mixed(samples + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    return _parities(bits, SKETCH_BITS)


def set_parity(shingles: np.ndarray) -> np.ndarray:
    """The same for a whole set: two sets' bitmaps differ in no more bits than the sets in shingles."""
    return _parities(shingles % np.uint64(64 * PARITY_WORDS), 64 * PARITY_WORDS)


def _parities(bits: np.ndarray, size: int) -> np.ndarray:
    odd = np.bincount(bits.astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def most_differing_bits(similarity: float) -> int:
    """Bits in which the sketches of two sets of that similarity differ on average."""
    differing_samples = 2 * SAMPLES * (1 - similarity)
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-2 * differing_samples / SKETCH_BITS)))


def _differing_bits(one: Column, other: Column, words: int) -> Column:
    bits = [F.bit_count(F.get(one, F.lit(i)).bitwiseXOR(F.get(other, F.lit(i)))) for i in range(words)]
    return functools.reduce(lambda a, b: a + b, bits)


def _may_be_similar(one: str, other: str, percent: int) -> Column:
    """Whether two nodes' sizes, parities and sketches allow the similarity.

    The parities never turn a similar pair away. They tell pages of one template
    apart, which share a lot, but not enough, without their sets being compared.
    """
    sizes = F.col(f"{one}.n_shingles") + F.col(f"{other}.n_shingles")
    parities = _differing_bits(F.col(f"{one}.parity"), F.col(f"{other}.parity"), PARITY_WORDS)
    sketches = _differing_bits(F.col(f"{one}.sketch"), F.col(f"{other}.sketch"), SKETCH_WORDS)
    close = parities * (100 + percent) <= sizes * (100 - percent)
    return close & (sketches <= most_differing_bits(percent / 100 - SLACK))


def _described(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, the hash of the whole set (null if empty), bands and sketch."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingle_set(text, size) for text in batch.column(1).to_pylist()]
            samples = [min_hashes(s) if len(s) else None for s in sets]
            columns = {
                "doc_id": batch.column(0),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_hash": pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                "bands": pa.array([None if s is None else band_hashes(s) for s in samples], pa.list_(pa.int64())),
                "sketch": pa.array([None if s is None else odd_sketch(s) for s in samples], pa.list_(pa.int64())),
                "parity": pa.array([set_parity(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_shingles long, set_hash binary, bands array<long>, sketch array<long>, parity array<long>"
    return docs.mapInArrow(describe, schema)


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingle_set(text, size).view(np.int64) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["node", "set"])

    return docs.mapInArrow(shingle, "node long, set array<long>")


def _similar(one: str, other: str, percent: int) -> Column:
    """Whether two full sets have at least ``percent`` of their union in common.

    What they share is named only once: Spark computes an expression that occurs
    twice before anything else in a condition, even where cheaper parts already fail.
    """
    return F.size(F.array_intersect(one, other)) * (100 + percent) >= (F.size(one) + F.size(other)) * percent


def _placed(members: DataFrame, components: DataFrame, centres: DataFrame) -> DataFrame:
    """``members`` (bucket, node) with their component and that of the bucket's centre, where a bucket has several."""
    known = components.toDF("node", "known")
    own = members.join(known, "node", "left").select("bucket", "node", F.coalesce("known", "node").alias("component"))
    main = centres.join(known, centres["centre"] == known["node"], "left")
    main = stored(main.select("bucket", F.coalesce("known", "centre").alias("main")))
    own = stored(own.join(main, "bucket"))
    mixed = stored(own.where("component <> main").select("bucket").distinct())
    return stored(own.join(mixed, "bucket"))


def _links(nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between ``nodes`` (as described, by node) that connect all near duplicates among them."""
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = stored(banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"))
    members = stored(banded.join(shared, "bucket"))
    company = stored(members.groupBy("node").agg(F.sum("members").alias("company")))
    nodes = stored(nodes.join(company.select("node"), "node", "left_semi"))
    texts = docs.join(company.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    texts = texts.withColumn("text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "text_hash"])
    sets = stored(_sets(texts.select("doc_id", "text"), size))
    sketches = nodes.drop("bands")

    def compared(pairs: DataFrame) -> DataFrame:
        """The links among pairs of nodes (a, b)."""
        near = pairs.distinct().alias("pair").join(sketches.alias("one"), F.col("one.node") == F.col("pair.a"))
        near = near.join(sketches.alias("other"), F.col("other.node") == F.col("pair.b"))
        near = near.where(_may_be_similar("one", "other", percent)).select("a", "b")
        near = near.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        return stored(near.where(_similar("set_a", "set_b", percent)).select("a", "b"))

    # Each member with the one that has most company.
    rank = F.struct("company", (-F.col("node")).alias("node"))
    ranked = members.join(company, "node").select("bucket", rank.alias("rank"))
    centres = stored(ranked.groupBy("bucket").agg((-F.max("rank")["node"]).alias("centre")))
    links = compared(members.join(centres, "bucket").where("node <> centre").selectExpr("node AS a", "centre AS b"))

    # Those that are still outside with one more member, a different one in each bucket.
    placed = _placed(members.select("bucket", "node"), connected_components(links), centres)
    rank = F.struct(F.xxhash64("bucket", "node").alias("rank"), "node", "component")
    others = stored(placed.groupBy("bucket").agg(F.min(rank).alias("other")))
    outside = placed.where("component <> main").join(others, "bucket").where("component <> other.component")
    links = stored(links.union(compared(outside.selectExpr("node AS a", "other.node AS b"))))

    # And the rest with every member of another component, once for each pair; the join itself compares the sets, so
    # that only links leave it.
    placed = _placed(placed.select("bucket", "node"), connected_components(links), centres)
    placed = stored(placed.join(nodes, "node").join(sets, "node"))
    one, other = placed.where("component <> main").alias("one"), placed.alias("other")
    once = (F.col("other.component") == F.col("other.main")) | (F.col("one.node") < F.col("other.node"))
    near = _may_be_similar("one", "other", percent)
    first = F.array_min(F.array_intersect("one.bands", "other.bands")) == F.col("one.bucket")
    same = (F.col("one.bucket") == F.col("other.bucket")) & (F.col("one.component") != F.col("other.component"))
    similar = _similar("one.set", "other.set", percent)
    found = one.join(other, same & once & near & first & similar).selectExpr("one.node AS a", "other.node AS b")
    return links.union(found)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's n_shingles, component_id and whether it is kept (the smallest doc_id of its component).

    Documents are linked where their sets have at least ``percent`` of their union
    in common. A text without words, or null, is linked with nothing. Every row
    gives a row: rows that share a doc_id are one document, linked by any of their
    texts, and a document without an id only takes the component of its exact
    copies. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = stored(_described(docs, shingle_words))
    classes = stored(described.where("set_hash IS NOT NULL").groupBy("set_hash").agg(F.min("doc_id").alias("node")))
    same = described["set_hash"] == classes["set_hash"]
    nodes = described.join(classes, same & (described["doc_id"] == classes["node"]))
    nodes = nodes.select("node", described["set_hash"], "n_shingles", "bands", "sketch", "parity")
    nodes = nodes.dropDuplicates(["node", "set_hash"])
    nodes = stored(nodes.drop("set_hash"))
    components = connected_components(_links(nodes, docs, shingle_words, percent))

    classes = classes.join(components, "node", "left").select("set_hash", F.coalesce("component", "node").alias("class"))
    component = F.coalesce("class", "doc_id")
    found = described.select("doc_id", "n_shingles", "set_hash").join(stored(classes), "set_hash", "left")
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", kept)
