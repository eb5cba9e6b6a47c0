"""Finds businesses that are listed more than once under similar names and addresses.

Comparing all records with each other would take forever, so only those are
compared that share some of their rarest words: as many as it takes until few
records share them. Records that have at least a given share of their words in
common always do, and the hundreds of branches of a chain, which share a name but
no address, or the restaurants of a large town hardly ever.
"""

from __future__ import annotations

import functools
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.sources.storage import fresh_workspace, stage

WORD = r"[\p{L}\p{M}\p{Nd}]+"
#: Records that share some words are all compared with each other up to this number.
CROWD = 50


def _written(df: DataFrame) -> DataFrame:
    return stage(df, fresh_workspace(df.sparkSession, "duplicates"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node in reach, for every node of ``links`` (a and b).

    In each step a node takes the smallest label among its own and its neighbours',
    and then that label's own label, so a chain of a thousand links takes some ten
    steps. Every step is a written table.
    """
    edges = _written(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = _written(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        offered = edges.join(labels, edges["b"] == labels["node"]).select(edges["a"].alias("node"), "component")
        nearest = offered.union(labels).groupBy("node").agg(F.min("component").alias("component"))
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        found = _written(nearest.join(further, "component").select("node", F.col("further").alias("component")))
        if found.join(labels, ["node", "component"], "left_anti").isEmpty():
            return found
        labels = found


def _least_common(size: Column, percent: int) -> Column:
    """The fewest words that a set of ``size`` shares with any set similar to it."""
    return F.ceil(size * percent / 100).cast("int")


def similar_word_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``key`` in ``sets`` whose ``words`` have ``percent`` of all their words in common.

    Each set is listed once, and its words differ. A set of n words shares at least
    n * percent / 100 of them with a similar one; so leaving out all but k of that
    many of its most frequent words still leaves the k rarest words that both have.
    Sets first meet by one such word. Where more than ``CROWD`` meet, they part by
    the next word they share, and so on. Only those that need not share another one
    are compared at once.
    """
    words = sets.select("key", F.explode("words").alias("word"))
    ranked = words.join(words.groupBy("word").agg(F.count("*").alias("uses")), "word")
    ranked = ranked.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("uses", "word"))).alias("ranked"))
    ranked = ranked.select("key", F.col("ranked.word").alias("words"), _least_common(F.size("ranked"), percent).alias("least"))
    crowded = ranked.withColumns({"place": F.lit(0), "group": F.lit(0).cast("long")})
    common = F.size(F.array_intersect("one.words", "other.words"))
    union = F.size("one.words") + F.size("other.words") - common
    similar = (F.col("one.key") < F.col("other.key")) & (100 * common >= percent * union)
    found = []
    for shared in itertools.count(1):
        rare = F.size("words") - F.col("least") + shared - F.col("place")
        following = F.posexplode(F.slice("words", F.col("place") + 1, F.greatest(F.lit(0), rare))).alias("step", "word")
        met = crowded.select("key", "words", "least", "place", "group", following)
        # Groups are named by a hash of their words: should two names collide, more sets are compared, none fewer.
        met = met.withColumns({"place": F.col("place") + F.col("step") + 1, "group": F.xxhash64("group", "word")})
        members = met.groupBy("group").agg(F.count("*").alias("members")).where("members > 1")
        met = _written(met.drop("step", "word").join(members, "group"))
        few = met.where((F.col("members") <= CROWD) | (F.col("least") <= shared)).select("group", "key", "words")
        pairs = few.alias("one").join(few.alias("other"), (F.col("one.group") == F.col("other.group")) & similar)
        found.append(_written(pairs.select(F.col("one.key").alias("a"), F.col("other.key").alias("b"))))
        crowded = met.where(F.col("members") > CROWD).drop("members")
        if crowded.isEmpty():
            return functools.reduce(DataFrame.union, found).distinct()


def duplicate_businesses(businesses: DataFrame, percent: int = 60) -> DataFrame:
    """The restaurant that each business_id stands for, with its number of ids and records.

    Records are alike with the same business_id, or where both have an address and
    ``percent`` of the words of their names and addresses in common. Chains of alike
    records are one restaurant, named by its smallest id. A record without address or
    without any word is only alike with those of its own id.
    """
    text = F.lower(F.concat_ws(" ", "name", "full_address"))
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))))
    addressed = businesses.where("full_address IS NOT NULL").select("business_id", words.alias("words"))
    # One business id stands for all records with the same words.
    same = addressed.where(F.size("words") > 0).withColumn("first", F.lit(None).cast("string"))
    firsts = _written(same.groupBy("words").agg(F.min("business_id").alias("first")))
    links = same.drop("first").join(firsts, "words").select(F.col("business_id").alias("a"), F.col("first").alias("b"))
    sets = firsts.select(F.concat_ws(" ", "words").alias("key"), "words", "first")
    pairs = similar_word_sets(sets.select("key", "words"), percent)
    named = sets.select("key", "first")
    pairs = pairs.join(named.toDF("a", "one"), "a").join(named.toDF("b", "other"), "b").select("one", "other")
    components = connected_components(links.union(pairs).where("a <> b"))

    records = businesses.groupBy("business_id").agg(F.count("*").alias("own"))
    records = records.join(components.withColumnRenamed("node", "business_id"), "business_id", "left")
    records = records.withColumn("restaurant_id", F.coalesce("component", "business_id"))
    totals = records.groupBy("restaurant_id").agg(F.count("*").alias("ids"), F.sum("own").alias("records"))
    return records.join(totals, "restaurant_id").select("business_id", "restaurant_id", "ids", "records")
