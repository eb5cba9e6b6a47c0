"""What the reviewers say about businesses beyond plain averages: shared audiences, leniency, spells, reach."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.functions import parse_iso_day
from venuelens.sources.storage import fresh_workspace, stage

#: Businesses in a block at least, where there are several. Blocks grow up to 16 times as large.
BLOCK = 4096
#: Registers of a sketch, as a power of two; the count is off by 0.8 % as a rule.
SKETCH_SIZE = 14


def _numbered(values: DataFrame, column: str, number: str, folder: str) -> DataFrame:
    """The different values of ``column``, each with a ``number`` in their order, as a written table."""
    values = values.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)
    return stage(values.withColumn(number, F.monotonically_increasing_id()), folder)


def _reviewer_lists(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Businesses in order, their numbers of reviewers, the reviewers one after the other, and where each list ends."""
    table = table.rename_columns(["meeting", "business", "users", "reviewers"]).sort_by("business")
    lists = table["users"].combine_chunks()
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    return table["business"].to_numpy(), table["reviewers"].to_numpy(), lists.flatten().to_numpy(), ends


def _best_of_block(one: pa.Table, other: pa.Table, best: int) -> pa.Table:
    """For each business of the block ``one`` the ``best`` of the block ``other``, with their shared reviewers."""
    businesses, _, users, ends = _reviewer_lists(one)
    partners, sizes, their_users, their_ends = _reviewer_lists(other)
    sizes = sizes.astype(float)
    order = np.argsort(their_users, kind="stable")
    reviewed = np.repeat(np.arange(len(partners)), np.diff(their_ends, prepend=0))[order]
    first, last = (np.searchsorted(their_users[order], users, side) for side in ("left", "right"))
    own = np.searchsorted(partners, businesses)
    found = []
    for i, (start, end) in enumerate(zip(np.concatenate([[0], ends[:-1]]), ends)):
        met = [reviewed[a:b] for a, b in zip(first[start:end], last[start:end]) if a < b]
        if not met:
            continue
        shared = np.bincount(np.concatenate(met), minlength=len(partners))
        if own[i] < len(partners) and partners[own[i]] == businesses[i]:
            shared[own[i]] = 0
        # Among a business's partners this orders like the similarity, and equal ones stay equal.
        score = shared.astype(float)
        score *= score
        score /= sizes
        # The highest scores of many groups of partners show what the best must reach at least.
        groups = min(len(score), 64 * best)
        peaks = score[: len(score) // groups * groups].reshape(-1, groups).max(axis=0)
        least = np.partition(peaks, -best)[-best] if groups >= best else 0.0
        top = np.flatnonzero(score >= least if least > 0 else score)
        if len(top) > 2 * best:
            equal = score[top] == least
            top = np.concatenate([top[~equal], top[equal][:best]])
        top = top[np.argsort(-score[top], kind="stable")[:best]]
        found.append((np.full(len(top), i), top, shared[top]))
    i, top, shared = (np.concatenate(x) if found else np.zeros(0, int) for x in (zip(*found) if found else [()] * 3))
    columns = {"business": businesses[i], "similar": partners[top], "shared": shared, "others": sizes[top]}
    return pa.table({name: pa.array(values.astype(int)) for name, values in columns.items()})


def similar_businesses(reviews: DataFrame, best: int = 10) -> DataFrame:
    """For each business the ``best`` others by shared reviewers over the geometric mean of both numbers.

    Every reviewer counts once for a business. Equal similarities go by id. The
    busiest reviewers link nearly all businesses with each other, so links are never
    written: businesses are dealt into blocks, every two blocks meet in one task,
    and only the best of each block leave it.
    """
    workspace = fresh_workspace(reviews.sparkSession, "similar")
    pairs = stage(reviews.select("user_id", "business_id").distinct(), f"{workspace}/pairs")
    users = _numbered(pairs, "user_id", "user", f"{workspace}/users")
    names = _numbered(pairs, "business_id", "business", f"{workspace}/businesses")
    lists = pairs.join(users, "user_id", "left").join(names, "business_id").groupBy("business")
    lists = stage(lists.agg(F.collect_list("user").alias("users"), F.count("*").alias("reviewers")), f"{workspace}/lists")

    total = lists.count()
    blocks = max(1, min(8, math.ceil(total / BLOCK)), math.ceil(total / (16 * BLOCK)))
    block, every = F.pmod(F.xxhash64("business"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = lists.select("*", block.alias("block"), every.alias("every"))
    one, other = (
        met.select((blocks * F.col(a) + F.col(b)).alias(f"{a}_meets"), *[F.col(c).alias(f"{a}_{c}") for c in lists.columns])
        .repartition(blocks * blocks, f"{a}_meets")
        .groupBy(f"{a}_meets")
        for a, b in (("block", "every"), ("every", "block"))
    )
    schema = "business long, similar long, shared long, others long"
    shared = one.cogroup(other).applyInArrow(lambda a, b: _best_of_block(a, b, best), schema)
    order = Window.partitionBy("business").orderBy((F.col("shared") * F.col("shared") / F.col("others")).desc(), "similar")
    ranked = shared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    ranked = ranked.join(lists.select("business", "reviewers"), "business").join(names, "business")
    ranked = ranked.join(names.toDF("similar_id", "similar"), "similar")
    similarity = F.col("shared") / F.sqrt(F.col("reviewers").cast("double") * F.col("others"))
    return ranked.select("business_id", "rank", "similar_id", "shared", similarity.alias("similarity"))


def reviewer_reputation(reviews: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """The stars each reviewer gives an average business, and each business gets from an average reviewer.

    Stars are the overall mean plus the reviewer's leniency plus the business's
    quality. Both are fitted by least squares with a penalty on their squares. The
    reviewers' part is eliminated, and conjugate gradients solve for the businesses.
    As the penalty keeps the smallest eigenvalue at 1, the length of what is left to
    explain bounds the error, so the result is within ``tolerance`` of the solution.
    Each step is a written table of one row for each business. As every step moves
    all ratings twice, they name both sides by numbers instead of their long ids.
    """
    workspace = fresh_workspace(reviews.sparkSession, "reputation")
    step = 0

    def written(df: DataFrame) -> DataFrame:
        nonlocal step
        step += 1
        return stage(df, f"{workspace}/{step:04}")

    rated = reviews.where("stars BETWEEN 1 AND 5").groupBy("user_id", "business_id")
    cells = written(rated.agg(F.count("*").alias("n"), F.sum("stars").alias("stars")))
    names = {side: _numbered(cells, f"{side}_id", side, f"{workspace}/{side}") for side in ("user", "business")}
    cells = cells.join(names["user"], "user_id", "left").join(names["business"], "business_id", "left")
    cells = written(cells.select("user", "business", "n", "stars"))
    mean = cells.agg(F.try_divide(F.sum("stars"), F.sum("n"))).first()[0] or 0.0
    above = F.sum(F.col("stars") - F.col("n") * mean).alias("above")
    users = written(cells.groupBy("user").agg(F.sum("n").alias("reviews"), F.sum("stars").alias("stars"), above))
    businesses = cells.groupBy("business").agg(F.sum("n").alias("reviews"), F.sum("stars").alias("stars"), above)

    def through_users(users_value: DataFrame) -> DataFrame:
        """Per business: what its reviewers' values (user, value) add up to."""
        return cells.join(users_value, "user").groupBy("business").agg(F.sum(F.col("n") * F.col("value")).alias("echo"))

    def from_businesses(values: DataFrame) -> DataFrame:
        """Per reviewer: what the values (business, value) of their businesses add up to."""
        return cells.join(values, "business").groupBy("user").agg(F.sum(F.col("n") * F.col("value")).alias("echo"))

    size = F.col("reviews") + 1
    direct = through_users(users.select("user", (F.col("above") / size).alias("value")))
    state = businesses.join(direct, "business").withColumn("rest", F.col("above") - F.col("echo"))
    state = state.withColumns({"quality": F.lit(0.0), "direction": F.col("rest") / size}).drop("above", "echo")
    state = written(state)
    while True:
        rest, scaled = state.agg(F.sum(F.col("rest") ** 2), F.sum(F.col("rest") ** 2 / size)).first()
        if not rest or rest**0.5 <= tolerance:
            break
        answer = from_businesses(state.select("business", F.col("direction").alias("value")))
        answer = answer.join(users.select("user", "reviews"), "user").select("user", (F.col("echo") / size).alias("value"))
        state = state.join(through_users(answer), "business")
        state = written(state.withColumn("image", size * F.col("direction") - F.col("echo")).drop("echo"))
        length = scaled / state.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        quality, rest = F.col("quality") + length * F.col("direction"), F.col("rest") - length * F.col("image")
        state = written(state.withColumns({"quality": quality, "rest": rest}).drop("image"))
        turned = state.agg(F.sum(F.col("rest") ** 2 / size)).first()[0] / scaled
        state = state.withColumn("direction", F.col("rest") / size + turned * F.col("direction"))

    echo = from_businesses(state.select("business", F.col("quality").alias("value")))
    lenient = users.join(echo, "user").withColumn("value", (F.col("above") - F.col("echo")) / size)
    sides = [("reviewer", lenient, "user", "value"), ("business", state, "business", "quality")]
    reviewer, business = (
        side.join(names[key], key).select(
            F.lit(name).alias("side"),
            F.col(f"{key}_id").alias("id"),
            "reviews",
            (F.col("stars") / F.col("reviews")).alias("mean_stars"),
            (F.col(value) + mean).alias("adjusted"),
        )
        for name, side, key, value in sides
    )
    return reviewer.union(business)


def review_bursts(reviews: DataFrame, silence: int = 30) -> DataFrame:
    """Each business's spells of reviews, parted by more than ``silence`` days without any.

    Reviews are first summed up by day, so the busiest business has no more rows than
    there are days. Rows without a valid day are left out.
    """
    stars = F.when(F.col("stars").between(1, 5), F.col("stars"))
    dated = reviews.select("business_id", parse_iso_day(F.col("date")).alias("day"), stars.alias("stars"))
    days = dated.where("day IS NOT NULL").groupBy("business_id", "day")
    days = days.agg(F.count("*").alias("reviews"), F.sum("stars").alias("sum"), F.count("stars").alias("rated"))
    order = Window.partitionBy("business_id").orderBy("day")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(order)) > silence, F.lit(True))
    days = days.withColumn("starts", starts.cast("int")).withColumn("spell", F.sum("starts").over(order))
    first, last = F.min("day"), F.max("day")
    spells = days.groupBy("business_id", "spell").agg(
        first.alias("first_date"),
        last.alias("last_date"),
        F.sum("reviews").alias("reviews"),
        (F.sum("reviews") / (F.datediff(last, first) + 1)).alias("per_day"),
        F.try_divide(F.sum("sum"), F.sum("rated")).alias("mean_stars"),
    )
    return spells.drop("spell")


def reviewer_sketches(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """A mergeable summary of the different reviewers of each postal area (zipcode, reviewers).

    Reviews are summed up for each business before they are joined.
    """
    sketches = reviews.groupBy("business_id").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("reviewers"))
    places = businesses.where("zipcode IS NOT NULL").select("business_id", "zipcode").distinct()
    return merge_sketches(places.join(sketches, "business_id"), "zipcode")


def merge_sketches(sketches: DataFrame, key: str) -> DataFrame:
    """One summary for each ``key``. Those of new reviews are simply added to the old ones before."""
    return sketches.groupBy(key).agg(F.hll_union_agg("reviewers").alias("reviewers"))


def distinct_reviewers(sketches: DataFrame, crosswalk: DataFrame, counties: DataFrame) -> DataFrame:
    """About how many different people review in each postal area, county and state, from stored summaries alone."""
    places = crosswalk.select(F.col("zip").alias("zipcode"), "county").distinct()
    by_county = merge_sketches(sketches.join(places, "zipcode"), "county")
    by_state = merge_sketches(by_county.join(counties.select("county", "state").distinct(), "county"), "state")
    levels = [("area", sketches, "zipcode"), ("county", by_county, "county"), ("state", by_state, "state")]
    area, county, state = (
        df.select(F.lit(level).alias("level"), F.col(key).alias("code"), F.hll_sketch_estimate("reviewers").alias("reviewers"))
        for level, df, key in levels
    )
    return area.union(county).union(state)
