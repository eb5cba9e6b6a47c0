"""Per-business review summary: counts by rating and the span of review dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions import parse_iso_day
from venuelens.sources.storage import fresh_workspace, stage

STAR_COLUMNS = ["one_star", "two_stars", "three_stars", "four_stars", "five_stars"]
SUMMARY_COLUMNS = ["business_id", "days_open", "total_reviews"] + STAR_COLUMNS
#: Reviews whose words one task counts.
TEXTS = 20_000


def review_partials(reviews: DataFrame) -> DataFrame:
    """Mergeable per-business partial summary: counts plus first and last review day.

    Counts add and first/last days take min/max, so partials of disjoint review
    batches combine into the summary of their union (see ``merge_partials``).
    Every aggregate is algebraic, so Spark combines map-side before the shuffle:
    a business holding a large share of all reviews costs one partial row per
    input partition, not one task holding all its rows.
    """
    day = parse_iso_day(F.col("date"))
    stars = F.col("stars")
    return reviews.groupBy("business_id").agg(
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.count(F.lit(1)).alias("total_reviews"),
        *[F.count_if(stars == k).alias(name) for k, name in enumerate(STAR_COLUMNS, start=1)],
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combines partial summaries that share a business id (also algebraic)."""
    return partials.groupBy("business_id").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("total_reviews").cast("bigint").alias("total_reviews"),
        *[F.sum(c).cast("bigint").alias(c) for c in STAR_COLUMNS],
    )


def finish_summary(partials: DataFrame) -> DataFrame:
    """Turns a partial summary into the published one, with ``days_open``."""
    return partials.select(
        "business_id",
        F.datediff("last_day", "first_day").alias("days_open"),
        "total_reviews",
        *STAR_COLUMNS,
    )


def review_summary(reviews: DataFrame) -> DataFrame:
    """One row per business id: review count, count per star rating, days_open.

    Every delivered row counts, including repeats and edited copies. Ratings other
    than 1-5 count only in ``total_reviews``. ``days_open`` is the number of days
    from the first to the last valid ``YYYY-MM-DD`` review day (0 for one day,
    null when no day is valid).
    """
    return finish_summary(review_partials(reviews))


VOTE_COLUMNS = ["funny_votes", "useful_votes", "cool_votes"]


def review_votes(reviews: DataFrame) -> DataFrame:
    """Per business: total funny, useful and cool votes over its delivered reviews.

    Reviews without votes add nothing; a business whose reviews carry no votes
    at all gets nulls. Algebraic, so combined map-side like the summary.
    """
    return reviews.groupBy("business_id").agg(
        F.sum("votes.funny").cast("bigint").alias("funny_votes"),
        F.sum("votes.useful").cast("bigint").alias("useful_votes"),
        F.sum("votes.cool").cast("bigint").alias("cool_votes"),
    )


def rating_drift(reviews: DataFrame) -> DataFrame:
    """Per business: mean stars in its first and last review year, and the change.

    Only reviews with a valid day and a 1-5 rating count. Both steps are
    grouped aggregates with map-side combining: per (business, year) means,
    then the first and last year's mean per business.
    """
    year = F.year(parse_iso_day(F.col("date")))
    valid = reviews.select("business_id", year.alias("year"), F.col("stars")).where(
        F.col("year").isNotNull() & F.col("stars").between(1, 5)
    )
    per_year = valid.groupBy("business_id", "year").agg(F.avg("stars").alias("mean_stars"))
    drift = per_year.groupBy("business_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("mean_stars", "year").alias("first_mean_stars"),
        F.max_by("mean_stars", "year").alias("last_mean_stars"),
    )
    return drift.withColumn("change", F.col("last_mean_stars") - F.col("first_mean_stars"))


def words_by_success(reviews: DataFrame, fact: DataFrame) -> DataFrame:
    """Per word: businesses whose reviews use it, and its mean rate for successful and other ones.

    A word is a run of letters and combining marks, in lower case. A business's
    rate is the share of its reviews with text that use the word, so each business
    weighs the same. Each review's different words go to the task of its business,
    which counts some ``TEXTS`` reviews, however many there are in all. Businesses
    with more reviews are dealt over several tasks and put together by word.
    """
    texts = reviews.where(F.col("text").isNotNull())
    successful = fact.groupBy("business_id").agg((F.max("success_class") == 1).alias("successful"))
    known = successful.join(texts.groupBy("business_id").agg(F.count(F.lit(1)).alias("texts")), "business_id")
    known = known.withColumn("parts", F.ceil(F.col("texts") / TEXTS))
    known = stage(known, fresh_workspace(reviews.sparkSession, "review_words"))
    totals = known.select(
        F.struct(F.count_if("successful").alias("successful"), F.count_if(~F.col("successful")).alias("other"))
    ).scalar()
    tasks = (known.agg(F.sum("texts")).first()[0] or 0) // TEXTS + 1

    runs = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    words = F.array_distinct(F.transform(runs, F.lower)).alias("words")
    placed = texts.select("business_id", words, F.monotonically_increasing_id().alias("row"))
    placed = placed.join(F.broadcast(known.where("parts > 1").select("business_id", "parts")), "business_id", "left")
    placed = placed.select("business_id", F.pmod("row", F.coalesce("parts", F.lit(1))).alias("part"), "words")
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    known = known.select("business_id", part, "successful", "texts", "parts")
    key = ["business_id", "part"]
    placed = placed.repartition(tasks, *key).join(known.repartition(tasks, *key), key)
    uses = placed.withColumn("word", F.explode("words")).groupBy(*key, "word").agg(
        F.count(F.lit(1)).alias("uses"), *[F.max(c).alias(c) for c in ("successful", "texts", "parts")]
    )

    rate = F.col("uses") / F.col("texts")
    divided = F.when(F.col("parts") > 1, F.col("business_id")).alias("divided")
    sums = uses.groupBy("word", divided).agg(
        F.count(F.lit(1)).alias("businesses"),
        F.sum(F.when(F.col("successful"), rate).otherwise(0.0)).alias("successful_rates"),
        F.sum(F.when(F.col("successful"), 0.0).otherwise(rate)).alias("other_rates"),
    )
    sums = sums.groupBy("word").agg(
        F.sum(F.when(F.col("divided").isNull(), F.col("businesses")).otherwise(1)).alias("businesses"),
        *[F.sum(c).alias(c) for c in ("successful_rates", "other_rates")],
    )
    return sums.select(
        "word",
        "businesses",
        F.try_divide("successful_rates", totals.getField("successful")).alias("rate_successful"),
        F.try_divide("other_rates", totals.getField("other")).alias("rate_other"),
    )
