"""Roll-ups of the fact table by postal code, price range and attribute flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions import above, col
from venuelens.operators.scoring import population
from venuelens.schemas import AREA_SUCCESS_SHARE, CENSUS_COLUMNS, FLAGS, SUCCESS_THRESHOLD


def area_success(fact: DataFrame, share: float = AREA_SUCCESS_SHARE) -> DataFrame:
    """Per postal code: restaurants, share successful, and a 0/1 area label.

    The label is 1 when strictly more than ``share`` of the rows are successful.
    Count and mean are algebraic, so the busiest postal code is pre-aggregated
    map-side and reaches the shuffle as one partial row per partition.
    """
    rolled = fact.groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("num_restaurants"),
        F.avg("success_class").alias("success_avg"),
    )
    return rolled.withColumn("success_class", above(F.col("success_avg"), share))


def area_census_merge(areas: DataFrame, census: DataFrame) -> DataFrame:
    """Joins the postal-code roll-up back to its census row and adds population."""
    joined = areas.join(census, areas["zipcode"] == census["regionname"], "inner")
    return joined.select(
        "zipcode",
        "num_restaurants",
        "success_avg",
        "success_class",
        *[col(c) for c in CENSUS_COLUMNS],
        population().alias("population"),
    )


def area_mean_score(fact: DataFrame) -> DataFrame:
    """Mean success score per (postal code, February 2016 price); a null price is a group."""
    return fact.groupBy("zipcode", col("2016_02")).agg(
        F.avg("success_metric").alias("success_metric")
    ).select("success_metric", col("2016_02"), "zipcode")


def area_class_by_mean(area_means: DataFrame, threshold: float = SUCCESS_THRESHOLD) -> DataFrame:
    """Labels a postal code 1 when its mean score is strictly above the business threshold."""
    return area_means.select(
        above(F.col("success_metric"), threshold).alias("success_class"), col("2016_02"), "zipcode"
    )


def price_range_success(fact: DataFrame) -> DataFrame:
    """Businesses, share successful and mean score per price range (null is a group)."""
    return fact.groupBy("pricerange").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.avg("success_class").alias("success_share"),
        F.avg("success_metric").alias("mean_score"),
    )


def state_success(fact: DataFrame) -> DataFrame:
    """Businesses, share successful and mean score per state of the postal area (null is a group)."""
    return fact.groupBy("state").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.avg("success_class").alias("success_share"),
        F.avg("success_metric").alias("mean_score"),
    )


def opening_success(fact: DataFrame) -> DataFrame:
    """Businesses, success share and mean score per opening pattern (null hours are a group)."""
    return fact.groupBy("days_per_week", "open_weekend", "open_late").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.avg("success_class").alias("success_share"),
        F.avg("success_metric").alias("mean_score"),
    )


def price_band_success(fact: DataFrame, width: int = 50) -> DataFrame:
    """Success by February 2016 price band: postal codes, restaurants, success share, mean score.

    ``price_band`` is the band's lower bound, ``floor(price / width) * width``
    dollars per square foot; rows without a price form the null band.
    """
    band = (F.floor(col("2016_02").cast("double") / F.lit(width)) * F.lit(width)).cast("int")
    return fact.groupBy(band.alias("price_band")).agg(
        F.countDistinct("zipcode").alias("postal_codes"),
        F.count(F.lit(1)).alias("restaurants"),
        F.avg("success_class").alias("success_share"),
        F.avg("success_metric").alias("mean_score"),
    )


def flag_success_rates(fact: DataFrame, flags: list[str] | None = None) -> DataFrame:
    """Businesses, share successful and mean score for each flag and value 0/1.

    Each fact row is unpivoted into one (flag, value) row per flag and grouped
    by (flag, value); the aggregate is partial per input partition, so the
    shuffle carries at most 34 rows per partition.
    """
    flags = flags or FLAGS
    entries = F.array(
        *[F.struct(F.lit(name).alias("flag"), F.col(name).alias("value")) for name in flags]
    )
    long = fact.select("success_class", "success_metric", F.inline(entries))
    return long.groupBy("flag", "value").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.avg("success_class").alias("success_share"),
        F.avg("success_metric").alias("mean_score"),
    )


def flag_effect_within_area(fact: DataFrame, flags: list[str] | None = None) -> DataFrame:
    """Per flag: how much more often restaurants with it succeed than others of the same postal code.

    Only postal codes with both kinds count (``areas``, with their ``businesses``).
    Each one's difference in success share weighs a * b / (a + b), for a restaurants
    with the flag and b without, so codes with few of either kind weigh little. Without
    any such code the effect is null.
    """
    flags = flags or FLAGS
    entries = F.array(*[F.struct(F.lit(name).alias("flag"), F.col(name).alias("value")) for name in flags])
    with_flag, success = F.col("value") == 1, F.col("success_class")
    per_area = (
        fact.select("zipcode", "success_class", F.inline(entries))
        .groupBy("flag", "zipcode")
        .agg(
            F.count_if(with_flag).alias("a"),
            F.count_if(~with_flag).alias("b"),
            F.avg(F.when(with_flag, success)).alias("p"),
            F.avg(F.when(~with_flag, success)).alias("q"),
        )
        .where("a > 0 AND b > 0")
    )
    size = F.col("a") + F.col("b")
    weight = F.col("a") * F.col("b") / size
    effects = per_area.groupBy("flag").agg(
        F.count(F.lit(1)).alias("areas"),
        F.sum(size).alias("businesses"),
        (F.sum(weight * (F.col("p") - F.col("q"))) / F.sum(weight)).alias("effect"),
    )
    names = fact.sparkSession.createDataFrame([(name,) for name in flags], "flag string")
    return names.join(effects, "flag", "left").fillna(0, ["areas", "businesses"])


def area_autocorrelation(areas: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Each postal area's success beside that of its neighbours, and Moran's I of all areas.

    Two areas are neighbours once for every county that both touch. What an area's
    neighbours add up to is a county's total without the area itself, summed over its
    counties, so areas never meet in pairs.
    """
    places = crosswalk.select(F.col("zip").alias("zipcode"), "county").distinct()
    known = areas.select("zipcode", "success_avg").join(places, "zipcode")
    counties = known.groupBy("county").agg(F.count("*").alias("areas"), F.sum("success_avg").alias("total"))
    near = known.join(counties, "county").groupBy("zipcode", "success_avg").agg(
        F.sum(F.col("areas") - 1).alias("neighbours"), F.sum(F.col("total") - F.col("success_avg")).alias("near")
    )
    # One row for each postal area, so the overall figures are a small aggregate.
    x, mean = F.col("success_avg"), F.col("mean")
    near = near.join(F.broadcast(near.agg(F.avg("success_avg").alias("mean"))))
    products = (x - mean) * (F.col("near") - F.col("neighbours") * mean)
    overall = near.agg(
        F.count("*").alias("n"),
        F.sum("neighbours").alias("s"),
        F.sum(products).alias("a"),
        F.when(F.max(x) > F.min(x), F.sum((x - mean) ** 2)).alias("b"),
    )
    moran = F.try_divide(F.col("n") * F.col("a"), F.col("s") * F.col("b")).alias("moran_i")
    return near.join(F.broadcast(overall.select(moran))).select(
        "zipcode", "success_avg", "neighbours", F.try_divide("near", "neighbours").alias("neighbour_avg"), "moran_i"
    )


def cuisine_success(restaurants: DataFrame, categories: DataFrame) -> DataFrame:
    """Businesses, success share and mean score for each category; a row counts in each of its own."""
    listed = restaurants.join(categories, "business_id").select("*", F.explode("categories").alias("category"))
    return listed.groupBy("category").agg(
        F.count("*").alias("businesses"),
        F.avg("success_class").alias("success_share"),
        F.avg("success_metric").alias("mean_score"),
    )
