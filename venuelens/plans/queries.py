"""Named analysis queries: each takes a session and the folder holding the raw inputs.

Every function reads the whole input tables, through the stored tables built
from them once (see ``TableStore``), and returns a DataFrame (queries that fit
a model run that fit when called). Inputs are expected as
``<root>/<table>.parquet``; use ``SuccessAnalysis`` with ``SourcePaths`` for
other layouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions import col, pair_count, pearson
from venuelens.operators import areas, businesses, duplicates, effects, features, reports, reviewers, reviews, scoring, stats
from venuelens.operators.reviews import VOTE_COLUMNS
from venuelens.plans.analysis import SuccessAnalysis
from venuelens.sources.readers import scan_table
from venuelens.sources.storage import fresh_workspace, stage
from venuelens.schemas import ATTRIBUTE_SCREEN, CENSUS_COLUMNS, CENSUS_SCREEN, FACT_COLUMNS

THRESHOLD_PERCENTILE = 0.7
DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]

# The four business-level correlation screens: name, features, target.
BUSINESS_SCREENS = [
    ("attributes_metric", ATTRIBUTE_SCREEN, "success_metric"),
    ("attributes_class", ATTRIBUTE_SCREEN, "success_class"),
    ("census_class", CENSUS_SCREEN, "success_class"),
    ("census_metric", CENSUS_SCREEN, "success_metric"),
]


def _a(spark: SparkSession, root: str) -> SuccessAnalysis:
    """The analysis over the stored tables of these inputs (built on first use)."""
    return SuccessAnalysis.under(spark, root, stored=True)


# census -----------------------------------------------------------------


def census_non_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Non-null values per census column: the coverage check of the census build."""
    return stats.non_null_counts(_a(spark, root).census, CENSUS_COLUMNS)


# business records -------------------------------------------------------


def wide_business_score(spark: SparkSession, root: str) -> DataFrame:
    """Raw success of every record read with the wide schema (no review or census data)."""
    return businesses.wide_business_score(_a(spark, root).wide_business_records)


# fact-table views -------------------------------------------------------


def population_shares(spark: SparkSession, root: str) -> DataFrame:
    """Postal-area population shares by race and hispanic origin for every fact row."""
    return features.population_shares(_a(spark, root).fact)


def established_businesses(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of businesses whose reviews span more than a year."""
    fact = _a(spark, root).fact
    return features.established_businesses(fact).select(
        "business_id", "zipcode", "days_open", "success_metric", "success_class"
    )


def fact_non_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Non-null values of each of the 58 fact columns, the data check before training."""
    return stats.non_null_counts(_a(spark, root).fact, FACT_COLUMNS)


def preview_fact(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """First ``n`` fact rows by business id, then score (nulls first), then postal code."""
    fact = _a(spark, root).fact.select("business_id", "zipcode", "success_metric", "success_class")
    order = [F.col("business_id").asc(), F.col("success_metric").asc_nulls_first(), F.col("zipcode").asc()]
    return stats.preview(fact, order, n)


def price_range_success(spark: SparkSession, root: str) -> DataFrame:
    """Businesses, success share and mean score per price range."""
    return areas.price_range_success(_a(spark, root).fact)


def flag_success_rates(spark: SparkSession, root: str) -> DataFrame:
    """Businesses, success share and mean score for each attribute flag and value."""
    return areas.flag_success_rates(_a(spark, root).fact)


# thresholds -------------------------------------------------------------


def success_threshold_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact interpolated 70th percentile of the success score, and the number of scores."""
    return stats.exact_percentile(_a(spark, root).scores(), "success_metric", THRESHOLD_PERCENTILE)


def success_threshold_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 70th percentile of the success score (a sketch), and the exact count."""
    return stats.approx_percentile(_a(spark, root).scores(), "success_metric", THRESHOLD_PERCENTILE)


def score_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles of the success score from one sketch pass."""
    return stats.approx_quantiles(_a(spark, root).scores(), "success_metric", DECILES)


# correlation screens ----------------------------------------------------


def corr_attributes_metric(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of price range and each flag with the success score."""
    return stats.correlate(_a(spark, root).fact, ATTRIBUTE_SCREEN, "success_metric")


def corr_attributes_class(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of price range and each flag with the success class."""
    return stats.correlate(_a(spark, root).fact, ATTRIBUTE_SCREEN, "success_class")


def corr_census_class(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of 19 census columns with the success class, per business row."""
    return stats.correlate(_a(spark, root).fact, CENSUS_SCREEN, "success_class")


def corr_census_metric(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of 19 census columns with the success score, per business row."""
    return stats.correlate(_a(spark, root).fact, CENSUS_SCREEN, "success_metric")


def corr_area_class(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of 19 census columns with the area label, per postal code."""
    return stats.correlate(_a(spark, root).area_merge, CENSUS_SCREEN, "success_class")


def correlation_report(spark: SparkSession, root: str) -> DataFrame:
    """All four business-level screens from one scan of the fact table."""
    return stats.correlation_report(_a(spark, root).fact, BUSINESS_SCREENS)


def corr_price_mean_score(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of postal-code housing price with the mean business score."""
    means = _a(spark, root).area_means
    x, y = col("2016_02"), F.col("success_metric")
    return means.agg(pair_count(x, y).alias("n"), pearson(x, y).alias("r"))


# postal codes -----------------------------------------------------------


def area_mean_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean success score per postal code and February 2016 price."""
    return _a(spark, root).area_means


def area_class_by_mean(spark: SparkSession, root: str) -> DataFrame:
    """Postal codes labelled by whether their mean score exceeds the business threshold."""
    return _a(spark, root).area_classes


# county map -------------------------------------------------------------


def business_scores_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Business scores spread onto every county their postal code touches."""
    return _a(spark, root).county_scores


def county_mean_score(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean business score per county."""
    return _a(spark, root).county_means


def county_score_normalized(spark: SparkSession, root: str) -> DataFrame:
    """County mean scores rescaled to 0-1."""
    return _a(spark, root).county_normalized


# model inputs -----------------------------------------------------------


def business_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Established, complete business rows as (business_id, label, 35 features)."""
    return features.business_feature_vectors(_a(spark, root).business_feature_rows)


def train_test_split_fact(spark: SparkSession, root: str) -> DataFrame:
    """70/30 hash split of the business feature rows by business id."""
    return _a(spark, root).business_feature_rows.select("business_id", "split")


def area_regression_split(spark: SparkSession, root: str) -> DataFrame:
    """Complete postal-code regression rows with their hash split."""
    return _a(spark, root).area_regression_rows.select("zipcode", "x", "y", "split")


# further analyses ----------------------------------------------------------


def success_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Businesses, success share and mean score per state of the postal area."""
    return areas.state_success(_a(spark, root).fact)


def county_success_weighted(spark: SparkSession, root: str) -> DataFrame:
    """County scores weighted by each county's share of a postal code's business addresses."""
    a = _a(spark, root)
    return reports.weighted_county_scores(a.fact, a.crosswalk)


def review_votes_success(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of per-business review vote totals with the success score and class.

    Votes are summed per business before the join, so a fact row (repeated
    records count again) carries its business's totals.
    """
    a = _a(spark, root)
    rows = a.fact.select("business_id", "success_metric", "success_class").join(a.votes, "business_id", "left")
    screens = [("votes_metric", VOTE_COLUMNS, "success_metric"), ("votes_class", VOTE_COLUMNS, "success_class")]
    return stats.correlation_report(rows, screens)


def review_rating_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per business: mean review stars in its first and last review year, and the change."""
    return reviews.rating_drift(_a(spark, root).review_records)


def area_success_by_price_band(spark: SparkSession, root: str) -> DataFrame:
    """Success by February 2016 housing price band ($50 per square foot wide)."""
    return areas.price_band_success(_a(spark, root).fact)


def hours_success(spark: SparkSession, root: str) -> DataFrame:
    """Success by days open a week, weekend opening and late opening."""
    a = _a(spark, root)
    rows = scoring.success_table(businesses.scored_openings(a.business_records), a.summary, a.census)
    return areas.opening_success(rows)


def lost_businesses(spark: SparkSession, root: str) -> DataFrame:
    """Business records missing from the fact table, why, and the postal code that would match."""
    return _a(spark, root).store.lost_businesses()


def review_words_by_success(spark: SparkSession, root: str) -> DataFrame:
    """How often reviewers use each word for successful restaurants and for the others."""
    a = _a(spark, root)
    return reviews.words_by_success(a.review_records, a.fact)


def flag_effect_within_area(spark: SparkSession, root: str) -> DataFrame:
    """Effect of each attribute flag on success among restaurants of the same postal code."""
    return areas.flag_effect_within_area(_a(spark, root).fact)


def price_score_points(spark: SparkSession, root: str) -> DataFrame:
    """One point per postal code: its February 2016 housing price and its mean success score."""
    means = _a(spark, root).area_means.dropna(subset=["2016_02", "success_metric"])
    return reports.xy_series(means, "2016_02", "success_metric", "zipcode")


def cuisine_success(spark: SparkSession, root: str) -> DataFrame:
    """Success by category among restaurants only, from a stored fact table without other businesses."""
    categories = businesses.restaurant_categories(scan_table(spark, f"{root.rstrip('/')}/business_categories.parquet"))
    restaurants = _a(spark, root).fact.join(categories.select("business_id"), "business_id", "left_semi")
    restaurants = stage(restaurants, fresh_workspace(spark, "restaurant_fact"))
    return areas.cuisine_success(restaurants, categories)


# businesses and their reviewers -----------------------------------------


def duplicate_businesses(spark: SparkSession, root: str) -> DataFrame:
    """The restaurant behind each business id, as some are listed under several with similar name and address."""
    return duplicates.duplicate_businesses(_a(spark, root).wide_business_records)


def similar_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """For each business, the ten others that share most of its reviewers."""
    return reviewers.similar_businesses(_a(spark, root).review_records)


def reviewer_reputation(spark: SparkSession, root: str) -> DataFrame:
    """How many stars each reviewer gives an average business, and each business gets from an average reviewer."""
    return reviewers.reviewer_reputation(_a(spark, root).review_records)


def review_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Each business's spells of reviews, parted by more than 30 days of silence."""
    return reviewers.review_bursts(_a(spark, root).review_records)


def distinct_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """How many different people review in each postal area, county and state, from stored summaries."""
    a = _a(spark, root)
    sketches = reviewers.reviewer_sketches(a.review_records, a.business_records)
    sketches = stage(sketches, fresh_workspace(spark, "reviewer_sketches"))
    return reviewers.distinct_reviewers(sketches, a.crosswalk, a.counties)


# what goes with success -------------------------------------------------


def business_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of restaurants still open after each length of review history, by price range."""
    return effects.business_survival(_a(spark, root).span)


def matched_flag_effect(spark: SparkSession, root: str) -> DataFrame:
    """Effect of each attribute flag, against the most similar restaurants nearby that lack it."""
    return effects.matched_flag_effect(_a(spark, root).fact)


def effect_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Effect of each attribute flag within postal codes, with a 95 percent interval from 200 resamplings."""
    return effects.effect_intervals(_a(spark, root).fact)


def attribute_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every common combination of attribute flags with its success share and lift."""
    return effects.attribute_rules(_a(spark, root).fact)


def area_autocorrelation(spark: SparkSession, root: str) -> DataFrame:
    """Each postal area's success beside its neighbours', and whether successful areas lie together."""
    a = _a(spark, root)
    return areas.area_autocorrelation(a.area, a.crosswalk)
