"""The success analysis as one set of DataFrames over one set of inputs.

``SuccessAnalysis`` wires the operators together. Without a table store every
frame is lazy over the raw files, so one action plans the whole chain and
Catalyst prunes what the caller does not use. With a ``TableStore`` the chain
up to the fact table and the postal-code roll-ups come from stored tables,
built once and then read by every analysis, so the review table is aggregated
once rather than once per query, and every query restarts from storage rather
than from the raw reviews.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.operators import areas, businesses, census, features, reports, reviews, scoring
from venuelens.sources.readers import SourcePaths, scan_businesses, scan_crosswalk, scan_reviews, scan_table
from venuelens.plans.tables import TableStore
from venuelens.schemas import SUCCESS_THRESHOLD


class SuccessAnalysis:
    """Lazy frames of the restaurant-success analysis over one set of inputs."""

    def __init__(
        self,
        spark: SparkSession,
        paths: SourcePaths,
        threshold: float = SUCCESS_THRESHOLD,
        store: TableStore | None = None,
    ):
        self.spark = spark
        self.paths = paths
        self.threshold = threshold
        self.store = store

    @classmethod
    def under(cls, spark: SparkSession, root: str, stored: bool = False, **kwargs) -> SuccessAnalysis:
        """The analysis of inputs kept as ``<root>/<table>.parquet``; ``stored`` reads the table store."""
        paths = SourcePaths.under(root)
        if stored:
            threshold = kwargs.get("threshold", SUCCESS_THRESHOLD)
            kwargs["store"] = TableStore(spark, paths, threshold=threshold)
        return cls(spark, paths, **kwargs)

    # raw inputs
    @cached_property
    def business_records(self) -> DataFrame:
        """Business records with the narrow declared schema."""
        return scan_businesses(self.spark, self.paths.businesses)

    @cached_property
    def wide_business_records(self) -> DataFrame:
        """Business records with the wide declared schema."""
        return scan_businesses(self.spark, self.paths.businesses, wide=True)

    @cached_property
    def review_records(self) -> DataFrame:
        """Review records with the declared schema."""
        return scan_reviews(self.spark, self.paths.reviews)

    @cached_property
    def housing(self) -> DataFrame:
        """Housing prices per region."""
        return scan_table(self.spark, self.paths.housing_prices)

    @cached_property
    def survey(self) -> DataFrame:
        """The raw survey export."""
        return scan_table(self.spark, self.paths.survey_export)

    @cached_property
    def crosswalk(self) -> DataFrame:
        """Postal-code to county crosswalk."""
        return scan_crosswalk(self.spark, self.paths.zip_county)

    @cached_property
    def counties(self) -> DataFrame:
        """Counties with their state."""
        return scan_table(self.spark, self.paths.counties)

    # census
    @cached_property
    def survey_clean(self) -> DataFrame:
        """The survey export without export marks."""
        return census.clean_survey_export(self.survey)

    @cached_property
    def census(self) -> DataFrame:
        """The 30-column postal-area census."""
        if self.store is not None:
            return self.store.census_data()
        return census.build_census(self.housing, self.survey_clean)

    # business chain
    @cached_property
    def flags(self) -> DataFrame:
        """Flattened businesses with 0/1 attribute flags."""
        if self.store is not None:
            return self.store.trunc_rest()
        return businesses.business_flags(self.business_records)

    @cached_property
    def summary(self) -> DataFrame:
        """Per-business review summary."""
        if self.store is not None:
            return self.store.reviews_agg()
        return reviews.review_summary(self.review_records)

    @cached_property
    def span(self) -> DataFrame:
        """Flattened businesses with their review span."""
        if self.store is not None:
            return self.store.rest_rev_merge()
        return scoring.business_review_span(self.flags, self.summary)

    @cached_property
    def merged(self) -> DataFrame:
        """Businesses with census, score and population."""
        if self.store is not None:
            return self.store.census_rest_merge()
        return scoring.business_census_merge(self.span, self.census)

    @cached_property
    def fact(self) -> DataFrame:
        """The business fact table (merged plus success class)."""
        if self.store is not None:
            return self.store.census_rest_success()
        return scoring.success_class(self.merged, self.threshold)

    # postal-code grain
    @cached_property
    def area(self) -> DataFrame:
        """Per postal code: restaurants, success share, label."""
        if self.store is not None:
            return self.store.zipcode_success()
        return areas.area_success(self.fact)

    @cached_property
    def area_merge(self) -> DataFrame:
        """The postal-code roll-up with its census."""
        if self.store is not None:
            return self.store.zipcode_merge()
        return areas.area_census_merge(self.area, self.census)

    @cached_property
    def area_means(self) -> DataFrame:
        """Mean score per postal code and February 2016 price."""
        return areas.area_mean_score(self.fact)

    @cached_property
    def area_classes(self) -> DataFrame:
        """Postal codes labelled by their mean score."""
        return areas.area_class_by_mean(self.area_means, self.threshold)

    @cached_property
    def area_regression_rows(self) -> DataFrame:
        """Complete (zipcode, x, y) regression rows with their split."""
        return features.with_split(features.area_regression_rows(self.area_means), "zipcode")

    @cached_property
    def area_classifier_rows(self) -> DataFrame:
        """(zipcode, x, label) classifier rows with their split."""
        return features.with_split(features.area_classifier_rows(self.area_classes), "zipcode")

    # business models
    @cached_property
    def business_feature_rows(self) -> DataFrame:
        """Established, complete fact rows with shares and split."""
        return features.with_split(features.business_feature_rows(self.fact), "business_id")

    # county map
    @cached_property
    def county_scores(self) -> DataFrame:
        """Business scores spread onto counties."""
        return reports.business_scores_by_county(self.fact, self.crosswalk)

    @cached_property
    def county_means(self) -> DataFrame:
        """Mean score per county."""
        if self.store is not None:
            return self.store.county_mean_score()
        return reports.county_mean_score(self.county_scores)

    @cached_property
    def county_normalized(self) -> DataFrame:
        """County mean scores rescaled to 0-1."""
        return reports.county_score_normalized(self.county_means)

    @cached_property
    def county_map(self) -> DataFrame:
        """Colour table of the county map."""
        return reports.county_success_map(self.counties, self.county_normalized)

    @cached_property
    def votes(self) -> DataFrame:
        """Per-business review vote totals."""
        return reviews.review_votes(self.review_records)

    def scores(self) -> DataFrame:
        """Non-null success scores of the merged table (closed businesses included)."""
        return self.merged.select("success_metric").where(F.col("success_metric").isNotNull())
