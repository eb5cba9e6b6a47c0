"""Batch-at-a-time upkeep of the review summary and the fact table.

New reviews arrive as disjoint batches. Instead of rebuilding from every review:

* ``ReviewSummaryStore`` adds each batch's per-business partial summary to the
  stored ones; reading merges them (counts add, first/last day take min/max), so
  the summary after any batching equals the summary of all reviews so far;
* ``FactRefresher`` also recomputes the fact rows of exactly the businesses a
  batch touched and replaces them in the stored fact table, leaving every other
  business's rows as they are. The static business flags and census are
  written once and read back by every batch.

Applied batch ids are recorded with each stored version, so retrying a batch
after a failed run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuelens.operators import businesses, census, reviews, scoring
from venuelens.schemas import SUCCESS_THRESHOLD
from venuelens.sources.readers import SourcePaths, scan_businesses, scan_table
from venuelens.sources.storage import write_once
from venuelens.streaming.versioned import VersionedTable, newest_rows


class ReviewSummaryStore:
    """Stored per-business review summary, updated by merging review batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.partials = VersionedTable(spark, f"{folder.rstrip('/')}/partials", reviews.merge_partials)

    def apply(self, batch: DataFrame, batch_id: str) -> bool:
        """Adds one batch of review rows; False when that batch was already applied."""
        return self.partials.add(reviews.review_partials(batch), batch_id)

    def current_partials(self) -> DataFrame | None:
        return self.partials.read()

    def read(self, only: DataFrame | None = None) -> DataFrame | None:
        """The stored summary, or that of ``only`` some business ids, in the published review-summary shape."""
        p = self.partials.read(only)
        return None if p is None else reviews.finish_summary(p)


class FactRefresher:
    """Stored fact table kept current by recomputing only the businesses a batch touches."""

    def __init__(
        self,
        spark: SparkSession,
        paths: SourcePaths,
        folder: str,
        threshold: float = SUCCESS_THRESHOLD,
    ):
        self.spark = spark
        self.threshold = threshold
        folder = folder.rstrip("/")
        self.summary = ReviewSummaryStore(spark, f"{folder}/summary")
        self.fact = VersionedTable(spark, f"{folder}/fact", newest_rows("business_id"))
        self.flags = write_once(
            spark, f"{folder}/static/flags", lambda: businesses.business_flags(scan_businesses(spark, paths.businesses))
        )
        self.census = write_once(
            spark,
            f"{folder}/static/census",
            lambda: census.build_census(
                scan_table(spark, paths.housing_prices),
                census.clean_survey_export(scan_table(spark, paths.survey_export)),
            ),
        )

    def fact_rows_for(self, summary: DataFrame, touched: DataFrame) -> DataFrame:
        """Fact rows of the touched business ids from their current summary.

        ``touched`` holds one row per business id and is bounded by the batch,
        so the flags are cut down by a semi join before the census join; ``summary``
        is that of the touched businesses.
        """
        flags = self.flags.join(touched, "business_id", "left_semi")
        return scoring.success_table(flags, summary, self.census, self.threshold)

    def apply(self, batch: DataFrame, batch_id: str) -> bool:
        """Merges a review batch and replaces the fact rows of the businesses it touched."""
        if self.fact.applied(batch_id):
            return False
        self.summary.apply(batch, batch_id)
        touched = batch.select("business_id").distinct()
        return self.fact.add(self.fact_rows_for(self.summary.read(touched), touched), batch_id)

    def read(self) -> DataFrame | None:
        return self.fact.read()
