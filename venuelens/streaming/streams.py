"""Structured Streaming upkeep of the review summary, fact table and postal-code roll-up.

Review files are read as a stream. A streaming aggregation keeps one partial
summary per business in the state store (counts, first and last review day);
it runs in update mode without a watermark, because the analysis must count
every review however late it arrives. State therefore grows with the number of
businesses, never with the number of reviews.

Each micro-batch emits the full current partial of every business it touched.
``foreachBatch`` then replaces those businesses' rows in the stored summary,
recomputes their fact rows against the static business and census tables, and
recomputes the roll-up of the postal codes they sit in. Each micro-batch writes
only the rows that it changes, under its id, and the stream keeps a checkpoint, so a restart
after a stop neither loses nor double-counts reviews.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from venuelens.operators import areas, businesses, census, reviews, scoring
from venuelens.schemas import REVIEW_SCHEMA, SUCCESS_THRESHOLD
from venuelens.sources.readers import SourcePaths, scan_businesses, scan_table
from venuelens.sources.storage import write_once
from venuelens.streaming.versioned import VersionedTable, newest_rows

OUTPUTS = ("summary", "fact", "area")


@dataclass
class StreamTables:
    """The stored outputs of a review stream."""

    summary: VersionedTable
    fact: VersionedTable
    area: VersionedTable


def review_stream(
    spark: SparkSession,
    review_dir: str,
    state_dir: str,
    paths: SourcePaths | None = None,
    outputs: tuple[str, ...] = ("summary",),
    max_files_per_trigger: int | None = None,
    threshold: float = SUCCESS_THRESHOLD,
    fmt: str = "parquet",
    available_now: bool = True,
    trigger_interval: str = "1 minute",
) -> tuple[object, StreamTables]:
    """Starts the review stream; returns the streaming query and its stored tables.

    ``outputs`` picks what to keep current: ``summary``, ``fact`` and/or
    ``area`` (the latter two need ``paths`` for the static business, housing
    and survey inputs). With ``available_now`` the stream processes every file
    present, in as many micro-batches as ``max_files_per_trigger`` implies, and
    stops; otherwise it runs a micro-batch every ``trigger_interval``.
    """
    unknown = set(outputs) - set(OUTPUTS)
    if unknown:
        raise ValueError(f"unknown outputs {sorted(unknown)}")
    needs_fact = "fact" in outputs or "area" in outputs
    if needs_fact and paths is None:
        raise ValueError("fact and area outputs need the static input paths")
    state_dir = state_dir.rstrip("/")
    tables = StreamTables(
        VersionedTable(spark, f"{state_dir}/summary", newest_rows("business_id")),
        VersionedTable(spark, f"{state_dir}/fact", newest_rows("business_id")),
        VersionedTable(spark, f"{state_dir}/area", newest_rows("zipcode")),
    )
    flags = census_table = None
    if needs_fact:
        flags = write_once(
            spark, f"{state_dir}/static/flags", lambda: businesses.business_flags(scan_businesses(spark, paths.businesses))
        )
        census_table = write_once(
            spark,
            f"{state_dir}/static/census",
            lambda: census.build_census(
                scan_table(spark, paths.housing_prices),
                census.clean_survey_export(scan_table(spark, paths.survey_export)),
            ),
        )

    reader = spark.readStream.schema(REVIEW_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    partials = reviews.review_partials(reader.load(review_dir))

    def on_batch(updated: DataFrame, epoch_id: int) -> None:
        tag = f"e{epoch_id}"
        updated = updated.persist()
        try:
            summary = reviews.finish_summary(updated)
            if "summary" in outputs:
                tables.summary.add(summary, tag)
            if not needs_fact:
                return
            touched = updated.select("business_id")
            rows = scoring.success_table(
                flags.join(touched, "business_id", "left_semi"), summary, census_table, threshold
            ).persist()
            try:
                tables.fact.add(rows, tag)
                if "area" in outputs:
                    zips = rows.select("zipcode").distinct()
                    in_zips = tables.fact.read().join(zips, "zipcode", "left_semi")
                    tables.area.add(areas.area_success(in_zips), tag)
            finally:
                rows.unpersist()
        finally:
            updated.unpersist()

    writer = (
        partials.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start(), tables


def run_review_stream(spark: SparkSession, review_dir: str, state_dir: str, **kwargs) -> StreamTables:
    """Processes every review file present under ``review_dir`` and returns the stored tables."""
    query, tables = review_stream(spark, review_dir, state_dir, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return tables
