"""The stored tables of the analysis, built in dependency order and resumable.

``TableStore`` names the raw folders as external tables, writes the census as
CSV, and stores each derived table once. Every stored table is read back from
storage by the next step, so a lost executor or a stopped run restarts from the
last committed table instead of from the raw reviews.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.operators import areas, businesses, census, reports, reviews, scoring
from venuelens.schemas import (
    CENSUS_SCHEMA,
    REVIEW_SCHEMA,
    SUCCESS_THRESHOLD,
    SURVEY_CLEAN_SCHEMA,
    business_schema,
)
from venuelens.sources.catalog import drop_tables, materialize, open_stored, qualified, register_external
from venuelens.sources.readers import DELIMITED, SourcePaths, scan_census_csv, scan_crosswalk, scan_table
from venuelens.sources.sinks import write_csv
from venuelens.sources.storage import (
    input_fingerprint,
    latest_committed,
    new_version_name,
    require_committed,
    source_key,
    workspace,
)

# Stored tables in the order they are built.
BUILD_ORDER = [
    "census_data",
    "trunc_rest",
    "reviews_agg",
    "rest_rev_merge",
    "census_rest_merge",
    "census_rest_success",
    "zipcode_success",
    "zipcode_merge",
]
SOURCE_TABLES = ["restaurants", "reviews", "census_data"]
ALL_TABLES = ["restaurants", "reviews", *BUILD_ORDER]

# Raise this when the rules of a stored table change, so that none made by the old rules is used.
RULES_VERSION = 1

_CENSUS_INPUTS = ["survey_export", "housing_prices"]
_ALL_INPUTS = ["businesses", "reviews", *_CENSUS_INPUTS]

# The inputs each stored table is made from. It is built anew only when one of them changes.
TABLE_INPUTS = {
    "survey_clean": ["survey_export"],
    "census_csv": _CENSUS_INPUTS,
    "trunc_rest": ["businesses"],
    "reviews_agg": ["reviews"],
    "rest_rev_merge": ["businesses", "reviews"],
    "census_rest_merge": _ALL_INPUTS,
    "census_rest_success": _ALL_INPUTS,
    "zipcode_success": _ALL_INPUTS,
    "zipcode_merge": _ALL_INPUTS,
    "county_mean_score": [*_ALL_INPUTS, "zip_county"],
    "lost_businesses": _ALL_INPUTS,
}
# Tables that depend on the success threshold as well.
THRESHOLD_TABLES = ["census_rest_success", "zipcode_success", "zipcode_merge"]


class TableStore:
    """Stored tables for one set of inputs, in their own database and folder."""

    def __init__(
        self,
        spark: SparkSession,
        paths: SourcePaths,
        root: str | None = None,
        database: str | None = None,
        threshold: float = SUCCESS_THRESHOLD,
    ):
        inputs = sorted({name for names in TABLE_INPUTS.values() for name in names})
        self.spark = spark
        self.paths = paths
        self.threshold = threshold
        self._states = {name: input_fingerprint(spark, getattr(paths, name)) for name in inputs}
        self.root = (root or workspace(spark, "tables")).rstrip("/")
        self.database = database or f"venuelens_{self._key(inputs, repr(threshold))}"
        self._since = ""
        self._registered = False

    def _key(self, inputs: list[str], *more: str) -> str:
        formats = [self.paths.record_format, self.paths.area_format, str(RULES_VERSION)]
        return source_key(*formats, *[self._states[name] for name in inputs], *more)

    @classmethod
    def under(cls, spark: SparkSession, input_root: str, **kwargs) -> TableStore:
        """The store for inputs kept as ``<input_root>/<table>.parquet``."""
        return cls(spark, SourcePaths.under(input_root), **kwargs)

    def folder(self, name: str) -> str:
        """The folder for the versions of a stored table made from the present inputs."""
        more = [repr(self.threshold)] if name in THRESHOLD_TABLES else []
        return f"{self.root}/{name}/{self._key(TABLE_INPUTS[name], *more)}"

    def table(self, name: str) -> DataFrame:
        """A registered table of this store by name."""
        return self.spark.table(qualified(self.database, name))

    # census files -------------------------------------------------------

    def _csv_once(self, name: str, build) -> str:
        """The committed CSV folder ``name``, written by ``build()`` if there is none."""
        current = latest_committed(self.spark, self.folder(name))
        if current is None or current.rsplit("/", 1)[-1] < self._since:
            current = require_committed(self.spark, write_csv(build(), f"{self.folder(name)}/{new_version_name()}"))
        return current

    def survey_clean_csv(self) -> str:
        """The cleaned survey export as headed CSV (written once)."""
        survey = scan_table(self.spark, self.paths.survey_export, self.paths.area_format)
        return self._csv_once("survey_clean", lambda: census.clean_survey_export(survey))

    def census_csv(self) -> str:
        """The census as headed CSV, built from the cleaned survey file and housing prices."""

        def build():
            survey_clean = scan_table(self.spark, self.survey_clean_csv(), "csv", SURVEY_CLEAN_SCHEMA)
            housing = scan_table(self.spark, self.paths.housing_prices, self.paths.area_format)
            return census.build_census(housing, survey_clean)

        return self._csv_once("census_csv", build)

    # source tables ------------------------------------------------------

    def _ensure_sources(self) -> None:
        """Registers the three source tables once per store (existing names are kept)."""
        if self._registered:
            return
        db, fmt, nested = self.database, self.paths.record_format, {"recursiveFileLookup": "true"}
        register_external(self.spark, "restaurants", self.paths.businesses, fmt, business_schema(), nested, db)
        register_external(self.spark, "reviews", self.paths.reviews, fmt, REVIEW_SCHEMA, nested, db)
        register_external(
            self.spark,
            "census_data",
            self.census_csv(),
            "csv",
            CENSUS_SCHEMA,
            options={**DELIMITED, "multiLine": "true"},
            database=db,
        )
        self._registered = True

    def register_sources(self) -> DataFrame:
        """Registers restaurants, reviews and census_data; one row per name with its row count."""
        self._ensure_sources()
        return self.row_counts(SOURCE_TABLES)

    def source(self, name: str) -> DataFrame:
        """A registered source table (restaurants, reviews, census_data)."""
        self._ensure_sources()
        return self.table(name)

    # derived tables -----------------------------------------------------

    def _store(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored table ``name``; ``build`` is called only where there is none."""
        stored = open_stored(self.spark, name, self.folder(name), self.database, self._since)
        if stored is not None:
            return stored
        return materialize(build(), name, self.folder(name), self.database, mode="overwrite")

    def census_data(self) -> DataFrame:
        """The census (stored table census_data): CSV-backed, 30 typed columns."""
        return self.source("census_data")

    def trunc_rest(self) -> DataFrame:
        """Flattened businesses with price range and 17 flags (stored table trunc_rest)."""
        return self._store("trunc_rest", lambda: businesses.business_flags(self.source("restaurants")))

    def reviews_agg(self) -> DataFrame:
        """Per-business review summary (stored table reviews_agg)."""
        return self._store("reviews_agg", lambda: reviews.review_summary(self.source("reviews")))

    def rest_rev_merge(self) -> DataFrame:
        """Businesses with their review span; unreviewed ones drop out (stored table rest_rev_merge)."""
        return self._store(
            "rest_rev_merge", lambda: scoring.business_review_span(self.trunc_rest(), self.reviews_agg())
        )

    def census_rest_merge(self) -> DataFrame:
        """Scored businesses joined to their census (stored table census_rest_merge)."""
        return self._store(
            "census_rest_merge", lambda: scoring.business_census_merge(self.rest_rev_merge(), self.census_data())
        )

    def census_rest_success(self) -> DataFrame:
        """The business fact table with the success class (stored table census_rest_success)."""
        return self._store(
            "census_rest_success", lambda: scoring.success_class(self.census_rest_merge(), self.threshold)
        )

    def zipcode_success(self) -> DataFrame:
        """Per postal code: restaurants, success share and label (stored table zipcode_success)."""
        return self._store("zipcode_success", lambda: areas.area_success(self.census_rest_success()))

    def zipcode_merge(self) -> DataFrame:
        """The postal-code roll-up joined back to the census (stored table zipcode_merge)."""
        return self._store(
            "zipcode_merge", lambda: areas.area_census_merge(self.zipcode_success(), self.census_data())
        )

    def county_mean_score(self) -> DataFrame:
        """Mean business score per county (stored table county_mean_score).

        Stored because the map compares each mean with the lowest and highest:
        means computed twice may differ in their last digit.
        """

        def build():
            crosswalk = scan_crosswalk(self.spark, self.paths.zip_county, self.paths.area_format)
            return reports.county_mean_score(reports.business_scores_by_county(self.census_rest_success(), crosswalk))

        return self._store("county_mean_score", build)

    def lost_businesses(self) -> DataFrame:
        """Business records that reach no fact row, with the reason (stored table lost_businesses)."""
        return self._store(
            "lost_businesses",
            lambda: scoring.lost_businesses(self.source("restaurants"), self.reviews_agg(), self.census_data()),
        )

    def drop(self) -> None:
        """Drops all tables of this store that exist; source files stay, and later builds start anew."""
        drop_tables(self.spark, [*ALL_TABLES, "county_mean_score", "lost_businesses"], self.database)
        self._since = new_version_name()
        self._registered = False

    def build_all(self) -> DataFrame:
        """Builds every missing stored table in order; returns (table_name, row_count) rows."""
        for name in BUILD_ORDER:
            getattr(self, name)()
        return self.row_counts(BUILD_ORDER)

    def row_counts(self, names: list[str]) -> DataFrame:
        """(table_name, row_count) per table, all counted in one job."""
        counts = [
            self.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
            for n in names
        ]
        return functools.reduce(DataFrame.unionByName, counts)

    def read_census(self) -> DataFrame:
        """The census CSV read back by position with the census names and types."""
        return scan_census_csv(self.spark, self.census_csv())
