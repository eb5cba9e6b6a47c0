"""Laws that hold on any input: counts add up, nothing is lost, keys stay text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from support import data_dir
from venuelens.operators import areas, features
from venuelens.plans.analysis import SuccessAnalysis
from venuelens.sources import scan_csv
from venuelens.sources.readers import SourcePaths, scan_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def analysis(spark, request):
    return SuccessAnalysis.under(spark, data_dir(request.param), stored=True)


def test_roll_ups_sum_to_the_fact_rows(analysis):
    n = analysis.fact.count()
    assert analysis.area.agg(F.sum("num_restaurants")).first()[0] == n
    assert areas.price_range_success(analysis.fact).agg(F.sum("businesses")).first()[0] == n
    per_flag = areas.flag_success_rates(analysis.fact).groupBy("flag").agg(F.sum("businesses").alias("n"))
    assert {r.n for r in per_flag.collect()} == {n}


def test_census_keeps_every_survey_area(spark, analysis):
    survey = scan_table(spark, analysis.paths.survey_export).count()
    census = analysis.census
    assert census.count() >= survey
    assert census.select("regionname").distinct().count() == survey


def test_success_class_only_for_open_businesses(analysis):
    assert analysis.fact.where((F.col("success_class") == 1) & ~F.coalesce(F.col("open"), F.lit(False))).count() == 0


def test_days_open_is_per_business(analysis):
    spans = analysis.fact.groupBy("business_id").agg(F.countDistinct("days_open").alias("k"))
    assert spans.where("k > 1").count() == 0


def test_csv_keys_stay_text(spark, tmp_path):
    path = tmp_path / "scores.csv"
    path.write_text("zipcode,success_metric\n00601,1.5\n00602,\n")
    df = scan_csv(spark, str(path), string_cols=("zipcode",))
    assert [r.zipcode for r in df.collect()] == ["00601", "00602"]
    assert dict(df.dtypes)["success_metric"] == "double"


def test_incomplete_rows_with_nan_are_dropped(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, "c"), (2.0, None)], "x double, k string")
    assert [r.k for r in features.drop_incomplete(df).collect()] == ["a"]
    assert [r.k for r in features.drop_incomplete(df, ["x"]).collect()] == ["a", None]


def test_reviews_without_business_drop_out(spark):
    root = data_dir("odd")
    analysis = SuccessAnalysis.under(spark, root)
    known = scan_table(spark, SourcePaths.under(root).businesses).select("business_id")
    orphans = analysis.summary.join(known, "business_id", "left_anti")
    assert analysis.span.join(orphans, "business_id", "left_semi").count() == 0
