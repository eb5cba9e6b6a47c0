"""Physical-plan properties: JVM-only expressions, pruned scans, one scan per screen."""

from __future__ import annotations

import contextlib
import io

from support import data_dir
from venuelens.operators import stats
from venuelens.plans.analysis import SuccessAnalysis
from venuelens.plans.queries import BUSINESS_SCREENS
from venuelens.schemas import CENSUS_SCREEN


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _raw(spark):
    return SuccessAnalysis.under(spark, data_dir("sf0.01"))


def test_fact_chain_has_no_python_and_prunes_review_text(spark):
    plan = plan_text(stats.correlate(_raw(spark).fact, CENSUS_SCREEN, "success_class"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan
    assert "text:string" not in plan
    assert "PushedFilters: [IsNotNull(business_id)" in plan


def test_correlation_report_scans_each_input_once(spark):
    plan = plan_text(stats.correlation_report(_raw(spark).fact, BUSINESS_SCREENS))
    scans = [line for line in plan.splitlines() if line.strip().startswith("(") and "Scan parquet" in line]
    assert len(scans) == 4  # businesses, reviews, survey export, housing prices


def test_review_summary_aggregates_before_the_shuffle(spark):
    plan = plan_text(_raw(spark).summary)
    tree = plan.split("\n\n")[0]
    assert tree.index("HashAggregate") < tree.index("Exchange") < tree.rindex("HashAggregate")


def test_stored_analysis_reads_the_stored_fact(spark):
    stored = SuccessAnalysis.under(spark, data_dir("sf0.01"), stored=True)
    plan = plan_text(stats.correlate(stored.fact, CENSUS_SCREEN, "success_class"))
    scans = [line for line in plan.splitlines() if line.strip().startswith("(") and "Scan parquet" in line]
    assert len(scans) == 1
    assert "census_rest_success" in plan


def test_census_join_is_broadcast(spark):
    analysis = _raw(spark)
    plan = plan_text(analysis.merged.select("business_id", "population"))
    assert "BroadcastHashJoin" in plan


def test_hot_business_is_split_when_joining_stored_tables(spark, tmp_path):
    """A business id holding a third of the records: adaptive execution splits its partition."""
    from pyspark.sql import functions as F

    from venuelens.operators import scoring
    from venuelens.schemas import FLAGS

    hot = F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("b"), (F.col("id") % 5000).cast("string")))
    flags = spark.range(30000).select(
        hot.alias("business_id"),
        F.lit("00601").alias("zipcode"),
        F.lit(True).alias("open"),
        F.lit(3).alias("review_count"),
        F.lit("made-up name").alias("name"),
        F.lit("4.0").alias("stars"),
        F.lit(1).alias("pricerange"),
        *[F.lit(0).alias(c) for c in FLAGS],
    )
    flags.write.parquet(str(tmp_path / "flags"))
    flags.select("business_id").distinct().withColumn("days_open", F.lit(10)).write.parquet(str(tmp_path / "summary"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        span = scoring.business_review_span(
            spark.read.parquet(str(tmp_path / "flags")), spark.read.parquet(str(tmp_path / "summary"))
        )
        assert len(span.collect()) == 30000
        final = io.StringIO()
        with contextlib.redirect_stdout(final):
            span.explain()
        assert "SortMergeJoin(skew=true)" in final.getvalue()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
