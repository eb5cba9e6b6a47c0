"""Session sizing and the command line."""

from __future__ import annotations

from support import data_dir
from venuelens.__main__ import main, query_functions
from venuelens.session import MB, recommended_conf


def test_recommended_conf_scales_with_input():
    small = recommended_conf(50 * MB, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(small["spark.sql.files.maxPartitionBytes"]) == 128 * MB
    huge = recommended_conf(100 * 1024**4, 8000)
    assert int(huge["spark.sql.shuffle.partitions"]) == 24_000
    assert 128 * MB < int(huge["spark.sql.files.maxPartitionBytes"]) <= 1024 * MB
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_cli_lists_the_queries():
    names = query_functions()
    assert {"correlation_report", "build_all_tables", "business_svm_job", "area_success"} <= set(names)


def test_cli_runs_a_query_to_parquet(spark, tmp_path):
    out = str(tmp_path / "area")
    assert main(["query", "--inputs", data_dir("odd"), "area_success", "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["zipcode", "num_restaurants", "success_avg", "success_class"]
    assert written.count() > 0
    assert main(["query", "--inputs", data_dir("odd"), "no_such_query"]) == 2


def test_cli_builds_the_stored_tables(spark, capsys):
    assert main(["build", "--inputs", data_dir("odd")]) == 0
    out = capsys.readouterr().out
    assert "census_rest_success" in out and "zipcode_merge" in out
