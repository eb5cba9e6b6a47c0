"""Stored-table builds resume cleanly; the sketch threshold stays within its rank tolerance."""

from __future__ import annotations

import shutil

import pytest

from support import data_dir
from venuelens.plans import queries
from venuelens.plans.analysis import SuccessAnalysis
from venuelens.plans.tables import BUILD_ORDER, TableStore
from venuelens.sources.catalog import materialize
from venuelens.sources.readers import SourcePaths


def test_build_resumes_after_a_partial_run(spark, tmp_path):
    root = data_dir("odd")
    partial = TableStore.under(spark, root, root=str(tmp_path / "store"), database="resume_a")
    partial.register_sources()
    partial.trunc_rest()
    partial.reviews_agg()
    # A new session's store over the same folder sees the committed tables and builds the rest.
    resumed = TableStore.under(spark, root, root=str(tmp_path / "store"), database="resume_b")
    counts = {r.table_name: r.row_count for r in resumed.build_all().collect()}
    fresh = TableStore.under(spark, root, root=str(tmp_path / "fresh"), database="resume_c")
    assert counts == {r.table_name: r.row_count for r in fresh.build_all().collect()}
    assert list(counts) == BUILD_ORDER
    analysis = SuccessAnalysis.under(spark, root)
    assert counts["census_rest_success"] == analysis.fact.count()
    assert counts["reviews_agg"] == analysis.summary.count()


def test_approx_threshold_rank_tolerance(spark):
    root = data_dir("sf0.01")
    scores = sorted(r[0] for r in SuccessAnalysis.under(spark, root).scores().collect())
    n = len(scores)
    row = queries.success_threshold_approx(spark, root).first()
    assert row.n_scored == n
    ranks = [i + 1 for i, v in enumerate(scores) if v == row.threshold]
    assert any(abs(k - 0.7 * n) <= 0.001 * n + 1 for k in ranks)


def test_only_tables_with_changed_inputs_are_built_anew(spark, tmp_path):
    inputs = str(tmp_path / "inputs")
    shutil.copytree(data_dir("odd"), inputs, copy_function=shutil.copyfile)
    store = TableStore.under(spark, inputs, root=str(tmp_path / "store"))
    store.build_all()
    prices = spark.read.parquet(f"{data_dir('odd')}/housing_prices.parquet").limit(3)
    paths = SourcePaths(**vars(SourcePaths.under(inputs)) | {"housing_prices": str(tmp_path / "new_prices")})
    prices.write.parquet(paths.housing_prices)
    changed = TableStore(spark, paths, root=str(tmp_path / "store"))
    assert changed.folder("reviews_agg") == store.folder("reviews_agg")
    assert changed.folder("census_rest_success") != store.folder("census_rest_success")
    changed.build_all()
    assert len(list((tmp_path / "store" / "reviews_agg").glob("*/v*"))) == 1
    assert len(list((tmp_path / "store" / "zipcode_merge").glob("*/v*"))) == 2


def test_dropped_tables_are_built_from_the_present_files(spark, tmp_path):
    store = TableStore.under(spark, data_dir("odd"), root=str(tmp_path / "store"), database="dropped")
    spark.range(2).write.saveAsTable("dropped_neighbour")
    store.drop()  # nothing is there yet
    first = store.trunc_rest().inputFiles()
    store.drop()
    assert not spark.catalog.tableExists("dropped.trunc_rest")
    assert not set(first) & set(store.trunc_rest().inputFiles())
    assert spark.table("dropped_neighbour").count() == 2


def test_lowest_county_has_bin_zero(spark):
    rows = SuccessAnalysis.under(spark, data_dir("odd"), stored=True).county_normalized.collect()
    assert min(r.norm for r in rows if r.norm is not None) == 0.0


def test_a_write_without_commit_marker_is_an_error(spark, tmp_path):
    marker = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set(marker, "false")
    try:
        with pytest.raises(RuntimeError, match="_SUCCESS"):
            materialize(spark.range(3), "unmarked", str(tmp_path / "unmarked"))
    finally:
        conf.set(marker, "true")
