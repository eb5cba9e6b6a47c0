"""Stored tables, readers, incremental upkeep and the review stream."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_dir, normalize
from venuelens.operators import reviews
from venuelens.plans.analysis import SuccessAnalysis
from venuelens.schemas import REVIEW_SCHEMA
from venuelens.sources import materialize, scan_businesses, scan_census_csv, write_csv
from venuelens.sources.readers import SourcePaths, scan_reviews
from venuelens.sources.storage import input_fingerprint
from venuelens.streaming.incremental import FactRefresher, ReviewSummaryStore
from venuelens.streaming.streams import run_review_stream
from venuelens.streaming.versioned import VersionedTable, newest_rows


def _review_parts(spark, root, parts, out):
    """Writes the reviews of ``root`` as ``parts`` files in file order; returns their paths."""
    ordered = scan_reviews(spark, SourcePaths.under(root).reviews).withColumn("_pos", F.monotonically_increasing_id())
    ordered.repartitionByRange(parts, "_pos").sortWithinPartitions("_pos").drop("_pos").write.parquet(out)
    return sorted(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet"))


def test_materialize_keeps_committed_and_skips_partial(spark, tmp_path):
    folder = str(tmp_path / "t")
    first = materialize(spark.range(3), "t_keep", folder, database="store_test")
    assert first.count() == 3
    again = materialize(spark.range(10), "t_keep", folder, database="store_test")
    assert again.count() == 3
    # A version folder without a commit marker, as a stopped write leaves it, is ignored.
    os.makedirs(os.path.join(folder, "v9999999999999-zzzzzzzz"))
    assert materialize(spark.range(10), "t_keep", folder, database="store_test").count() == 3
    replaced = materialize(spark.range(10), "t_keep", folder, database="store_test", mode="overwrite")
    assert replaced.count() == 10


def test_versioned_table_replays_are_noops(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "v"), newest_rows("k"))
    a = spark.createDataFrame([("k1", 1), ("k2", 2)], "k string, v int")
    assert table.add(a, "e0")
    b = spark.createDataFrame([("k2", 20), ("k3", 30)], "k string, v int")
    assert table.add(b, "e1")
    assert not table.add(b, "e1")
    assert sorted(tuple(r) for r in table.read().collect()) == [("k1", 1), ("k2", 20), ("k3", 30)]


def test_a_batch_writes_only_its_own_rows(spark, tmp_path):
    folder = tmp_path / "v"
    table = VersionedTable(spark, str(folder), newest_rows("k"), compact_after=4)
    table.add(spark.range(100_000).selectExpr("id AS k", "0 AS v"), "first")
    for i in range(1, 7):
        assert table.add(spark.createDataFrame([(i, i), (0, i)], "k long, v int"), f"b{i}")
    sizes = {path.name: sum(f.stat().st_size for f in path.glob("*.parquet")) for path in sorted(folder.iterdir())}
    changes = [size for name, size in sizes.items() if name.startswith("v") and "-first-" not in name]
    assert max(changes) * 20 < max(sizes.values()) and sum(name.startswith("full-") for name in sizes) == 1
    # A folder without a commit marker, as a stopped write leaves it, is ignored.
    (folder / "v0000000099-b9-zzzz").mkdir()
    found = dict(tuple(r) for r in table.read().where("v > 0").collect())
    assert found == {0: 6, **{i: i for i in range(1, 7)}} and table.read().count() == 100_000
    assert not table.add(spark.range(0).selectExpr("id AS k", "0 AS v"), "b1") and not table.applied("b9")


def test_a_rewritten_file_in_a_subfolder_is_noticed(spark, tmp_path):
    part = tmp_path / "reviews" / "2015" / "part.json"
    part.parent.mkdir(parents=True)
    part.write_text("one")
    before = input_fingerprint(spark, str(tmp_path / "reviews"))
    assert input_fingerprint(spark, str(tmp_path / "reviews")) == before
    part.write_text("two")
    later = part.stat().st_mtime + 60
    os.utime(part, (later, later))
    assert input_fingerprint(spark, str(tmp_path / "reviews")) != before


def test_a_table_without_commit_markers_fails_loudly(spark, tmp_path):
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    settings.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        with pytest.raises(RuntimeError):
            VersionedTable(spark, str(tmp_path / "v"), newest_rows("id")).add(spark.range(3), "e0")
    finally:
        settings.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_json_business_records_with_declared_schema(spark, tmp_path):
    path = tmp_path / "b.json"
    # Records made up for the test; the last line is deliberately broken JSON.
    path.write_text(
        '{"business_id": "j1", "zipcode": "00601", "open": true, "review_count": 3, "stars": "4.5",'
        ' "undeclared": 1, "attributes": {"GoodForKids": true, "PriceRange": 2}}\n'
        '{"business_id": "j2", "zipcode": "00602", "open": false, "review_count": 1, "stars": "3"}\n'
        "{not json\n"
    )
    df = scan_businesses(spark, str(path), fmt="json")
    assert "undeclared" not in df.columns
    rows = {r.business_id: r for r in df.collect()}
    assert rows["j1"].attributes.PriceRange == 2 and rows["j1"].zipcode == "00601"
    assert rows["j2"].attributes is None
    assert None in rows  # the broken line becomes an all-null row


def test_census_csv_round_trip_keeps_commas_and_zeros(spark, tmp_path):
    census = SuccessAnalysis.under(spark, data_dir("odd")).census
    marked = census.withColumn("city", F.concat(F.col("city"), F.lit(', "quoted"')))
    out = str(tmp_path / "census")
    write_csv(marked, out)
    back = scan_census_csv(spark, out)
    assert normalize(back.collect()) == normalize(marked.collect())


def test_review_summary_store_any_batching(spark, tmp_path):
    root = data_dir("odd")
    files = _review_parts(spark, root, 4, str(tmp_path / "parts"))
    store = ReviewSummaryStore(spark, str(tmp_path / "store"))
    for i in (2, 0, 3, 1):
        assert store.apply(spark.read.schema(REVIEW_SCHEMA).parquet(files[i]), f"b{i}")
    assert not store.apply(spark.read.schema(REVIEW_SCHEMA).parquet(files[0]), "b0")
    whole = reviews.review_summary(scan_reviews(spark, SourcePaths.under(root).reviews))
    assert_same_rows(store.read(), whole.columns, whole.collect())


def test_fact_refresher_equals_batch(spark, tmp_path):
    root = data_dir("odd")
    files = _review_parts(spark, root, 3, str(tmp_path / "parts"))
    refresher = FactRefresher(spark, SourcePaths.under(root), str(tmp_path / "fact"))
    for i, f in enumerate(files):
        assert refresher.apply(spark.read.schema(REVIEW_SCHEMA).parquet(f), f"b{i}")
    assert not refresher.apply(spark.read.schema(REVIEW_SCHEMA).parquet(files[1]), "b1")
    batch = SuccessAnalysis.under(spark, root).fact
    assert_same_rows(refresher.read(), batch.columns, batch.collect())


def test_review_stream_restart_is_exactly_once(spark, tmp_path):
    root = data_dir("odd")
    files = _review_parts(spark, root, 4, str(tmp_path / "parts"))
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    state = str(tmp_path / "state")
    paths = SourcePaths.under(root)
    for f in files[:2]:
        os.link(f, incoming / os.path.basename(f))
    run_review_stream(spark, str(incoming), state, paths=paths, outputs=("summary", "fact", "area"), max_files_per_trigger=1)
    # The stream stops; more files arrive; the same checkpoint resumes.
    for f in files[2:]:
        os.link(f, incoming / os.path.basename(f))
    tables = run_review_stream(
        spark, str(incoming), state, paths=paths, outputs=("summary", "fact", "area"), max_files_per_trigger=1
    )
    analysis = SuccessAnalysis.under(spark, root)
    assert_same_rows(tables.summary.read(), analysis.summary.columns, analysis.summary.collect())
    assert_same_rows(tables.fact.read(), analysis.fact.columns, analysis.fact.collect())
    assert_same_rows(tables.area.read(), analysis.area.columns, analysis.area.collect())


def test_stream_requires_static_inputs_for_fact(spark, tmp_path):
    with pytest.raises(ValueError):
        run_review_stream(spark, str(tmp_path), str(tmp_path / "s"), outputs=("fact",))


def test_shared_root_is_the_configured_folder(spark):
    from venuelens.sources.storage import shared_root

    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_root(spark) == configured.rstrip("/")
    # Spark's own checkpoint folder is a per-application subfolder; reusing it
    # would hide a stopped run's tables from the next application.
    assert spark.sparkContext.getCheckpointDir().rstrip("/") != shared_root(spark)
