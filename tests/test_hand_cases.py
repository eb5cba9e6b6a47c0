"""Hand-computed cases and boundaries of scoring, labelling, roll-ups and the county map."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from venuelens.functions import parse_iso_day, parse_rating, pearson, split_hash
from venuelens.operators import areas, businesses, features, reports, reviews, scoring
from venuelens.schemas import CENSUS_COLUMNS, CENSUS_SCHEMA, REVIEW_SCHEMA, SUCCESS_THRESHOLD, business_schema
from venuelens.sources.readers import scan_table
from venuelens.sources.sinks import write_csv


def _business(bid, zipcode, open_, stars, review_count, attributes=None):
    return (bid, zipcode, None, open_, review_count, f"name {bid}", stars, attributes)


def _review(i, bid, stars, date):
    return (f"r{i}", bid, f"u{i}", stars, date, "made-up review text", None)


def _census_row(zipcode, price):
    values = {c: None for c in CENSUS_COLUMNS}
    values.update(regionid="1", regionname=zipcode, city="c", state="s", metro=None, countyname="k")
    for c in CENSUS_COLUMNS[6:]:
        values[c] = Decimal(10)
    values["2016_02"] = Decimal(price)
    return tuple(values[c] for c in CENSUS_COLUMNS)


@pytest.fixture(scope="module")
def hand_fact(spark):
    biz = spark.createDataFrame(
        [
            _business("b1", "00601", True, "4.5", 10),
            _business("b2", "00601", False, "5.0", 100),
            _business("b3", "00601", None, "4.0", 20),
            _business("b4", "00602", True, " 3.0", 4),
            _business("b5", "00602", True, "2.0", 3),
            _business("b6", "00602", True, None, 5),
            _business("b7", "00602", True, "4.0", 8),
            _business("b8", "99999", True, "4.0", 8),
        ],
        business_schema(),
    )
    revs = spark.createDataFrame(
        [
            _review(1, "b1", 5, "2015-01-01"),
            _review(2, "b1", 4, "2015-01-10"),
            _review(3, "b2", 3, "2015-01-01"),
            _review(4, "b3", 2, "2015-01-01"),
            _review(5, "b4", 1, "2015-06-01"),
            _review(6, "b4", 0, "junk"),
            _review(7, "b5", 5, "2014-01-01"),
            _review(8, "b5", None, "2015-01-01"),
            _review(9, "b6", 4, "2014-01-01"),
            _review(10, "b6", 4, " 2015-01-02 "),
            _review(11, "b8", 4, "2015-01-01"),
        ],
        REVIEW_SCHEMA,
    )
    census = spark.createDataFrame([_census_row("00601", 100), _census_row("00602", 200)], CENSUS_SCHEMA)
    summary = reviews.review_summary(revs)
    fact = scoring.success_table(businesses.business_flags(biz), summary, census)
    return {r.business_id: r for r in fact.collect()}, fact, summary


def test_fact_rows(hand_fact):
    rows, _, _ = hand_fact
    assert sorted(rows) == ["b1", "b2", "b3", "b4", "b5", "b6"]
    expected = {
        "b1": (9, 4.5, 1),
        "b2": (0, 0.0, 0),
        "b3": (0, 0.0, 0),
        "b4": (0, 12.0, 1),
        "b5": (365, 3 * 2.0 / 366, 0),
        "b6": (366, None, 0),
    }
    for bid, (days, score, cls) in expected.items():
        r = rows[bid]
        assert r.days_open == days
        assert r.success_class == cls
        assert (r.success_metric is None and score is None) or r.success_metric == pytest.approx(score)


def test_review_summary_counts(hand_fact):
    _, _, summary = hand_fact
    b4 = summary.where("business_id = 'b4'").first()
    assert (b4.total_reviews, b4.one_star, b4.days_open) == (2, 1, 0)
    b5 = summary.where("business_id = 'b5'").first()
    assert b5.total_reviews == 2 and b5.five_stars == 1
    assert b5.total_reviews >= b5.one_star + b5.two_stars + b5.three_stars + b5.four_stars + b5.five_stars


def test_area_roll_ups(hand_fact):
    _, fact, _ = hand_fact
    area = {r.zipcode: r for r in areas.area_success(fact).collect()}
    for z in ("00601", "00602"):
        assert area[z].num_restaurants == 3
        assert area[z].success_avg == pytest.approx(1 / 3)
        assert area[z].success_class == 1
    means = {r.zipcode: r.success_metric for r in areas.area_mean_score(fact).collect()}
    assert means["00601"] == pytest.approx(1.5)
    assert means["00602"] == pytest.approx((12 + 6 / 366) / 2)
    kept = [r.business_id for r in features.established_businesses(fact).collect()]
    assert kept == ["b6"]


def test_threshold_and_share_boundaries(spark):
    df = spark.createDataFrame(
        [(SUCCESS_THRESHOLD,), (SUCCESS_THRESHOLD * 1.0000001,), (None,)], "success_metric double"
    )
    labelled = [r.success_class for r in scoring.success_class(df).collect()]
    assert labelled == [0, 1, 0]
    zips = spark.createDataFrame([("z", 1 if i < 3 else 0) for i in range(10)], "zipcode string, success_class int")
    assert areas.area_success(zips).first().success_class == 0


def test_rating_and_day_parsing(spark):
    ratings = spark.createDataFrame([("4.5",), (" 3.50",), ("4",), ("",), ("NaN",), ("x",), (None,)], "s string")
    got = [r[0] for r in ratings.select(parse_rating(F.col("s"))).collect()]
    assert got == [4.5, 3.5, 4.0, None, None, None, None]
    days = spark.createDataFrame(
        [("2014-02-28",), ("2014-02-30",), ("0000-00-00",), ("13/07/2012",), ("2016",), ("\t2015-03-09 ",), ("",)],
        "d string",
    )
    got = [None if r[0] is None else r[0].isoformat() for r in days.select(parse_iso_day(F.col("d"))).collect()]
    assert got == ["2014-02-28", None, None, None, None, "2015-03-09", None]


def test_pearson_skips_null_pairs_and_constants(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (None, 9.0), (4.0, 4.0), (7.0, None)], "x double, y double")
    assert df.agg(pearson(F.col("x"), F.col("y"))).first()[0] == pytest.approx(0.928571, abs=1e-6)
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 3.0)], "x double, y double")
    assert const.agg(pearson(F.col("x"), F.col("y"))).first()[0] is None


def test_map_bins_and_colours(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (0.72,), (1.0,), (None,)], "norm double")
    b = reports.map_bin(F.col("norm"))
    got = [(r[0], r[1]) for r in df.select(b, reports.bin_color(b)).collect()]
    assert got == [(0, "#F1EEF6"), (3, "#DF65B0"), (5, "#980043"), (5, "#980043"), (None, "black")]


def test_minmax_normalize_bounds_and_ties(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", None), ("d", 2.0)], "county string, mean_score double")
    norm = {r.county: r.norm for r in reports.county_score_normalized(df).collect()}
    assert norm == {"a": 0.0, "b": 1.0, "c": None, "d": 0.5}
    same = spark.createDataFrame([("a", 2.0), ("b", 2.0)], "county string, mean_score double")
    assert [r.norm for r in reports.county_score_normalized(same).collect()] == [None, None]


def test_split_hash_matches_md5(spark):
    import hashlib

    keys = ["00601", "b1", "", "éü"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(split_hash(F.col("k"))).collect()]
    want = [int(hashlib.md5(f"11:{k}".encode()).hexdigest()[:8], 16) for k in keys]
    assert got == want


def test_split_ignores_partitioning(spark):
    df = spark.range(500).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"))
    a = {r.key: r.split for r in features.with_split(df.repartition(7), "key").collect()}
    b = {r.key: r.split for r in features.with_split(df.coalesce(1), "key").collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.6 < share < 0.8


def test_wide_score_reads_wide_schema(spark):
    wide = business_schema(wide=True)
    rows = [
        Row(**{f.name: None for f in wide.fields} | {"business_id": "w1", "open": True, "stars": "4.0", "review_count": 3}),
        Row(**{f.name: None for f in wide.fields} | {"business_id": "w2", "open": False, "stars": "4.0", "review_count": 3}),
        Row(**{f.name: None for f in wide.fields} | {"business_id": "w3", "open": True, "stars": "", "review_count": 3}),
    ]
    df = spark.createDataFrame([tuple(r[f.name] for f in wide.fields) for r in rows], wide)
    got = {r.business_id: r.success for r in businesses.wide_business_score(df).collect()}
    assert got == {"w1": 12.0, "w2": 0.0, "w3": None}


def test_train_test_split_is_disjoint_and_complete(spark):
    df = spark.range(300).select(F.col("id").cast("string").alias("key"))
    train, test = features.train_test_split(df, key="key")
    a = {r.key for r in train.collect()}
    b = {r.key for r in test.collect()}
    assert not a & b and len(a | b) == 300
    rtrain, rtest = features.train_test_split(df)
    assert rtrain.count() + rtest.count() == 300


def test_exclude_states_ignores_case(spark):
    df = spark.createDataFrame([("01001", "al"), ("02013", "AK"), ("72001", "pr"), ("15001", "Hi")], "county string, state string")
    assert [r.county for r in reports.exclude_states(df).collect()] == ["01001"]
    pts = reports.xy_series(df.withColumn("p", F.lit("2")), "p", "county", "state").first()
    assert (pts.x, pts.y) == (2.0, 1001.0)


def test_day_parsing_holds_under_the_legacy_parser(spark):
    previous = spark.conf.get("spark.sql.legacy.timeParserPolicy", None)
    spark.conf.set("spark.sql.legacy.timeParserPolicy", "LEGACY")
    try:
        days = spark.createDataFrame([("2014-02-28",), ("2014-02-30",), ("2015-13-01",)], "d string")
        got = [None if r[0] is None else r[0].isoformat() for r in days.select(parse_iso_day(F.col("d"))).collect()]
        assert got == ["2014-02-28", None, None]
    finally:
        if previous is None:
            spark.conf.unset("spark.sql.legacy.timeParserPolicy")
        else:
            spark.conf.set("spark.sql.legacy.timeParserPolicy", previous)


def test_plain_decimal_text_reads_back_exactly(spark):
    import random

    from venuelens.functions import plain_decimal_text

    rnd = random.Random(9)
    values = [0.0, 1.0, 0.3, 1 / 3, 2 / 3, 1 / 7000, 1 / 70000, 5e-13] + [rnd.random() for _ in range(200)]
    values += [1.0 / rnd.randint(1, 10**9) for _ in range(100)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select("v", plain_decimal_text(F.col("v")).alias("t")).collect()
    for r in rows:
        assert "E" not in r.t and "e" not in r.t
        assert float(r.t) == r.v


def test_opening_pattern_of_hours(spark):
    cases = [
        ("{'Monday': {'open': '17:00', 'close': '0:00'}}", (1, False, True)),
        ("{'Saturday': {'open': ' 9:00', 'close': '17:00 '}}", (1, True, False)),
        ("{'Sunday': {'open': 'noon', 'close': '3:00'}, 'Friday': {'open': '8:00'}}", (1, True, False)),
        ("{'Friday': {'open': '8:00', 'close': '8:00'}, 'Tuesday': {'open': '8:00', 'close': '24:00'}}", (2, False, True)),
        ("{}", (0, False, False)),
        (None, (None, None, None)),
    ]
    hours = F.from_json("hours", business_schema()["hours"].dataType, {"allowSingleQuotes": "true"})
    rows = spark.createDataFrame(cases, "hours string, want struct<a:int,b:boolean,c:boolean>").select(hours.alias("hours"), "want")
    for row in rows.select("want", *businesses.opening_pattern(F.col("hours"))).collect():
        assert tuple(row)[1:] == tuple(row.want)


def test_padded_and_empty_text_survive_a_csv_file(spark, tmp_path):
    rows = [("a", " 48754"), ("b", ""), ("c", None), ("d", 'say "x\\",\nthen'), ("", "\\")]
    write_csv(spark.createDataFrame(rows, "k string, v string"), str(tmp_path / "texts"))
    assert sorted(map(tuple, scan_table(spark, str(tmp_path / "texts"), "csv").collect()), key=repr) == sorted(rows, key=repr)
