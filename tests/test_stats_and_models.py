"""Percentiles against brute force, model fits against closed forms and Spark ML, model round trips."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from venuelens.operators import models, stats
from venuelens.sources.sinks import write_csv


def _interpolated(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    f = math.floor(pos)
    if f == len(v) - 1:
        return v[f]
    return v[f] + (pos - f) * (v[f + 1] - v[f])


@pytest.mark.parametrize("seed,n", [(1, 1), (2, 2), (3, 57), (4, 4000)])
def test_exact_percentile_matches_brute_force(spark, seed, n):
    rnd = random.Random(seed)
    # Many ties (zeros, as closed businesses score) plus a long tail.
    values = [0.0 if rnd.random() < 0.3 else round(rnd.expovariate(3.0), 3) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "s double").repartition(5)
    for p in (0.0, 0.3, 0.7, 1.0):
        row = stats.exact_percentile(df, "s", p, accuracy=100).first()
        assert row.n_scored == n
        assert row.threshold == pytest.approx(_interpolated(values, p), rel=1e-12, abs=1e-12)


def test_exact_percentile_of_nothing(spark):
    df = spark.createDataFrame([(None,)], "s double")
    row = stats.exact_percentile(df, "s", 0.7).first()
    assert row.threshold is None and row.n_scored == 0


def test_approx_quantiles_rank_error(spark):
    rnd = random.Random(7)
    values = sorted(rnd.random() for _ in range(5000))
    df = spark.createDataFrame([(v,) for v in values], "s double")
    got = stats.approx_quantiles(df, "s", [0.1, 0.5, 0.9]).collect()
    n = len(values)
    previous = -1.0
    for r in got:
        rank = values.index(r.value) + 1
        assert abs(rank - r.p * n) <= 0.001 * n + 1
        assert r.value >= previous
        previous = r.value


@pytest.fixture(scope="module")
def line_data(spark):
    rnd = random.Random(3)
    rows = [(float(x), 0.02 * x + rnd.gauss(0, 1.5)) for x in (rnd.uniform(50, 500) for _ in range(300))]
    return spark.createDataFrame(rows, "x double, y double")


def _moments(rows):
    n = len(rows)
    mx = sum(x for x, _ in rows) / n
    my = sum(y for _, y in rows) / n
    vx = sum((x - mx) ** 2 for x, _ in rows) / n
    vy = sum((y - my) ** 2 for _, y in rows) / n
    c = sum((x - mx) * (y - my) for x, y in rows) / n
    return mx, my, vx, vy, c


def test_line_coefficients_closed_forms(line_data):
    rows = [(r.x, r.y) for r in line_data.collect()]
    mx, my, vx, vy, c = _moments(rows)
    ols = models.line_coefficients(line_data, penalty="none").first()
    assert ols.slope == pytest.approx(c / vx, rel=1e-9)
    assert ols.intercept == pytest.approx(my - c / vx * mx, rel=1e-9)
    ridge = models.line_coefficients(line_data, penalty="ridge", reg=1.0).first()
    assert ridge.slope == pytest.approx(c / vx / (1 + 1 / math.sqrt(vy)), rel=1e-9)
    assert abs(ridge.slope) <= abs(ols.slope)
    lasso = models.line_coefficients(line_data, penalty="lasso", reg=1.0).first()
    sx = math.sqrt(vx)
    assert lasso.slope == pytest.approx(math.copysign(max(abs(c) / sx - 1.0, 0.0), c) / sx, abs=1e-12)


def test_line_coefficients_match_spark_ml(line_data):
    data = VectorAssembler(inputCols=["x"], outputCol="f").transform(line_data)
    for penalty, reg in (("none", 0.0), ("ridge", 1.0)):
        ml = LinearRegression(featuresCol="f", labelCol="y", regParam=reg, elasticNetParam=0.0, solver="normal").fit(data)
        ours = models.line_coefficients(line_data, penalty=penalty, reg=reg).first()
        assert ours.slope == pytest.approx(ml.coefficients[0], rel=1e-6)
        assert ours.intercept == pytest.approx(ml.intercept, rel=1e-6)


def test_degenerate_line_is_null(spark):
    const = spark.createDataFrame([(5.0, 1.0), (5.0, 2.0)], "x double, y double")
    row = models.line_coefficients(const).first()
    assert row.slope is None and row.intercept is None
    empty = const.where("x > 100")
    row = models.line_coefficients(empty).first()
    assert row.n_train == 0 and row.slope is None


def test_area_model_round_trip(spark, line_data, tmp_path):
    rows = line_data.select(F.col("x").cast("decimal(10,0)").alias("2016_02"), "y")
    model = models.fit_area_regression(rows, penalty="ridge", reg=1.0)
    path = str(tmp_path / "ridge")
    model.write().save(path)
    loaded = PipelineModel.load(path)
    before = [r.prediction for r in model.transform(rows).collect()]
    after = [r.prediction for r in loaded.transform(rows).collect()]
    assert before == after
    assert models.line_model(loaded).coefficients() == models.line_model(model).coefficients()


def test_svm_separates_separable_data(spark):
    rnd = random.Random(5)
    rows = []
    for _ in range(200):
        a, b = rnd.uniform(-1, 1), rnd.uniform(-1, 1)
        rows.append((a * 1000.0, b, 1 if a + 0.5 * b > 0.1 else 0))
    df = spark.createDataFrame(rows, "a double, b double, label int")
    model = models.fit_svm(df, ["a", "b"], label="label")
    scored = model.transform(df).withColumn("split", F.lit("train"))
    metrics = models.classification_metrics(scored).first()
    assert metrics.train_error <= 0.05
    weights = dict(models.svm_weights(model, ["a", "b"]))
    assert set(weights) == {"(intercept)", "a", "b"}


def test_regression_metrics_formulas(spark):
    rows = [
        ("m", "train", 1.0, 1.5),
        ("m", "train", 2.0, 1.0),
        ("m", "test", 1.0, 2.0),
        ("m", "test", 3.0, 2.5),
        ("m", "test", 5.0, 4.0),
    ]
    df = spark.createDataFrame(rows, "model string, split string, label double, prediction double")
    m = models.regression_metrics(df).first()
    assert (m.n_train, m.n_test) == (2, 3)
    assert m.train_mse == pytest.approx((0.25 + 1.0) / 2)
    test_mse = (1.0 + 0.25 + 1.0) / 3
    assert m.test_mse == pytest.approx(test_mse)
    assert m.test_rmse == pytest.approx(math.sqrt(test_mse))
    mean = 3.0
    assert m.test_r2 == pytest.approx(1 - (1.0 + 0.25 + 1.0) / (4 + 0 + 4))
    assert m.test_explained_variance == pytest.approx(((2 - mean) ** 2 + (2.5 - mean) ** 2 + (4 - mean) ** 2) / 3)


def test_lasso_slope_is_positive_zero_when_absorbed(spark):
    # A weak negative relation that a penalty of 1.0 absorbs completely.
    rows = [(float(x), -0.001 * x + (1.0 if x % 2 else -1.0)) for x in range(1, 41)]
    df = spark.createDataFrame(rows, "x double, y double")
    row = models.line_coefficients(df, penalty="lasso", reg=1.0).first()
    assert row.slope == 0.0 and math.copysign(1.0, row.slope) == 1.0
    assert row.intercept == pytest.approx(sum(y for _, y in rows) / len(rows))


def test_exact_percentile_with_a_tight_bracket_bound(spark, monkeypatch):
    # A small bound makes the bracket narrow several times; the answer must stay exact.
    monkeypatch.setattr(stats, "MAX_BRACKET_VALUES", 50)
    rnd = random.Random(11)
    values = [float(rnd.randrange(2000)) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "s double").repartition(4)
    for p in (0.05, 0.7, 0.99):
        row = stats.exact_percentile(df, "s", p, accuracy=10).first()
        assert row.threshold == pytest.approx(_interpolated(values, p), rel=1e-12)


@pytest.mark.parametrize("copies", [1, 2])
def test_a_constant_side_gives_null(spark, copies):
    # Spread over partitions, merged sums leave a constant a tiny variance.
    rows = [(1.1, float(i % 7) / 3, float(i)) for i in range(98)] * copies
    df = spark.createDataFrame(rows, "c double, v double, i double").repartition(2 * copies, "i")
    for x, y in (("c", "v"), ("v", "c")):
        assert stats.correlate(df, [x], y).first().r is None
    for penalty in models.PENALTIES:
        row = models.line_coefficients(df, "c", "v", penalty).first()
        assert row.slope is None and row.intercept is None
    scored = df.selectExpr("'m' AS model", "'test' AS split", "c AS label", "v AS prediction")
    assert models.regression_metrics(scored).first().test_r2 is None


def test_ranking_areas_are_exact_with_many_scores(spark):
    rnd = random.Random(5)
    rows = [(float(rnd.random() < 0.3), rnd.random()) for _ in range(5000)]
    raw = spark.createDataFrame(rows, "label double, s double").selectExpr("label", "s", "'test' AS split")
    margins = VectorAssembler(inputCols=["s", "s"], outputCol="rawPrediction").transform(raw)
    row = models.classification_metrics(margins.withColumn("prediction", F.lit(0.0))).first()
    ranked = sorted(rows, key=lambda r: r[1])
    positives = sum(label for label, _ in rows)
    ranks = sum(i for i, (label, _) in enumerate(ranked, 1) if label)
    area = (ranks - positives * (positives + 1) / 2) / (positives * (len(rows) - positives))
    assert row.roc_auc == pytest.approx(area, abs=1e-9)


def test_csv_keeps_white_space(spark, tmp_path):
    df = spark.createDataFrame([(" 35 ", "a"), (" 48754", "b")], "x string, y string")
    write_csv(df, str(tmp_path / "out"))
    back = spark.read.option("header", "true").csv(str(tmp_path / "out"))
    assert {r.x for r in back.collect()} == {" 35 ", " 48754"}


@pytest.mark.parametrize("labels", [[], [0, 0, 0], [1, 1]])
def test_svm_without_both_classes_has_no_weights(spark, labels):
    train = spark.createDataFrame([(float(i), y, "train") for i, y in enumerate(labels)], "x double, label int, split string")
    rows = train.unionByName(spark.createDataFrame([(9.0, 1, "test"), (8.0, 0, "test")], train.schema))
    model = models.fit_svm(train, ["x"])
    assert models.svm_weights(model, ["x"]) == [("(intercept)", None), ("x", None)]
    metrics = models.classification_metrics(models.svm_scores(model, rows)).first()
    assert (metrics.n_train, metrics.n_test, metrics.roc_auc) == (len(labels), 2, None)
    assert metrics.test_error == (0.5 if labels else None)
