"""Model queries and jobs: area price regressions and the two linear SVM classifiers.

Rows are split 70/30 by a seeded hash of their key, so the split is the same
on any cluster layout. Fits are Spark ML pipelines; only coefficients and
metrics reach the driver. Jobs write their reports and models to a fresh
folder under the shared workspace.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions import col
from venuelens.operators import features, models, stats
from venuelens.plans.analysis import SuccessAnalysis
from venuelens.schemas import BUSINESS_FEATURES, CENSUS_DECIMAL_COLUMNS, FACT_COLUMNS, NO_ESTIMATE
from venuelens.sources.sinks import write_csv
from venuelens.sources.storage import fresh_workspace, stage

# Area regressions: name, penalty, strength. The penalised one is ridge.
AREA_MODELS = [("ols", "none", 0.0), ("ridge", "ridge", 1.0)]
LASSO_PENALTY = 1.0


def _train():
    return F.col("split") == "train"


def _complete_area_rows(means: DataFrame) -> DataFrame:
    complete = means.where(F.col("success_metric").isNotNull() & col("2016_02").isNotNull())
    return features.with_split(complete.select("zipcode", col("2016_02"), F.col("success_metric").alias("y")), "zipcode")


def _area_rows(spark: SparkSession, root: str) -> DataFrame:
    """Complete (zipcode, 2016_02, y, split) rows of the area regression, staged once."""
    means = SuccessAnalysis.under(spark, root, stored=True).area_means
    return stage(_complete_area_rows(means), fresh_workspace(spark, "staged", "area_rows"))


def _coefficients(spark: SparkSession, root: str, penalty: str, reg: float) -> DataFrame:
    rows = SuccessAnalysis.under(spark, root, stored=True).area_regression_rows.where(_train())
    return models.line_coefficients(rows, "x", "y", penalty, reg)


def fit_area_ols(spark: SparkSession, root: str) -> DataFrame:
    """Least squares of postal-code mean score on February 2016 price (training rows)."""
    return _coefficients(spark, root, "none", 0.0)


def fit_area_ridge(spark: SparkSession, root: str) -> DataFrame:
    """Ridge regression of mean score on price, penalty 1.0 on the standardised scale."""
    return _coefficients(spark, root, "ridge", 1.0)


def fit_area_lasso(spark: SparkSession, root: str) -> DataFrame:
    """Lasso (L1) regression of mean score on price, penalty 1.0."""
    return _coefficients(spark, root, "lasso", LASSO_PENALTY)


def _fit_area_models(rows: DataFrame) -> dict[str, PipelineModel]:
    train = rows.where(_train())
    return {name: models.fit_area_regression(train, penalty, reg) for name, penalty, reg in AREA_MODELS}


def _score(fitted: dict[str, PipelineModel], rows: DataFrame) -> DataFrame:
    scored = [
        m.transform(rows).select(
            F.lit(name).alias("model"),
            "zipcode",
            "split",
            F.col("y").alias("label"),
            F.col("prediction").cast("double").alias("prediction"),
        )
        for name, m in fitted.items()
    ]
    out = scored[0]
    for s in scored[1:]:
        out = out.unionByName(s)
    return out


def area_regression_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every complete postal-code row scored by the least-squares and ridge models."""
    rows = _area_rows(spark, root)
    return _score(_fit_area_models(rows), rows)


def area_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Training and test error of the least-squares and ridge area models."""
    return models.regression_metrics(area_regression_predictions(spark, root))


def area_price_regression_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole area regression: coverage report, fits, evaluation and saved models.

    Writes ``non_null_counts`` (coverage of the area rows before incomplete
    ones are dropped) and one model folder per fit under ``out``.
    """
    out = out or fresh_workspace(spark, "jobs", "area_price_regression")
    means = stage(SuccessAnalysis.under(spark, root, stored=True).area_means, f"{out}/area_means")
    write_csv(stats.non_null_counts(means), f"{out}/non_null_counts")
    rows = stage(_complete_area_rows(means), f"{out}/area_rows")
    fitted = _fit_area_models(rows)
    coefs = []
    for name, model in fitted.items():
        model.write().save(f"{out}/models/{name}")
        line = models.line_model(model)
        a, b = line.coefficients()
        coefs.append((name, a, b))
    coef_df = spark.createDataFrame(coefs, "model string, intercept double, slope double")
    metrics = models.regression_metrics(_score(fitted, rows))
    return coef_df.join(metrics, "model").select(
        "model",
        "intercept",
        "slope",
        "n_train",
        "n_test",
        "train_mse",
        "test_mse",
        "test_rmse",
        "test_r2",
        "test_explained_variance",
    )


def save_and_reload_model(spark: SparkSession, root: str) -> DataFrame:
    """Fits and saves both area models, loads them back, and scores with the loaded copies."""
    out = fresh_workspace(spark, "models", "area")
    rows = _area_rows(spark, root)
    loaded = {}
    for name, model in _fit_area_models(rows).items():
        path = f"{out}/{name}"
        model.write().save(path)
        loaded[name] = PipelineModel.load(path)
    return _score(loaded, rows).select("model", "zipcode", "prediction")


# business classifier -----------------------------------------------------------


def _business_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = SuccessAnalysis.under(spark, root, stored=True).business_feature_rows
    rows = rows.select(*BUSINESS_FEATURES, "success_class", "split")
    return stage(rows, fresh_workspace(spark, "staged", "business_feature_rows"))


def _fit_business(rows: DataFrame) -> PipelineModel | None:
    return models.fit_svm(rows.where(_train()), BUSINESS_FEATURES, label="success_class")


def fit_business_svm(spark: SparkSession, root: str) -> DataFrame:
    """Linear SVM of business success class on the 35 features: one weight per feature."""
    model = _fit_business(_business_rows(spark, root))
    return spark.createDataFrame(models.svm_weights(model, BUSINESS_FEATURES), "feature string, weight double")


def business_svm_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole business classifier: coverage report, split, fit, error rates, ranking metrics, saved model."""
    out = out or fresh_workspace(spark, "jobs", "business_svm")
    fact = SuccessAnalysis.under(spark, root, stored=True).fact
    write_csv(stats.non_null_counts(fact, FACT_COLUMNS), f"{out}/non_null_counts")
    rows = features.with_split(features.business_feature_rows(fact), "business_id")
    rows = stage(rows.select(*BUSINESS_FEATURES, "success_class", "split"), f"{out}/feature_rows")
    model = _fit_business(rows)
    if model is not None:
        model.write().save(f"{out}/model")
    return models.classification_metrics(models.svm_scores(model, rows, "success_class"), "success_class")


def tune_business_classifier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Chooses the business classifier on a fifth of the training businesses and reports each class on the test rows.

    The chosen one is fitted again to all training rows and saved under ``out``.
    Training rows of one class always predict it; without any, 0 is predicted.
    """
    out = out or fresh_workspace(spark, "jobs", "business_classifier")
    rows = SuccessAnalysis.under(spark, root, stored=True).business_feature_rows
    rows = stage(rows.select("business_id", *BUSINESS_FEATURES, "success_class", "split"), f"{out}/feature_rows")
    train = rows.where(_train())
    aside = F.pmod(F.xxhash64(F.lit("validation"), "business_id"), F.lit(5)) == 0
    chosen = models.choose_classifier(train.where(~aside), train.where(aside), BUSINESS_FEATURES, "success_class")
    model = None
    if train.agg(F.count_distinct("success_class")).first()[0] == 2:
        model = chosen.fit(train)
        model.write().save(f"{out}/model")
    scored = models.svm_scores(model, rows, "success_class").where(F.col("split") == "test")
    return models.class_report(scored.fillna(0.0, ["prediction"]), "success_class")


# area classifier -----------------------------------------------------------------


def _area_class_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = SuccessAnalysis.under(spark, root, stored=True).area_classifier_rows
    return stage(rows, fresh_workspace(spark, "staged", "area_classifier_rows"))


def _fit_area_svm(rows: DataFrame) -> PipelineModel | None:
    return models.fit_svm(rows.where(_train()), ["x"], label="label")


def fit_area_svm(spark: SparkSession, root: str) -> DataFrame:
    """Linear SVM of the postal-code label on February 2016 price: intercept and weight, null where one class is missing."""
    rows = _area_class_rows(spark, root)
    model = _fit_area_svm(rows)
    weights = dict(models.svm_weights(model, ["x"]))
    n_train = rows.where(_train()).count()
    return spark.createDataFrame(
        [(n_train, weights["(intercept)"], weights["x"])], "n_train bigint, intercept double, weight double"
    )


def area_svm_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole area classifier: coverage report, split, fit, error rates, ranking metrics, saved model."""
    out = out or fresh_workspace(spark, "jobs", "area_svm")
    classes = stage(SuccessAnalysis.under(spark, root, stored=True).area_classes, f"{out}/area_classes")
    write_csv(stats.non_null_counts(classes), f"{out}/non_null_counts")
    rows = stage(features.with_split(features.area_classifier_rows(classes), "zipcode"), f"{out}/classifier_rows")
    model = _fit_area_svm(rows)
    if model is not None:
        model.write().save(f"{out}/model")
    return models.classification_metrics(models.svm_scores(model, rows))


# success of areas by their census profile ------------------------------------------


def forecast_area_success(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Expected share of successful restaurants for every postal area, those without restaurants included.

    Saves the model and a CSV file of postal codes and predictions under ``out``.
    """
    out = out or fresh_workspace(spark, "jobs", "area_forecast")
    a = SuccessAnalysis.under(spark, root, stored=True)
    profile = [
        F.max(F.nullif(col(c).cast("double"), F.lit(NO_ESTIMATE))).alias(f"census_{c}") for c in CENSUS_DECIMAL_COLUMNS
    ]
    census = a.census.groupBy(F.col("regionname").alias("zipcode")).agg(*profile)
    rows = stage(census.join(a.area.drop("success_class"), "zipcode", "left"), f"{out}/areas")
    model = models.fit_area_profile(rows, [f"census_{c}" for c in CENSUS_DECIMAL_COLUMNS], "success_avg")
    if model is None:
        scored = rows.withColumn("prediction", F.lit(None).cast("double"))
    else:
        model.write().save(f"{out}/model")
        scored = model.transform(rows)
    predicted = F.when(F.col("prediction").isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")))
    restaurants = F.coalesce("num_restaurants", F.lit(0)).alias("num_restaurants")
    result = scored.select("zipcode", restaurants, "success_avg", predicted.alias("predicted"))
    write_csv(result.select("zipcode", "predicted"), f"{out}/predictions")
    return result


def forecast_business_success(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The chance that each restaurant succeeds, learnt from those with more than a year of reviews.

    Missing features take the established restaurants' median. Saves the model and a
    CSV file of postal codes and predictions under ``out``.
    """
    out = out or fresh_workspace(spark, "jobs", "business_forecast")
    fact = features.with_shares(SuccessAnalysis.under(spark, root, stored=True).fact)
    known = [F.nullif(col(c).cast("double"), F.lit(NO_ESTIMATE)).alias(f"known_{i}") for i, c in enumerate(BUSINESS_FEATURES)]
    established = F.coalesce(F.col("days_open") > 365, F.lit(False)).alias("established")
    label = F.when(established, F.col("success_class").cast("double")).alias("label")
    rows = stage(fact.select("business_id", "zipcode", established, "success_class", label, *known), f"{out}/rows")
    model = models.fit_area_profile(rows, [f"known_{i}" for i in range(len(known))], "label")
    if model is None:
        scored = rows.withColumn("prediction", F.lit(None).cast("double"))
    else:
        model.write().save(f"{out}/model")
        scored = model.transform(rows)
    predicted = F.when(F.col("prediction").isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")))
    result = scored.select("business_id", "zipcode", "established", "success_class", predicted.alias("predicted"))
    write_csv(result.select("zipcode", "predicted"), f"{out}/predictions")
    return result
