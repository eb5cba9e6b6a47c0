"""Regression and classification models of success, with their error measures.

* ``LineRegression`` fits one-feature least squares, ridge or lasso in closed
  form from population moments: one distributed aggregate over the training
  rows, no iterations. The fitted ``LineModel`` is an ordinary Spark ML stage,
  so it sits in a ``PipelineModel`` with its feature preparation and is saved
  and loaded like any other model.
* The classifiers are Spark ML ``LinearSVC`` pipelines (hinge loss, L2).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasPredictionCol
from pyspark.ml.regression import LinearRegression
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions.expressions import col, varies

PENALTIES = ("none", "ridge", "lasso")


def line_coefficients(df: DataFrame, x: str = "x", y: str = "y", penalty: str = "none", reg: float = 1.0) -> DataFrame:
    """One row (n_train, intercept, slope) from population moments of x and y.

    * none:  slope = cov / var_x
    * ridge: slope = cov / var_x / (1 + reg / sd_y), least squares on
      standardised x and y with an L2 penalty of ``reg / sd_y``
    * lasso: slope = sign(cov) * max(|cov| / sd_x - reg, 0) / sd_x
    The intercept is mean_y - slope * mean_x. A degenerate input (no rows, or a
    zero variance the formula divides by) gives null coefficients.
    """
    if penalty not in PENALTIES:
        raise ValueError(f"penalty must be one of {PENALTIES}, not {penalty!r}")
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    m = df.agg(
        F.count(F.lit(1)).alias("n_train"),
        F.avg(xc).alias("mx"),
        F.avg(yc).alias("my"),
        F.when(varies(xc, F.lit(True)), F.var_pop(xc)).alias("vx"),
        F.when(varies(xc, F.lit(True)), F.stddev_pop(xc)).alias("sx"),
        F.when(varies(yc, F.lit(True)), F.stddev_pop(yc)).alias("sy"),
        F.covar_pop(xc, yc).alias("cxy"),
    )
    cov, vx, sx, sy = F.col("cxy"), F.col("vx"), F.col("sx"), F.col("sy")
    ols = F.try_divide(cov, vx)
    if penalty == "none":
        slope = ols
    elif penalty == "ridge":
        slope = F.try_divide(ols, F.lit(1.0) + F.try_divide(F.lit(float(reg)), sy))
    else:
        excess = F.try_divide(F.abs(cov), sx) - F.lit(float(reg))
        # Exactly 0.0 (never -0.0) when the penalty absorbs the covariance;
        # null when there is no spread in x to divide by.
        slope = (
            F.when(excess.isNull(), F.lit(None).cast("double"))
            .when(excess <= 0, F.lit(0.0))
            .otherwise(F.signum(cov) * excess / sx)
        )
    return m.withColumn("slope", slope).select(
        "n_train", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"), "slope"
    )


def _nan_to_none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


class _LineParams(HasInputCol, HasPredictionCol):
    pass


class LineModel(Model, _LineParams, DefaultParamsReadable, DefaultParamsWritable):
    """prediction = intercept + slope * input, as a built-in column expression.

    Null coefficients (stored as NaN) give null predictions.
    """

    intercept = Param(Params._dummy(), "intercept", "fitted intercept (NaN when undefined)", TypeConverters.toFloat)
    slope = Param(Params._dummy(), "slope", "fitted slope (NaN when undefined)", TypeConverters.toFloat)
    numTrain = Param(Params._dummy(), "numTrain", "training rows", TypeConverters.toInt)

    def __init__(self, inputCol="x", predictionCol="prediction", intercept=float("nan"), slope=float("nan"), numTrain=0):
        super().__init__()
        self._set(inputCol=inputCol, predictionCol=predictionCol, intercept=intercept, slope=slope, numTrain=numTrain)

    def coefficients(self) -> tuple[float | None, float | None]:
        return _nan_to_none(self.getOrDefault(self.intercept)), _nan_to_none(self.getOrDefault(self.slope))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        a, b = self.coefficients()
        x = F.col(self.getInputCol()).cast("double")
        if a is None or b is None:
            pred = F.lit(None).cast("double")
        else:
            pred = F.lit(a) + F.lit(b) * x
        return dataset.withColumn(self.getPredictionCol(), pred)


class LineRegression(Estimator, _LineParams, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    """Closed-form one-feature linear regression: least squares, ridge or lasso."""

    penalty = Param(Params._dummy(), "penalty", "none, ridge or lasso", TypeConverters.toString)
    regParam = Param(Params._dummy(), "regParam", "penalty strength", TypeConverters.toFloat)

    def __init__(self, inputCol="x", labelCol="y", predictionCol="prediction", penalty="none", regParam=1.0):
        super().__init__()
        self._set(inputCol=inputCol, labelCol=labelCol, predictionCol=predictionCol, penalty=penalty, regParam=regParam)

    def _fit(self, dataset: DataFrame) -> LineModel:
        row = line_coefficients(
            dataset,
            self.getInputCol(),
            self.getLabelCol(),
            self.getOrDefault(self.penalty),
            self.getOrDefault(self.regParam),
        ).first()
        nan = float("nan")
        return LineModel(
            inputCol=self.getInputCol(),
            predictionCol=self.getPredictionCol(),
            intercept=nan if row["intercept"] is None else float(row["intercept"]),
            slope=nan if row["slope"] is None else float(row["slope"]),
            numTrain=int(row["n_train"]),
        )


def price_feature_stage(price_col: str = "2016_02", out: str = "x") -> SQLTransformer:
    """Feature preparation of the area models: the price as a double column ``x``."""
    return SQLTransformer(statement=f"SELECT *, CAST(`{price_col}` AS DOUBLE) AS {out} FROM __THIS__")


def fit_area_regression(train: DataFrame, penalty: str = "none", reg: float = 1.0) -> PipelineModel:
    """Pipeline (price -> x, closed-form line) fitted on area rows with ``2016_02`` and ``y``."""
    pipeline = Pipeline(stages=[price_feature_stage(), LineRegression(inputCol="x", labelCol="y", penalty=penalty, regParam=reg)])
    return pipeline.fit(train)


def line_model(model: PipelineModel) -> LineModel:
    return model.stages[-1]


def regression_metrics(predictions: DataFrame, group: str = "model") -> DataFrame:
    """Training and test error per model from (model, split, label, prediction) rows.

    train_mse and test_mse divide by their own split's count; test_r2 is
    1 - SSE / SST over test rows; test_explained_variance is the mean of
    (prediction - mean test label)^2, computed as var(prediction) +
    (mean prediction - mean label)^2 so it needs no second pass.
    """
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    sq = F.pow(F.col("prediction") - F.col("label"), 2)
    m = predictions.groupBy(group).agg(
        F.count_if(is_train).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        F.avg(F.when(is_train, sq)).alias("train_mse"),
        F.avg(F.when(is_test, sq)).alias("test_mse"),
        F.sum(F.when(is_test, sq)).alias("sse"),
        F.when(varies(F.col("label"), is_test), F.var_pop(F.when(is_test, F.col("label")))).alias("var_label"),
        F.var_pop(F.when(is_test, F.col("prediction"))).alias("var_pred"),
        F.avg(F.when(is_test, F.col("label"))).alias("mean_label"),
        F.avg(F.when(is_test, F.col("prediction"))).alias("mean_pred"),
    )
    sst = F.col("var_label") * F.col("n_test")
    return m.select(
        group,
        "n_train",
        "n_test",
        "train_mse",
        "test_mse",
        F.sqrt("test_mse").alias("test_rmse"),
        (F.lit(1.0) - F.try_divide(F.col("sse"), sst)).alias("test_r2"),
        (F.col("var_pred") + F.pow(F.col("mean_pred") - F.col("mean_label"), 2)).alias("test_explained_variance"),
    )


def fit_svm(
    train: DataFrame,
    features: Sequence[str],
    label: str = "label",
    max_iter: int = 100,
    reg: float = 0.01,
    standardize: bool = True,
    intercept: bool = True,
) -> PipelineModel | None:
    """Linear SVM pipeline: assemble the named columns, then ``LinearSVC`` (hinge loss, L2).

    None where the training rows don't have both classes, as no line separates them.
    """
    if train.agg(F.count_distinct(label)).first()[0] < 2:
        return None
    assembler = VectorAssembler(inputCols=list(features), outputCol="feature_vector")
    svc = LinearSVC(
        featuresCol="feature_vector",
        labelCol=label,
        maxIter=max_iter,
        regParam=reg,
        standardization=standardize,
        fitIntercept=intercept,
    )
    return Pipeline(stages=[assembler, svc]).fit(train)


def svm_scores(model: PipelineModel | None, rows: DataFrame, label: str = "label") -> DataFrame:
    """``rows`` with their predicted class; without a model, the one class of the training rows."""
    if model is not None:
        return model.transform(rows)
    only = rows.where(F.col("split") == "train").agg(F.max(label)).first()[0]
    return rows.withColumn("prediction", F.lit(only).cast("double"))


def svm_weights(model: PipelineModel | None, features: Sequence[str]) -> list[tuple[str, float | None]]:
    """(feature, weight) pairs on the original feature scale, intercept first; nulls without a model."""
    if model is None:
        return [(name, None) for name in ["(intercept)", *features]]
    svc = model.stages[-1]
    return [("(intercept)", float(svc.intercept))] + [
        (name, float(w)) for name, w in zip(features, svc.coefficients.toArray())
    ]


def classification_metrics(scored: DataFrame, label: str = "label") -> DataFrame:
    """One row of error rates and test ranking measures from scored (split, label, prediction) rows.

    roc_auc and pr_auc rank the test rows by the SVM margin; they are null where
    there is none or the test rows have one class. Overall precision,
    recall and F-measure over both classes all equal the test accuracy.
    """
    wrong = (F.col(label).cast("double") != F.col("prediction")).cast("double")
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    base = scored.agg(
        F.count_if(is_train).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        F.avg(F.when(is_train, wrong)).alias("train_error"),
        F.avg(F.when(is_test, wrong)).alias("test_error"),
    )
    test = scored.where(is_test).withColumn("label", F.col(label).cast("double"))
    roc = pr = None
    if "rawPrediction" in scored.columns and test.agg(F.count_distinct("label")).first()[0] == 2:
        ev = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label", numBins=0)
        roc = ev.setMetricName("areaUnderROC").evaluate(test)
        pr = ev.setMetricName("areaUnderPR").evaluate(test)
    accuracy = F.lit(1.0) - F.col("test_error")
    return base.select(
        "n_train",
        "n_test",
        "train_error",
        "test_error",
        F.lit(roc).cast("double").alias("roc_auc"),
        F.lit(pr).cast("double").alias("pr_auc"),
        accuracy.alias("precision"),
        accuracy.alias("recall"),
        accuracy.alias("f1"),
    )


def fit_area_profile(areas: DataFrame, features: Sequence[str], label: str, reg: float = 0.1) -> PipelineModel | None:
    """Ridge regression of ``label`` on census columns, each row weighing the same; None without labelled rows.

    Missing values take the column's median; columns without any value are left out.
    """
    known = areas.where(F.col(label).isNotNull())
    counts = known.agg(F.count(F.lit(1)), *[F.count(col(c)) for c in features]).first()
    if counts[0] == 0:
        return None
    used = [c for c, n in zip(features, counts[1:]) if n > 0]
    filled = [f"{c}_filled" for c in used]
    stages = [Imputer(strategy="median", inputCols=used, outputCols=filled)] if used else []
    stages.append(VectorAssembler(inputCols=filled, outputCol="profile"))
    stages.append(LinearRegression(featuresCol="profile", labelCol=label, regParam=reg))
    return Pipeline(stages=stages).fit(known)


def choose_classifier(train: DataFrame, validation: DataFrame, features: Sequence[str], label: str) -> Pipeline:
    """The unfitted pipeline that, fitted to ``train``, gets the fewest ``validation`` rows wrong.

    Linear support vector and logistic classifiers with several penalties compete;
    the first is taken where ``train`` has one class, or ``validation`` no rows.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="feature_vector")
    columns = {"featuresCol": "feature_vector", "labelCol": label}
    pipelines = [
        Pipeline(stages=[assembler, kind(regParam=penalty, **columns)])
        for kind in (LogisticRegression, LinearSVC)
        for penalty in (0.01, 0.1, 1.0)
    ]
    if train.agg(F.count_distinct(label)).first()[0] < 2 or validation.isEmpty():
        return pipelines[0]
    wrong = F.count_if(F.col(label).cast("double") != F.col("prediction"))
    errors = [p.fit(train).transform(validation).agg(wrong).first()[0] for p in pipelines]
    return pipelines[errors.index(min(errors))]


def class_report(scored: DataFrame, label: str = "label") -> DataFrame:
    """Precision, recall and F-measure of classes 0 and 1 from rows with their label and prediction."""
    classes = scored.sparkSession.createDataFrame([(0,), (1,)], "class int")
    pairs = scored.groupBy(F.col(label).alias("truth"), F.col("prediction").alias("given")).count()
    true, given = F.col("truth") == F.col("class"), F.col("given") == F.col("class")
    sums = {"actual": true, "predicted": given, "correct": true & given}
    counts = [F.coalesce(F.sum(F.when(of, F.col("count"))), F.lit(0)).alias(name) for name, of in sums.items()]
    return (
        classes.join(pairs, true | given, "left")
        .groupBy(F.col("class").alias("label"))
        .agg(*counts)
        .withColumn("precision", F.try_divide("correct", "predicted"))
        .withColumn("recall", F.try_divide("correct", "actual"))
        .withColumn("f1", F.try_divide(2 * F.col("correct"), F.col("actual") + F.col("predicted")))
    )
