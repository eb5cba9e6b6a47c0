"""The linear classifiers do at least as well as predicting the majority class.

The training-error law holds at every scale. The test-error law needs enough
training rows: with about 80 rows and 35 features the fixed L2 penalty of 0.01
lets the business classifier overfit (test error 0.29 against 0.12 for the
majority class), whichever optimizer reaches the optimum, so the business job
is checked on the larger input.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from support import data_dir
from venuelens.plans import modeling
from venuelens.plans.analysis import SuccessAnalysis
from venuelens.schemas import BUSINESS_FEATURES


def _majority_error(df, label):
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    return 1.0 - max(counts.values()) / sum(counts.values()), max(counts, key=counts.get)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_business_svm_beats_majority_on_training_rows(spark, dataset):
    root = data_dir(dataset)
    weights = {r.feature: r.weight for r in modeling.fit_business_svm(spark, root).collect()}
    rows = SuccessAnalysis.under(spark, root, stored=True).business_feature_rows.where(F.col("split") == "train")
    margin = F.lit(weights["(intercept)"])
    for name in BUSINESS_FEATURES:
        margin = margin + F.lit(weights[name]) * F.col(f"`{name}`").cast("double")
    scored = rows.select(F.col("success_class").alias("label"), (margin > 0).cast("int").alias("pred"))
    error = scored.agg(F.avg((F.col("label") != F.col("pred")).cast("double"))).first()[0]
    baseline, _ = _majority_error(scored, "label")
    assert error <= baseline + 1e-9


@pytest.mark.parametrize("job,dataset", [("business_svm_job", "sf0.1"), ("area_svm_job", "sf0.01")])
def test_job_test_error_near_majority_baseline(spark, job, dataset):
    root = data_dir(dataset)
    m = getattr(modeling, job)(spark, root).first()
    assert m.n_train > 0 and m.n_test > 0
    assert m.precision == m.recall == m.f1 == pytest.approx(1 - m.test_error)
    analysis = SuccessAnalysis.under(spark, root, stored=True)
    if job == "business_svm_job":
        rows = analysis.business_feature_rows.withColumnRenamed("success_class", "label")
    else:
        rows = analysis.area_classifier_rows
    _, majority = _majority_error(rows.where(F.col("split") == "train"), "label")
    test = rows.where(F.col("split") == "test")
    baseline = test.agg(F.avg((F.col("label") != F.lit(majority)).cast("double"))).first()[0]
    assert m.test_error <= baseline + 0.02
