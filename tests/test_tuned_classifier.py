"""The classifier chosen on validation rows, judged on the test rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from support import data_dir
from venuelens.plans import modeling
from venuelens.plans.analysis import SuccessAnalysis


def test_tuned_classifier_counts_every_test_row_and_keeps_up_with_the_majority(spark):
    root = data_dir("sf0.1")
    report = {r.label: r for r in modeling.tune_business_classifier(spark, root).collect()}
    rows = SuccessAnalysis.under(spark, root, stored=True).business_feature_rows
    n = {(r.split, r.success_class): r["count"] for r in rows.groupBy("split", F.col("success_class")).count().collect()}
    test = {label: n.get(("test", label), 0) for label in (0, 1)}
    assert {label: r.actual for label, r in report.items()} == test
    assert sum(r.predicted for r in report.values()) == sum(test.values())
    majority = max((0, 1), key=lambda label: n.get(("train", label), 0))
    wrong = sum(test.values()) - sum(r.correct for r in report.values())
    assert wrong <= test[1 - majority] + 0.03 * sum(test.values())
