"""Laws of the named queries, checked on real inputs."""

from __future__ import annotations

import pytest

from support import data_dir
from venuelens.plans import exports, modeling, queries


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def test_normalized_county_scores(spark, root):
    rows = queries.county_score_normalized(spark, root).collect()
    scored = [r for r in rows if r.mean_score is not None]
    assert all(0.0 <= r.norm <= 1.0 for r in scored)
    assert max(scored, key=lambda r: r.mean_score).norm == 1.0
    assert min(scored, key=lambda r: r.mean_score).norm == 0.0


def test_ridge_never_steeper_than_least_squares(spark, root):
    ols = modeling.fit_area_ols(spark, root).first()
    ridge = modeling.fit_area_ridge(spark, root).first()
    assert ols.n_train == ridge.n_train
    assert abs(ridge.slope) <= abs(ols.slope)


def test_correlations_are_bounded(spark, root):
    rows = queries.correlation_report(spark, root).collect()
    assert len(rows) == 74
    assert all(r.r is None or -1.0 <= r.r <= 1.0 for r in rows)
    assert all(r.r is None or r.n >= 2 for r in rows)


def test_coverage_counts(spark, root):
    census = {r.column_name: r.non_null for r in queries.census_non_null_counts(spark, root).collect()}
    assert census["city"] == census["state"] == census["countyname"]
    assert census["regionname"] == exports.build_census(spark, root).count()
    fact = {r.column_name: r.non_null for r in queries.fact_non_null_counts(spark, root).collect()}
    n = exports.build_success_table(spark, root).count()
    assert len(fact) == 58
    assert fact["business_id"] == fact["zipcode"] == fact["regionname"] == fact["success_class"] == n
    assert all(v <= n for v in fact.values())


def test_review_counts_cover_the_star_counts(spark, root):
    for r in exports.review_summary(spark, root).collect():
        assert r.total_reviews >= r.one_star + r.two_stars + r.three_stars + r.four_stars + r.five_stars


def test_deciles_do_not_decrease(spark, root):
    values = [r.value for r in queries.score_quantiles_approx(spark, root).orderBy("p").collect()]
    assert values == sorted(values) and len(values) == 9
