"""Reviewer leniency, distinct reviewers and shared audiences against direct computations on made-up reviews."""

from __future__ import annotations

import random

import numpy as np

from support import data_dir
from venuelens.operators import duplicates, reviewers, reviews
from venuelens.plans import modeling, queries


def made_up_reviews(n: int = 900) -> list[tuple]:
    """One business holds a third of all rows, and one reviewer a sixth."""
    rnd = random.Random(5)
    rows = []
    for _ in range(n):
        business = "hot" if rnd.random() < 0.33 else f"b{rnd.randrange(40)}"
        user = "busy" if rnd.random() < 0.16 else f"u{rnd.randrange(120)}"
        rows.append((user, business, rnd.choice([0, 1, 2, 3, 4, 5, 5, None])))
    return rows


def test_reputation_equals_a_dense_solution(spark):
    rows = made_up_reviews()
    found = reviewers.reviewer_reputation(spark.createDataFrame(rows, "user_id string, business_id string, stars int"))
    found = {(r.side, r.id): r for r in found.collect()}
    rated = [r for r in rows if r[2]]
    names = sorted({("reviewer", u) for u, _, _ in rated} | {("business", b) for _, b, _ in rated})
    place = {name: i for i, name in enumerate(names)}
    design = np.zeros((len(rated), len(names)))
    for i, (user, business, _) in enumerate(rated):
        design[i, place["reviewer", user]] = design[i, place["business", business]] = 1
    stars = np.array([r[2] for r in rated], float)
    exact = np.linalg.solve(design.T @ design + np.eye(len(names)), design.T @ (stars - stars.mean())) + stars.mean()
    assert set(found) == set(names)
    for name, value in zip(names, exact):
        own = stars[design[:, place[name]] > 0]
        assert abs(found[name].adjusted - value) < 0.001
        assert found[name].reviews == len(own) and np.isclose(found[name].mean_stars, own.mean())


def test_reputation_without_ratings(spark):
    reviews = spark.createDataFrame([("u", "b", None), ("u", "b", 0)], "user_id string, business_id string, stars int")
    assert reviewers.reviewer_reputation(reviews).count() == 0


def test_busy_reviewers_in_blocks_change_nothing(spark, monkeypatch):
    reviews = spark.createDataFrame(made_up_reviews(), "user_id string, business_id string, stars int")
    whole = sorted(reviewers.similar_businesses(reviews).collect())
    monkeypatch.setattr(reviewers, "BLOCK", 3)
    assert sorted(reviewers.similar_businesses(reviews).collect()) == whole


def test_summaries_take_in_later_reviews(spark):
    schema = "user_id string, business_id string"
    first = spark.createDataFrame([(f"u{i}", f"b{i % 7}") for i in range(6000)], schema)
    later = spark.createDataFrame([(f"u{i}", f"b{i % 5}") for i in range(3000, 12000)], schema)
    places = spark.createDataFrame([(f"b{i}", f"z{i % 3}") for i in range(7)] * 2 + [("b0", None)], "business_id string, zipcode string")
    crosswalk = spark.createDataFrame([("z0", "c0"), ("z1", "c0"), ("z2", "c1"), ("z2", "c2")], "zip string, county string")
    counties = spark.createDataFrame([("c0", "aa"), ("c1", "aa")], "county string, state string")
    sketches = [reviewers.reviewer_sketches(reviews, places) for reviews in (first, later)]
    merged = reviewers.merge_sketches(sketches[0].union(sketches[1]), "zipcode")
    found = {(r.level, r.code): r.reviewers for r in reviewers.distinct_reviewers(merged, crosswalk, counties).collect()}
    seen: dict[tuple[str, str], set] = {}
    for user, business in [*first.collect(), *later.collect()]:
        area = f"z{int(business[1:]) % 3}"
        counties_of = {"z0": ["c0"], "z1": ["c0"], "z2": ["c1", "c2"]}[area]
        keys = [("area", area), *(("county", c) for c in counties_of), ("state", "aa")]
        for key in keys:
            seen.setdefault(key, set()).add(user)
    assert found.keys() == seen.keys()
    assert all(abs(found[key] - len(users)) <= 1 + 0.05 * len(users) for key, users in seen.items())


def test_distinct_reviewers_of_the_tables(spark):
    rows = queries.distinct_reviewers(spark, data_dir("sf0.01")).collect()
    assert {r.level for r in rows} == {"area", "county", "state"} and all(r.reviewers > 0 for r in rows)


def test_a_chain_is_not_one_restaurant(spark):
    # Made-up branches of a chain, and one of them listed twice with another spelling.
    rows = [(f"id{i:04}", "The Burger Palace", f"{i} street{i % 97} town{i % 89}") for i in range(2000)]
    rows += [("id9999", "BURGER palace, the!", "7 Street7\nTown7"), ("id9998", "x", None), ("id9997", "x", None)]
    businesses = spark.createDataFrame(rows, "business_id string, name string, full_address string")
    found = {r.business_id: r for r in duplicates.duplicate_businesses(businesses).collect()}
    assert found["id9999"].restaurant_id == "id0007" and found["id0007"].ids == found["id0007"].records == 2
    assert sum(r.ids == 1 for r in found.values()) == len(rows) - 2


def test_forecast_of_young_restaurants(spark):
    rows = modeling.forecast_business_success(spark, data_dir("sf0.01")).collect()
    known = [r for r in rows if r.established]
    share = sum(r.success_class for r in known) / len(known)
    error = sum((r.predicted - r.success_class) ** 2 for r in known) / len(known)
    assert len(known) < len(rows) and all(0 <= r.predicted <= 1 for r in rows)
    assert error <= share * (1 - share) + 0.001


def test_many_reviewers_in_common_are_not_written_as_links(spark):
    # Everybody's favourite critic links all 3,000 made-up businesses with each other.
    rows = [("critic", f"b{i:04}") for i in range(3000)] + [(f"u{i // 3}", f"b{i:04}") for i in range(3000)]
    found = reviewers.similar_businesses(spark.createDataFrame(rows, "user_id string, business_id string"))
    best = {(r.business_id, r.rank): (r.similar_id, r.shared) for r in found.collect()}
    assert len(best) == 30000
    assert [best["b0007", rank] for rank in (1, 2, 3, 4)] == [("b0006", 2), ("b0008", 2), ("b0000", 1), ("b0001", 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "user_id" not in plan


def test_restaurants_of_one_town_meet_by_more_words(spark, monkeypatch):
    # Made-up restaurants that share town, state and postal code; every tenth is listed twice.
    sets = [[f"name{i % 50}", f"street{i % 41}", f"no{i % 97}", "new", "town", "ne", "55299"] for i in range(1500)]
    sets += [[*words[:3], "newtown", *words[4:]] for words in sets[::10]]
    rows = sorted({" ".join(sorted(words)): sorted(words) for words in sets}.items())
    exact = {
        (a, b)
        for i, (a, one) in enumerate(rows)
        for b, other in rows[i + 1 :]
        if 100 * len({*one} & {*other}) >= 75 * len({*one} | {*other})
    }
    monkeypatch.setattr(duplicates, "CROWD", 10)
    compared = []
    written = duplicates._written
    monkeypatch.setattr(duplicates, "_written", lambda df: compared.append(written(df)) or compared[-1])
    found = duplicates.similar_word_sets(spark.createDataFrame(rows, "key string, words array<string>"), 75)
    assert {(r.a, r.b) for r in found.collect()} == exact
    groups = [df.where(f"members > {duplicates.CROWD}").count() for df in compared if "members" in df.columns]
    assert len(groups) > 1 and groups[-1] == 0


def test_words_of_a_divided_business_count_once(spark, monkeypatch):
    # Made-up reviews, most of them of one business.
    texts = [("hot", f"Good w{i % 7}") for i in range(60)] + [("b1", "good soup"), ("b1", None), ("b2", "Soup"), ("b2", "")]
    reviews_ = spark.createDataFrame(texts, "business_id string, text string")
    fact = spark.createDataFrame([("hot", 1), ("b1", 0), ("b2", 0)], "business_id string, success_class int")
    monkeypatch.setattr(reviews, "TEXTS", 8)
    found = reviews.words_by_success(reviews_, fact)
    rows = {r.word: (r.businesses, r.rate_successful, r.rate_other) for r in found.collect()}
    assert rows["good"] == (2, 1.0, 0.5) and rows["soup"] == (2, 0.0, 0.75) and rows["w"][0] == 1
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().toString()


def test_reputation_moves_numbers_instead_of_ids(spark, monkeypatch):
    tables = []
    stage = reviewers.stage
    monkeypatch.setattr(reviewers, "stage", lambda df, folder: tables.append(stage(df, folder)) or tables[-1])
    reviewers.reviewer_reputation(spark.createDataFrame(made_up_reviews(60), "user_id string, business_id string, stars int"))
    with_ids = [i for i, table in enumerate(tables) if any(kind == "string" for _, kind in table.dtypes)]
    assert with_ids == [0, 1, 2] and len(tables) > 5
