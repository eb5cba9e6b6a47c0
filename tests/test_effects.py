"""Effects of attributes on small invented tables, compared with plain Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

import pytest

from venuelens.operators import effects

COLUMNS = "business_id string, zipcode string, pricerange int, success_class int, a int, b int, c int"
FLAGS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def odd_rows():
    """Rows with repeats, and nulls in ids, postal codes, price ranges and flags."""
    rows = []
    for i in range(60):
        area = [None, "00601", "00602", "00603"][i % 4]
        flags = [None if i % 11 == k else (i * 7 + k * i // 3) % 2 for k in range(3)]
        rows.append((None if i % 13 == 0 else f"b{i % 50}", area, None if i % 5 == 0 else i % 2, int(i % 3 == 0), *flags))
    return [*rows, *rows[:9], ("alone", "00604", 1, 1, 1, 0, 0)]


def drawn(replicate: int, key: str | None) -> int:
    text = ":".join(["11", str(replicate), *([] if key is None else [key])])
    u = int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32
    k, chance = 0, math.exp(-1)
    while u >= chance:
        k += 1
        chance += math.exp(-1) / math.factorial(k)
    return k


def effect_within_areas(rows, flag: int, weigh) -> float | None:
    areas = defaultdict(lambda: [0, 0, 0, 0])
    for row in rows:
        having, w = row[4 + flag] == 1, weigh(row[0])
        areas[row[1]][having] += w
        areas[row[1]][2 + having] += w * row[3]
    parts = [(n1 * n0 / (n1 + n0), s1 / n1 - s0 / n0) for n0, n1, s0, s1 in areas.values() if n0 and n1]
    return sum(w * d for w, d in parts) / sum(w for w, _ in parts) if parts else None


def test_intervals_of_odd_rows(spark, odd_rows):
    got = {r["flag"]: r for r in effects.effect_intervals(spark.createDataFrame(odd_rows, COLUMNS), 20, FLAGS).collect()}
    assert sorted(got) == FLAGS
    for i, flag in enumerate(FLAGS):
        again = [effect_within_areas(odd_rows, i, lambda key, r=r: drawn(r, key)) for r in range(1, 21)]
        again = sorted(x for x in again if x is not None)
        assert got[flag]["effect"] == pytest.approx(effect_within_areas(odd_rows, i, lambda key: 1))
        assert got[flag]["resamples"] == len(again)
        low = 0.025 * (len(again) - 1)
        assert got[flag]["low"] == pytest.approx(again[0] + (again[1] - again[0]) * low)
        assert got[flag]["high"] == pytest.approx(again[-1] - (again[-1] - again[-2]) * low)


def test_weights_at_the_ends_of_the_digest_range(spark):
    draws = ["00000000", "5e2d58d8f", "5e2d58d9", "bc5ab1b1", "bc5ab1b2", "ffffffff"]
    rows = spark.createDataFrame([(i, x.ljust(32, "0")) for i, x in enumerate(draws)], "i int, draw string")
    weights = rows.select("i", effects.resampling_weight(rows["draw"]).alias("w")).orderBy("i").collect()
    assert [r["w"] for r in weights] == [0, 0, 1, 1, 2, 12]


def test_resampling_hashes_a_row_twice_at_most(spark, odd_rows):
    """Once to leave out rows that count zero times, once for how often the others count."""
    intervals = effects.effect_intervals(spark.createDataFrame(odd_rows, COLUMNS), 20, FLAGS)
    plan = intervals._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("md5(") <= 2


def test_most_similar_businesses_of_odd_rows(spark, odd_rows, monkeypatch):
    """The same however many parts a postal code is dealt out in."""
    rows = spark.createDataFrame(odd_rows, COLUMNS)
    for size in (1, 3, 100):
        monkeypatch.setattr(effects, "CELLS_A_PART", size)
        monkeypatch.setattr(effects, "CELLS_A_TASK", size)
        got = {r["flag"]: r for r in effects.matched_flag_effect(rows, FLAGS).collect()}
        assert sorted(got) == FLAGS
        for i, flag in enumerate(FLAGS):
            gains, unmatched = [], 0
            for row in (x for x in odd_rows if x[4 + i] == 1):
                nearby = [x for x in odd_rows if x[1:3] == row[1:3] and x[4 + i] != 1]
                apart = [sum((a == 1) != (b == 1) for a, b in zip(x[4:], row[4:])) for x in nearby]
                matches = [x[3] for x, d in zip(nearby, apart) if d == min(apart)]
                unmatched += not matches
                gains += [row[3] - sum(matches) / len(matches)] if matches else []
            assert (got[flag]["matched"], got[flag]["unmatched"]) == (len(gains), unmatched)
            assert got[flag]["effect"] == pytest.approx(sum(gains) / len(gains))


def test_matching_of_no_rows(spark):
    got = effects.matched_flag_effect(spark.createDataFrame([], COLUMNS), FLAGS).collect()
    assert sorted(map(tuple, got)) == [(flag, 0, 0, None) for flag in FLAGS]


def test_a_postal_code_with_many_combinations_is_compared_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(effects, "CELLS_A_PART", 8)
    monkeypatch.setattr(effects, "CELLS_A_TASK", 8)
    flags = [f"f{i}" for i in range(6)]
    one_area = spark.range(64).selectExpr(
        "'00601' AS zipcode", "1 AS pricerange", "CAST(id % 2 AS INT) AS success_class",
        *[f"CAST(shiftright(id, {i}) % 2 AS INT) AS {flag}" for i, flag in enumerate(flags)],
    )
    matched = effects.matched_flag_effect(one_area, flags)
    plan = matched._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ShuffledHashJoin \[nearby#\d+, part#\d+L\]", plan)
    assert len(re.findall(r"hashpartitioning\(nearby#\d+, part#\d+L, 10\), REPARTITION_BY_NUM", plan)) == 2
    assert {(r["matched"], r["unmatched"]) for r in matched.collect()} == {(32, 0)}
