"""The review summary against a plain-Python computation on generated dirty rows.

One business holds a third of all rows, the skew the summary must absorb.
"""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from support import normalize
from venuelens.operators import reviews
from venuelens.schemas import REVIEW_SCHEMA

# Made-up review dates in the forms a review export delivers, valid and not.
DATE_FORMS = [
    "2014-02-28",
    "2015-12-31",
    " 2013-06-01",
    "2016-01-31 ",
    "2014-02-30",
    "0000-00-00",
    "13/07/2012",
    "2015/03/09",
    "2016",
    "",
    None,
]


def _day(text):
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def _brute_force(rows):
    out = {}
    for _, bid, _, stars, date, _, _ in rows:
        e = out.setdefault(bid, {"n": 0, "stars": [0] * 5, "days": []})
        e["n"] += 1
        if stars in (1, 2, 3, 4, 5):
            e["stars"][stars - 1] += 1
        d = _day(date)
        if d is not None:
            e["days"].append(d)
    result = []
    for bid, e in out.items():
        span = (max(e["days"]) - min(e["days"])).days if e["days"] else None
        result.append((bid, span, e["n"], *e["stars"]))
    return result


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_review_summary_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        bid = "hot" if i % 3 == 0 else f"b{rnd.randrange(200)}"
        stars = rnd.choice([1, 2, 3, 4, 5, 5, 4, 0, None])
        if rnd.random() < 0.7:
            date = (dt.date(2004, 10, 12) + dt.timedelta(days=rnd.randrange(4000))).isoformat()
        else:
            date = rnd.choice(DATE_FORMS)
        rows.append((f"r{i % 2900}", bid, f"u{rnd.randrange(50)}", stars, date, "made-up text", None))
    df = spark.createDataFrame(rows, REVIEW_SCHEMA).repartition(7)
    got = reviews.review_summary(df).collect()
    assert normalize(got) == normalize(_brute_force(rows))
