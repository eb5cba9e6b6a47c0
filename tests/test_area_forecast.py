"""Every postal area gets a forecast, which beats the mean share of success."""

from __future__ import annotations

import statistics

import pytest

from support import data_dir
from venuelens.plans import modeling


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_forecast_covers_every_area(spark, dataset):
    rows = modeling.forecast_area_success(spark, data_dir(dataset)).collect()
    known = [r for r in rows if r.success_avg is not None]
    assert len({r.zipcode for r in rows}) == len(rows) > len(known) > 0
    assert all(0 <= r.predicted <= 1 for r in rows)
    error = statistics.fmean((r.predicted - r.success_avg) ** 2 for r in known)
    assert error <= statistics.pvariance([r.success_avg for r in known]) + 1e-6
