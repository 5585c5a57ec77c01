"""Warming trends and forecast errors against plain Python over small made-up series."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from stratus.operators.climate import station_trend
from stratus.operators.forecast import forecast_skill_report

SCHEMA = "station string, date date, month int, day int, TMAX double"


def pivot(spark, rows):
    return spark.createDataFrame([(s, d, d.month, d.day, t) for s, d, t in rows], SCHEMA)


def test_trend(spark):
    rng = random.Random(5)
    series = [(dt.date(y, 7, d), 20 + 0.05 * (y - 1990) + rng.gauss(0, 1)) for y in range(1990, 2010) for d in (1, 2, 3)]
    rows = [("A", d, t) for d, t in series] + [("A", dt.date(2011, 7, 1), 99.0), ("A", dt.date(2012, 7, 1), None)]
    rows += [("one", dt.date(2000, 1, 1), 5.0), ("two", dt.date(2000, 1, 1), 5.0), ("two", dt.date(2001, 1, 1), 6.0)]
    found = {r.station: r for r in station_trend(pivot(spark, rows)).collect()}

    means = {k: fmean(t for d, t in series if d.day == k) for k in (1, 2, 3)}
    x = np.array([d.toordinal() / 3652.5 for d, _ in series])
    y = np.array([t - means[d.day] for d, t in series])
    (slope, _), covariance = np.polyfit(x - x.mean(), y, 1, cov=True)
    assert found["A"].days == 60
    assert found["A"].trend_per_decade == pytest.approx(slope)
    assert found["A"].std_error == pytest.approx(covariance[0, 0] ** 0.5)
    assert tuple(found["one"]) == ("one", 1, None, None)
    assert found["two"].trend_per_decade == pytest.approx(3652.5 / 366) and found["two"].std_error is None


def test_skill(spark):
    rng, cutoff = random.Random(7), dt.date(2014, 1, 1)
    tmax = {dt.date(y, 3, d): rng.uniform(0, 20) for y in range(2010, 2016) for d in range(1, 12) if rng.random() < 0.9}
    tmax |= {dt.date(2014, 3, 20): 5.0, dt.date(2014, 3, 21): 6.0}
    found = {r.lead_days: r for r in forecast_skill_report(pivot(spark, [("A", d, t) for d, t in tmax.items()]), cutoff).collect()}

    training = {d: t for d, t in tmax.items() if d < cutoff}
    by_day = defaultdict(list)
    for d, t in training.items():
        by_day[d.month, d.day].append(t)
    mean = {k: fmean(v) for k, v in by_day.items()}
    off = {d: t - mean[d.month, d.day] for d, t in training.items()}
    pairs = [(a, off[d + dt.timedelta(1)]) for d, a in off.items() if d + dt.timedelta(1) in off]
    phi = min(max(sum(a * b for a, b in pairs) / sum(a * a for a, _ in pairs), 0), 0.99)
    for lead in range(1, 8):
        errors = []
        for d, t in tmax.items():
            target = d + dt.timedelta(lead)
            usual = mean.get((target.month, target.day))
            if d >= cutoff and target in tmax and usual is not None:
                departure = t - mean.get((d.month, d.day), t)
                errors.append([abs(tmax[target] - f) for f in (usual + phi**lead * departure, usual, t)])
        assert found[lead].cases == len(errors)
        assert tuple(found[lead])[3:] == pytest.approx(tuple(map(fmean, zip(*errors))))
