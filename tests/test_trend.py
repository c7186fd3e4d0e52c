"""The residual trend against a plain version that compares every row with every other."""

import random

import numpy as np
import pytest

from podium.operators.trend import residual_trend


def plainly(p, y):
    slope = 0.0 if len(set(p)) < 2 else np.polyfit(p, y, 1)[0]
    e = y - (y.mean() + slope * (p - p.mean()))
    robust = np.ones(len(p))
    for _ in range(4):
        trend = np.zeros(len(p))
        for i, x in enumerate(p):
            d = np.abs(p - x)
            h = np.sort(d)[max(1, 2 * len(p) // 3) - 1]
            w = robust * (np.where(d <= h, (1 - np.minimum(d / h, 1) ** 3) ** 3, 0) if h else d == 0)
            if len(set(p[w > 0])) == 1:
                trend[i] = (w @ e) / w.sum()
            else:
                a = np.stack([np.ones(len(p)), p - x], axis=1) * np.sqrt(w)[:, None]
                trend[i] = np.linalg.lstsq(a, e * np.sqrt(w), rcond=None)[0][0]
        r = np.abs(e - trend)
        s = np.median(r)
        if s == 0:
            break
        robust = np.where(r < 6 * s, (1 - np.minimum(r / (6 * s), 1) ** 2) ** 2, 0)
    return {x: (int((p == x).sum()), e[p == x].mean(), t) for x, t in zip(p, trend)}


@pytest.mark.parametrize("case", ["spread", "ties", "one point", "two rows"])
def test_trend_equals_the_plain_version(spark, case):
    draw = random.Random(5)
    p = {
        "spread": [draw.random() * 20 for _ in range(70)], "ties": [draw.choice([1, 2, 2, 2, 3, 7.25, 9]) for _ in range(90)],
        "one point": [4.0] * 5, "two rows": [1.0, 2.0],
    }[case]
    y = [np.sin(x) * 3 + draw.gauss(0, 1) + (40 if i % 17 == 3 else 0) for i, x in enumerate(p)]
    rows = [(float(a), float(b)) for a, b in zip(p, y)] + [(None, 1.0), (1.0, None)]
    for parts in (1, 5):
        found = residual_trend(spark.createDataFrame(rows, "p double, y double").repartition(parts), "y", "p").collect()
        expected = plainly(np.array(p, float), np.array(y))
        assert len(found) == len(expected)
        for r in found:
            assert (r["n_rows"], r["mean_residual"], r["trend"]) == pytest.approx(expected[r["predicted"]], abs=1e-7)


def test_no_rows_have_no_trend(spark):
    assert residual_trend(spark.createDataFrame([], "p double, y double"), "y", "p").collect() == []
