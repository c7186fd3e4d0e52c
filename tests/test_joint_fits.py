"""Fits made side by side against Spark's own, one by one."""

import random

import numpy as np
import pytest

from podium.operators.joint_fits import LinearFit, fit_jointly, held_out_accuracy
from podium.operators.models import linear_svc, logistic, reg_for_c

NAMES = ["a", "b"]


@pytest.fixture(scope="module")
def table(spark):
    draw = random.Random(5)
    rows = []
    for i in range(400):
        a, b = draw.gauss(0, 1), draw.gauss(50, 20)
        rows.append((a, b, int(a + b / 20 + draw.gauss(0, 0.7) > 3), i % 3))
    return spark.createDataFrame(rows, "a double, b double, y int, fold int").coalesce(2).cache()


def test_log_loss_as_spark_fits_it(table):
    weights = fit_jointly(table, NAMES, "y", "fold", [LinearFit("log", c, 1) for c in (0.1, 10.0)])
    part = table.where("fold != 1")
    for c, found in zip((0.1, 10.0), weights):
        model = logistic(NAMES, "y", reg=reg_for_c(c, part.count()), tol=1e-10).fit(part).stages[-1]
        assert np.allclose(found, [*model.coefficients, model.intercept], rtol=1e-3, atol=1e-4)


def test_hinge_loss_is_at_least_as_low(table):
    part = table.where("fold != 2").toPandas()
    x, y = np.column_stack([part[NAMES], np.ones(len(part))]), 2 * part.y - 1
    worth = lambda w: 5.0 * np.maximum(0, 1 - y * (x @ w)).sum() + 0.5 * (w[:2] ** 2).sum()
    found = fit_jointly(table, NAMES, "y", "fold", [LinearFit("hinge", 5.0, 2)])[0]
    model = linear_svc(NAMES, "y", reg_for_c(5.0, len(part))).fit(table.where("fold != 2")).stages[-1]
    assert worth(found) <= 1.005 * worth(np.array([*model.coefficients, model.intercept]))


def test_scaled_and_single_class_fits(spark, table):
    fits = [LinearFit("log", 1.0, k, scaled=True) for k in range(3)]
    weights = fit_jointly(table, NAMES, "y", "fold", fits)
    rows = table.toPandas()
    expected = [np.mean((rows[rows.fold == k][NAMES] @ w[:2] + w[2] > 0) == (rows[rows.fold == k].y == 1)) for k, w in enumerate(weights)]
    assert np.allclose(held_out_accuracy(table, NAMES, "y", "fold", fits, weights), expected) and min(expected) > 0.8
    same = table.selectExpr("a", "b", "1 as y", "fold")
    assert held_out_accuracy(same, NAMES, "y", "fold", fits, fit_jointly(same, NAMES, "y", "fold", fits)) == [1.0] * 3
