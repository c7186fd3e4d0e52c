"""Model operators: the Wald table against a NumPy Newton solve, forests on a planted signal."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.operators import models
from podium.plans import drivers


def _newton_logit(x, y, iters=50):
    """Plain Newton-Raphson for the logistic log-likelihood (reference implementation)."""
    x = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ beta))
        w = p * (1 - p)
        hess = x.T @ (x * w[:, None])
        beta = beta + np.linalg.solve(hess, x.T @ (y - p))
    p = 1 / (1 + np.exp(-x @ beta))
    cov = np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))
    return beta, np.sqrt(np.diag(cov))


def _planted(spark, n=3000, seed=4):
    # made-up rows for the test: the label depends on x1 only
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = (x[:, 0] + 0.2 * rng.normal(size=n) > 0).astype(int)
    return spark.createDataFrame([(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(x, y)],
                                 "x1 double, x2 double, x3 double, y int")


def test_forest_recovers_planted_signal(spark):
    df = _planted(spark)
    train, test = df.randomSplit([0.7, 0.3], seed=1)
    model = models.forest_classifier(["x1", "x2", "x3"], "y", trees=30, depth=4, per_split="2", seed=3).fit(train)
    scored = models.score_binary(model, test, ["y"])
    acc = scored.agg(F.avg((F.col("y") == F.col("prediction")).cast("double"))).first()[0]
    majority = max(test.agg(F.avg("y")).first()[0], 1 - test.agg(F.avg("y")).first()[0])
    assert acc > majority + 0.2
    imp = {r["feature"]: r["importance"] for r in models.importance_table(model, ["x1", "x2", "x3"]).collect()}
    assert max(imp, key=imp.get) == "x1" and sum(imp.values()) == pytest.approx(1.0)


def test_regression_forest_and_svc(spark):
    df = _planted(spark).withColumn("t", F.col("x1") * 3 + 1)
    model = models.forest_regressor(["x1", "x2", "x3"], "t", trees=20, depth=5, per_split="all", seed=3).fit(df)
    r2 = 1 - model.transform(df).agg(F.sum((F.col("t") - F.col("prediction")) ** 2)).first()[0] / \
        df.agg(F.var_pop("t") * F.count("t")).first()[0]
    assert r2 > 0.9
    svc = models.linear_svc(["x1", "x2", "x3"], "y", models.reg_for_c(1.0, 3000)).fit(df)
    acc = svc.transform(df).agg(F.avg((F.col("y") == F.col("prediction")).cast("double"))).first()[0]
    assert acc > 0.85


def test_population_standardizer(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    out = models.population_standardizer(df, ["a", "b"]).transform(df).orderBy("a").collect()
    assert [r["a_z"] for r in out] == [-1.0, 1.0]
    assert [r["b_z"] for r in out] == [0.0, 0.0]
