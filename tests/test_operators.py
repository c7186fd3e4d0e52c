"""Operators on small hand-built rows: hand-computed cases and brute-force checks."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from podium.functions import scalars
from podium.operators import cleaning, evaluate, ordering, profile, windows
from podium.operators.models import keyed_split


def test_rounding_and_band(spark):
    df = spark.createDataFrame([(14.5,), (15.5,), (19.4,), (19.5,)], "x double")
    rows = df.select(
        scalars.round_half_even("x").alias("e"), scalars.round_half_up("x").alias("u"),
        scalars.in_band(scalars.round_half_even("x")).alias("b"),
    ).collect()
    assert [r["e"] for r in rows] == [14, 16, 19, 20]
    assert [r["u"] for r in rows] == [15, 16, 19, 20]
    assert [r["b"] for r in rows] == [0, 1, 1, 0]


def test_flag_label_and_names(spark):
    df = spark.createDataFrame([(0, "Ann ", "Lee"), (1, None, "X"), (None, "A", "B")], "f int, a string, b string")
    rows = df.select(scalars.flag_label("f").alias("l"), scalars.join_names("a", "b").alias("n")).collect()
    assert [r["l"] for r in rows] == ["No", "yes", "yes"]
    assert [r["n"] for r in rows] == ["Ann Lee", None, "AB"]


def test_impute_group_mean(spark):
    df = spark.createDataFrame([(1, 100), (1, None), (1, 200), (2, None)], "race int, d long")
    got = sorted(cleaning.impute_group_mean(df, "d", ["race"]).collect(), key=lambda r: (r[0], r[1] is None, r[1]))
    assert [(r[0], r[1]) for r in got] == [(1, 100.0), (1, 150.0), (1, 200.0), (2, None)]


def test_lags_with_default_and_flags(spark):
    df = spark.createDataFrame([
        (1, datetime.date(2010, 3, 28), 2), (1, datetime.date(2010, 4, 4), 999), (1, datetime.date(2010, 11, 14), 1),
    ], "d int, day date, fin int")
    lagged = windows.previous_rows(df, {"fin": "fin"}, ["d"], ["day"], n=2, name="{col}RM{k}", default=999)
    flagged = windows.previous_flags(lagged, "fin", ["d"], ["day"], equals=2, n=1, name="secRM{k}")
    rows = flagged.orderBy("day").collect()
    assert [r["finRM1"] for r in rows] == [999, 2, 999]
    assert [r["finRM2"] for r in rows] == [999, 999, 2]
    assert [r["secRM1"] for r in rows] == [0, 1, 0]


def test_season_lags_step_over_rows(spark):
    df = spark.createDataFrame([(7, 1990, 1.0), (7, 1991, 2.0), (7, 1995, 3.0)], "team int, year int, v double")
    rows = windows.previous_rows(df, {"v": "v"}, ["team"], ["year"], n=2, name="lag{k}").orderBy("year").collect()
    assert [r["lag1"] for r in rows] == [None, 1.0, 2.0]
    assert [r["lag2"] for r in rows] == [None, None, 1.0]


def test_minmax_guarded_and_unguarded(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 4.0), (1, 6.0), (1, None), (2, 3.0), (2, 3.0), (2, None)], "g int, x double")
    zero = windows.minmax_by_group(df, ["x"], ["g"], constant="zero").orderBy("g", F.col("x").asc_nulls_last())
    null = windows.minmax_by_group(df, ["x"], ["g"], constant="null").where("g = 2")
    got = [(r["g"], r["x"]) for r in zero.collect()]
    assert got[:4] == [(1, 0.0), (1, 0.5), (1, 1.0), (1, None)]
    assert [x for _, x in got[4:]] == [0.0, 0.0, 0.0]
    assert [r["x"] for r in null.collect()] == [None, None, None]


def test_histogram_last_bin_closed_and_constant(spark):
    df = spark.createDataFrame([(float(i),) for i in range(11)], "value double").withColumn("feature", F.lit("x"))
    rows = profile.histogram(df, 10).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [1] * 9 + [2]
    const = spark.createDataFrame([(3.0,), (3.0,)], "value double").withColumn("feature", F.lit("c"))
    rows = profile.histogram(const, 10).orderBy("bin").collect()
    assert rows[0]["bin_lo"] == 2.5 and rows[-1]["bin_hi"] == 3.5 and sum(r["n"] for r in rows) == 2


def test_classification_hand_case(spark):
    df = spark.createDataFrame(list(zip([1, 1, 0, 0, 0], [1, 0, 1, 0, 0])), "y int, p int")
    s = evaluate.classification_summary(df, "y", "p").first()
    assert s["accuracy"] == pytest.approx(0.6)
    assert s["precision"] == pytest.approx(0.5) and s["recall"] == pytest.approx(0.5) and s["f1"] == pytest.approx(0.5)
    assert s["balanced_accuracy"] == pytest.approx(7 / 12)
    w = evaluate.weighted_metrics(df, "y", "p").first()
    assert w["weighted_fpr"] == pytest.approx(13 / 30)


def test_auc_hand_case_and_brute_force(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.8), (1, 0.8), (0, 0.1)], "y int, s double")
    assert evaluate.roc_auc(df, "y", "s").first()["auc"] == pytest.approx(0.875)
    rng = random.Random(5)
    rows = [(rng.randint(0, 1), float(rng.randint(0, 30))) for _ in range(400)]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    big = spark.createDataFrame(rows, "y int, s double").repartition(5)
    assert evaluate.roc_auc(big, "y", "s", buckets=7).first()["auc"] == pytest.approx(brute)
    approx = evaluate.binned_roc_auc(big, "y", "s").first()["auc"]
    assert abs(approx - brute) <= 0.02 * brute


def test_roc_curve_brute_force(spark):
    rng = random.Random(9)
    rows = [(rng.randint(0, 1), float(rng.randint(0, 12))) for _ in range(300)]
    df = spark.createDataFrame(rows, "y int, s double").repartition(4)
    got = {r["threshold"]: (r["fpr"], r["tpr"]) for r in evaluate.roc_curve(df, "y", "s", buckets=5).collect()}
    P = sum(y for y, _ in rows)
    N = len(rows) - P
    for t in {s for _, s in rows}:
        tp = sum(1 for y, s in rows if y == 1 and s >= t)
        fp = sum(1 for y, s in rows if y == 0 and s >= t)
        assert got[t] == (pytest.approx(fp / N), pytest.approx(tp / P))
    assert got[None] == (0.0, 0.0)


def test_regression_hand_case(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "y double, p double")
    r = evaluate.regression_metrics(df, "y", "p").first()
    assert (r["mse"], r["mae"], r["r2"]) == (pytest.approx(4 / 3), pytest.approx(2 / 3), pytest.approx(-1.0))


def test_contiguous_folds_and_row_index(spark):
    rows = [(y, c) for y in range(1950, 1990) for c in range(random.Random(y).randint(1, 6))]
    df = spark.createDataFrame(rows, "year int, cid int").repartition(6)
    folded = ordering.contiguous_folds(df, ["year", "cid"], k=5).collect()
    ordered = sorted(folded, key=lambda r: (r["year"], r["cid"]))
    n = len(rows)
    q, r = divmod(n, 5)
    sizes = [q + 1] * r + [q] * (5 - r)
    expected = [f for f, size in enumerate(sizes) for _ in range(size)]
    assert [x["fold"] for x in ordered] == expected


def test_running_totals_brute_force(spark):
    rng = random.Random(1)
    rows = [(float(rng.randint(0, 50)), rng.randint(0, 3)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k double, v int").repartition(4)
    got = ordering.running_totals(df, "k", ["v"], descending=False, buckets=6).collect()
    for r in got:
        assert r["cum_v"] == sum(v for k, v in rows if k <= r["k"])


def test_keyed_split_ignores_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "resultId")
    a = {r["resultId"]: r["split"] for r in keyed_split(df.repartition(3), ["resultId"], 2018).collect()}
    b = {r["resultId"]: r["split"] for r in keyed_split(df.repartition(11), ["resultId"], 2018).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "train") / len(a)
    assert 0.75 < share < 0.85


def test_correlation_and_describe(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, None)], "a double, b double, c double")
    corr = {(r["a"], r["b"]): (r["n"], r["r"]) for r in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert corr[("a", "c")] == (2, None)
    assert -1 <= corr[("a", "b")][1] <= 1
    desc = {r["column"]: r for r in profile.describe_columns(df, ["a", "c"]).collect()}
    assert desc["c"]["n"] == 2 and desc["c"]["stddev"] == 0.0
    one = spark.createDataFrame([(1.0,)], "a double")
    assert profile.describe_columns(one, ["a"]).first()["stddev"] is None


def test_box_stats_interpolated(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]], "value double").withColumn("g", F.lit(1))
    r = profile.box_stats(df, ["g"]).first()
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert (r["whisker_lo"], r["whisker_hi"], r["n_outliers"]) == (1.0, 4.0, 1)


def test_sequence_lags_split_hot_key(spark):
    rng = random.Random(11)
    # one key holds most rows, so its rows span many ranges, some shorter than the lag depth
    rows = [(0 if rng.random() < 0.7 else rng.randint(1, 9), i, rng.randint(1, 30)) for i in range(600)]
    df = spark.createDataFrame(rows, "k int, t int, v int")
    got = ordering.sequence_lags(df, "k", F.floor(F.col("t") / 7), ["t"], ["v"], n=3, name="{col}_{k}", default=-1)
    assert got.count() == len(rows)
    by_key = {}
    for k, t, v in sorted(rows):
        by_key.setdefault(k, []).append((t, v))
    expected = {}
    for k, seq in by_key.items():
        for i, (t, v) in enumerate(seq):
            expected[(k, t)] = tuple(seq[i - j][1] if i - j >= 0 else -1 for j in (1, 2, 3))
    for r in got.collect():
        assert (r["v_1"], r["v_2"], r["v_3"]) == expected[(r["k"], r["t"])]


def test_correlations_do_not_multiply_the_rows(spark):
    # Each task passes on one row, whatever the number of columns; far from 0 the digits hold.
    cols = [f"c{i}" for i in range(6)]
    rows = spark.range(0, 3000, 1, 3).select(*[F.when(F.col("id") % (i + 2) != 0, 1e6 + F.col("id") % (7 + i)).alias(c) for i, c in enumerate(cols)], F.lit(0.1).alias("same"))
    found = profile.correlation_matrix(rows, [*cols, "same"])
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
    expected = rows.toPandas().corr()
    for r in found.collect():
        assert r["r"] is None if r["b"] == "same" else r["r"] == pytest.approx(expected.loc[r["a"], r["b"]], abs=1e-9)
