"""Property tests on generated small tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from podium.operators import profile, windows
from podium.operators.models import keyed_split

values = st.lists(
    st.tuples(st.integers(1, 4), st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False))),
    min_size=1, max_size=40,
)
FEW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FEW
@given(rows=values)
def test_group_scaling_stays_in_unit_interval(spark, rows):
    df = spark.createDataFrame(rows, "g int, x double")
    scaled = windows.minmax_by_group(df, ["x"], ["g"], constant="zero").collect()
    assert len(scaled) == len(rows)
    assert all(r["x"] is None or -1e-12 <= r["x"] <= 1 + 1e-12 for r in scaled)


@FEW
@given(rows=values, bins=st.integers(1, 12))
def test_histogram_counts_every_value_once(spark, rows, bins):
    df = spark.createDataFrame(rows, "g int, value double").withColumn("feature", F.lit("x"))
    hist = profile.histogram(df, bins).collect()
    present = sum(1 for _, v in rows if v is not None)
    if present:
        assert len(hist) == bins
    assert sum(r["n"] for r in hist) == present


@FEW
@given(ids=st.sets(st.integers(0, 10**9), min_size=1, max_size=60), seed=st.integers(0, 10**6))
def test_keyed_split_is_disjoint_and_complete(spark, ids, seed):
    df = spark.createDataFrame([(i,) for i in ids], "resultId long")
    tagged = keyed_split(df, ["resultId"], seed).collect()
    assert sorted(r["resultId"] for r in tagged) == sorted(ids)
    assert {r["split"] for r in tagged} <= {"train", "test"}
