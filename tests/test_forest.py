"""Forests: the same for any layout of the rows, exact on simple tables, and kept on disk as they are."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from podium.operators.models import forest_classifier, forest_regressor


@pytest.fixture(scope="module")
def rows(spark):
    # made-up rows for the test: the class follows from a and b, c says nothing
    random = np.random.default_rng(5)
    values = random.integers(0, 10, (2000, 3))
    return spark.createDataFrame([(i, *map(float, v), int(v[0] > 4) + int(v[1] > 6)) for i, v in enumerate(values)], "id long, a double, b double, c double, kind int").cache()


def test_parts_and_order_of_the_rows_do_not_matter(rows):
    def fitted(df):
        model = forest_classifier(["a", "b", "c"], "kind", 8, 3, "2", 1, ["id"]).fit(df)
        return [tuple(r["probability"]) for r in model.transform(rows).orderBy("id").select("probability").collect()]

    assert fitted(rows.repartition(2)) == fitted(rows.repartition(7, "c").sortWithinPartitions(F.desc("a")))


def test_a_kept_classifier_scores_as_before(rows, out_dir):
    model = forest_classifier(["a", "b", "c"], "kind", 20, 4, "all", 1, ["id"]).fit(rows)
    model.write().overwrite().save(out_dir + "/model")
    first, second = (m.transform(rows).orderBy("id").select("kind", "prediction", "probability").collect() for m in (model, PipelineModel.load(out_dir + "/model")))
    assert first == second and all(r["kind"] == r["prediction"] for r in first)
    a, b, c = model.stages[-1].featureImportances.toArray()
    assert a > 0.3 and b > 0.3 and c < 0.01 and a + b + c == pytest.approx(1)


def test_numbers_are_means_of_drawn_rows(rows):
    model = forest_regressor(["a", "b"], "kind", 50, 2, "all", 1, ["id"]).fit(rows)
    means = {tuple(r[:2]): r[2] for r in model.transform(rows).groupBy(F.col("a") > 4, F.col("b") > 6).agg(F.avg("prediction")).collect()}
    assert means == pytest.approx({(False, False): 0, (True, False): 1, (False, True): 1, (True, True): 2}, abs=1e-9)
