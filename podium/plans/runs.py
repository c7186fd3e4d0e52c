"""The model run archive job: fit the title and second-place models, keep each
model with its metric and weight tables, and read the archived metrics back
as one table for comparing runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.plans import drivers, second_place, teams, titles
from podium.sources.archive import load_table, save_run
from podium.sources.zones import output_root


def archive_runs(root_dir: str, runs: dict[str, tuple]) -> DataFrame:
    """Save each (model, tables) run under ``root_dir``; return the archived metrics of all runs."""
    spark = SparkSession.getActiveSession()
    metrics = []
    for name, (model, tables) in runs.items():
        save_run(root_dir, name, model, tables)
        if "metrics" in tables:
            metrics.append(load_table(spark, root_dir, name, "metrics"))
    out = metrics[0]
    for m in metrics[1:]:
        out = out.unionByName(m)
    return out.select("run", "metric", "split", F.col("value").cast("double"))


def run_model_run_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit the title prediction and second-place inference models and archive both."""
    title = titles.championship_prediction(teams.features_of(spark, root))
    second = second_place.second_place_inference(drivers.features_of(spark, root))
    title_tables = dict(title.tables, importance=title.tables["coefficients"])
    second_tables = dict(second.tables, importance=second.tables["coefficients"])
    return archive_runs(output_root(spark, out) + "/archive", {
        "title_prediction": (title.model, title_tables),
        "second_place_inference": (second.model, second_tables),
    })
