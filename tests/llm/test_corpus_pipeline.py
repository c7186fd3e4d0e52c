"""The stages of the corpus pipeline, each on what the one before it kept."""

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_the_columns_and_clean_documents(spark):
    root = data_dir("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns and 0.8 * count < docs.count() <= count, name


def test_the_pipeline_gives_training_sequences(spark):
    found = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert found.where("length > 1024 or length(ids) != 4 * length").count() == 0 < found.count()
