"""Train a model, save it under `<output>/models`, and score the dataset with it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clinlake.ml import cost, readmission, segments
from clinlake.queries.dataset import NOW, Dataset

# The last full year is held out for testing.
TEST_FROM = date(NOW.year - 1, 1, 1)


def predict_readmission(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each acute stay's 30-day readmission risk and log the ROC AUC on the test set."""
    data = Dataset(spark, data_dir)
    model_store = data.warehouse(output).model("readmission")
    return data.report(
        readmission.train_and_score, store=model_store, test_from=TEST_FROM
    )


def predict_encounter_cost(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each billed encounter's cost from clinical features and log the model and baseline test errors."""
    data = Dataset(spark, data_dir)
    return data.report(
        cost.train_and_score,
        store=data.warehouse(output).model("cost"),
        test_from=TEST_FROM,
    )


def segment_patients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each patient to one of six segments by age, utilization, disease burden and expenses."""
    data = Dataset(spark, data_dir)
    return data.report(
        segments.train_and_score, store=data.warehouse(output).model("segments")
    )
