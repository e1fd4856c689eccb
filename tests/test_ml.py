"""Tests for ML model holdout accuracy, reproducibility, persistence and temporal data leakage."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from clinlake.ml import cost, readmission, segments
from clinlake.models.declarations import evaluate, get_input_tables
from clinlake.plans import catalog
from clinlake.plans.warehouse import Warehouse
from clinlake.queries import learning
from clinlake.queries.dataset import Dataset
from tests import samples
from tests.compare import assert_same_rows, index_by_key, run_reference_query, to_dicts
from tests.samples import make_claim, make_concept, load, ref, make_resource, make_encounter

QUERIES = [learning.predict_readmission, learning.predict_encounter_cost, learning.segment_patients]


@pytest.fixture(scope="module")
def large_sample(data_root):
    return str(data_root / "sf0.1")


def score_with_saved_model(spark, data_dir, output_dir, model_name, model_module):
    """Score the dataset using only the saved model, without retraining."""
    return Dataset(spark, data_dir).report(model_module.score, store=Warehouse(spark, str(output_dir)).model(model_name))


def test_readmission_model_meets_holdout_auc_threshold(spark, large_sample, tmp_path):
    predictions_df = learning.predict_readmission(spark, large_sample, str(tmp_path))
    predictions = index_by_key(predictions_df, "encounter_id")
    stays = [
        row
        for row in to_dicts(run_reference_query("acute_readmissions", large_sample))
        if row["discharged_at"].date() < date(2026, 11, 1)
    ]
    assert {key: (row["readmitted"], row["split"]) for key, row in predictions.items()} == {
        stay["encounter_id"]: (stay["readmitted"], "test" if stay["discharged_at"].year == 2026 else "train")
        for stay in stays
    }
    assert all(0 <= row["risk"] <= 1 for row in predictions.values())

    positive_scores, negative_scores = (
        np.array([row["risk"] for row in predictions.values() if row["split"] == "test" and row["readmitted"] == label])
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.75
    assert readmission.area_under_roc(predictions_df.where("split = 'test'")) == pytest.approx(auc)

    rescored = index_by_key(score_with_saved_model(spark, large_sample, tmp_path, "readmission", readmission), "encounter_id")
    assert all(rescored[key]["risk"] == row["risk"] for key, row in predictions.items())


def test_readmission_features_do_not_leak_post_discharge_data(spark):
    def make_condition(code, onset):
        return make_resource("Condition", code + onset, subject=ref("p"), code=make_concept(code), onsetDateTime=onset)

    def compute_label_and_features(*resources):
        tables = catalog.derive_tables(samples.raw(spark, load(1, *resources)), get_input_tables(readmission.stay_features))
        row = index_by_key(evaluate(readmission.stay_features, tables.get), "encounter_id")["stay"]
        return row["readmitted"], {name: row[name] for name in readmission.FEATURES}

    pre_discharge = (
        make_encounter("long ago", "p", "2020-01-01", "2020-01-02", "emergency"),
        make_encounter("stay", "p", "2025-03-01", "2025-03-04", "inpatient"),
        make_condition("A", "2019-01-01"),
        make_condition("A", "2025-03-01"),
    )
    post_discharge = make_encounter("next", "p", "2025-03-04T00:00:01", None, "inpatient"), make_condition("B", "2025-03-05")
    label, features = compute_label_and_features(*pre_discharge)
    assert not label
    assert np.expm1([features["diagnoses"], features["stays"], features["stays_in_year"]]) == pytest.approx([1, 2, 1])
    assert compute_label_and_features(*pre_discharge, *post_discharge) == (True, features)


def test_cost_model_beats_median_baseline_on_holdout(spark, large_sample, tmp_path):
    predictions_df = learning.predict_encounter_cost(spark, large_sample, str(tmp_path))
    predictions_pdf = predictions_df.toPandas()
    billed_encounters = [row for row in to_dicts(run_reference_query("fct_encounters", large_sample)) if row["total_claim_cost"] >= 0.005]
    assert sorted(predictions_pdf.encounter_id) == sorted(row["encounter_id"] for row in billed_encounters)
    assert (predictions_pdf.predicted_cost >= 0).all()

    train_pdf, test_pdf = predictions_pdf[predictions_pdf.split == "train"], predictions_pdf[predictions_pdf.split == "test"]
    median_abs_error = (test_pdf.actual_cost - test_pdf.predicted_cost).abs().median()
    assert median_abs_error <= 0.5 * (test_pdf.actual_cost - train_pdf.actual_cost.median()).abs().median()

    rescored_df = score_with_saved_model(spark, large_sample, tmp_path, "cost", cost)
    assert predictions_df.select(*rescored_df.columns).exceptAll(rescored_df).isEmpty()


def test_cost_model_handles_rare_codes_and_long_stays(spark, tmp_path):
    def make_billed_encounter(resource_id, amount, end="2025-01-01", encounter_class="ambulatory"):
        return make_encounter(resource_id, resource_id, "2025-01-01", end, encounter_class), make_claim(resource_id, resource_id, "2025-01-01", amount)

    resources = [*make_billed_encounter("long", 23_000, "2025-02-15", "inpatient")]
    for nights in range(1, 9):
        resources += make_billed_encounter(f"stay {nights}", 500 + 500 * nights, f"2025-01-0{1 + nights}", "inpatient")
    for index, code in enumerate([*range(299), *range(300)]):
        procedure = make_resource("Procedure", str(index), encounter=ref(str(index)), code=make_concept(f"{code:03}"))
        resources += *make_billed_encounter(str(index), 900 if code == 299 else 100), procedure
    data_dir = samples.write_dataset(tmp_path, fhir_bundles=[load(1, *resources)])
    predictions = index_by_key(learning.predict_encounter_cost(spark, data_dir), "encounter_id")
    assert predictions["598"]["predicted_cost"] == pytest.approx(900, rel=0.05)
    assert predictions["long"]["predicted_cost"] == pytest.approx(23_000, rel=0.25)


def test_segments_have_low_inertia_and_match_saved_model(spark, large_sample, tmp_path):
    segments_df = learning.segment_patients(spark, large_sample, str(tmp_path))
    patients_pdf = segments_df.toPandas()
    assert len(patients_pdf) == len(run_reference_query("dim_patients", large_sample)["age"].drop_null())
    features = np.column_stack([patients_pdf.age, np.log1p(patients_pdf[["encounters", "conditions", "expenses"]])])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(patients_pdf.segment) == set(range(6))

    centroids = np.array([features[patients_pdf.segment == segment].mean(axis=0) for segment in range(6)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert squared_distances[np.arange(len(features)), patients_pdf.segment].sum() <= 0.35 * (features**2).sum()
    assert (squared_distances.argmin(axis=1) == patients_pdf.segment).mean() >= 0.95

    assert_same_rows(score_with_saved_model(spark, large_sample, tmp_path, "segments", segments), segments_df)


@pytest.mark.parametrize("query", QUERIES)
def test_training_is_deterministic_across_partition_settings(spark, sample, settings, query):
    def train_and_score():
        return {row[0]: row[-1] for row in query(spark, sample).collect()}

    baseline_scores = train_and_score()
    settings({"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.coalescePartitions.enabled": False})
    assert train_and_score() == baseline_scores


@pytest.mark.parametrize("year", [None, 2025, 2026])
@pytest.mark.parametrize("query", QUERIES)
def test_scoring_handles_insufficient_training_data(spark, tmp_path, query, year):
    day = f"{year}-05-01"
    patient = make_resource("Patient", "p", birthDate=day)
    resources = patient, make_encounter("v", "p", day, day, "emergency"), make_claim("c", "p", day, 80)
    rows = query(spark, samples.write_dataset(tmp_path, fhir_bundles=[load(1, *resources)] if year else [])).collect()
    assert len(rows) == (1 if year else 0)
    assert all(0 <= row[-1] <= 80 for row in rows)
    if query is learning.predict_encounter_cost and year == 2026:
        assert rows[0].predicted_cost == 0
