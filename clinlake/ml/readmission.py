"""Predict 30-day readmission risk for acute stays using logistic regression."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    exp,
    greatest,
    inline,
    isnull,
    lit,
    log1p,
    struct,
    to_date,
    when,
)

from clinlake.analytics.outcomes import acute_readmissions, acute_stays
from clinlake.functions import clock
from clinlake.ml.stored import StoredModel
from clinlake.models.declarations import reads
from clinlake.operators.columns import project
from clinlake.operators.joins import lookup_join, union_all
from clinlake.operators.ordered import with_running_totals
from clinlake.sources.scratch import materialize
from clinlake.sources.tables import Table

log = logging.getLogger(__name__)

FEATURES = (
    "age",
    "age_unknown",
    "age_implausible",
    "inpatient",
    "length_of_stay",
    "diagnoses",
    "stays",
    "stays_in_year",
    "stays_in_month",
)
# Allow two months for a readmission to occur and its record to arrive.
FOLLOW_UP_PERIOD = timedelta(days=61)

_LOOKBACK_DAYS = {"discharge": 0, "month": 30, "year": 365}
_PLAUSIBLE_AGE_RANGE = 0, 110


def _compute_history_features(
    discharges: DataFrame, encounters: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Count the patient's stays and distinct diagnoses as of each `_LOOKBACK_DAYS` offset before each discharge.

    Cutoff timestamps are unioned with the events into one timeline, so running totals give point-in-time counts.
    """
    admissions = acute_stays(encounters).groupBy("patient", "start").count()
    grouped_conditions = conditions.dropna(subset=["patient", "code", "start"]).groupBy(
        "patient", "code"
    )
    diagnoses = grouped_conditions.agg(
        F.min("start").cast("timestamp_ntz").alias("start")
    )
    cutoff_structs = [
        struct(
            lit(name).alias("moment"),
            (col("discharged_at") - lit(timedelta(days=days))).alias("at"),
        )
        for name, days in _LOOKBACK_DAYS.items()
    ]
    cutoffs = discharges.select(
        "patient_id", "encounter_id", inline(array(*cutoff_structs))
    )
    events = [
        project(admissions, patient_id="patient", at="start", new_stays="count"),
        project(diagnoses, patient_id="patient", at="start", new_diagnoses=lit(1)),
        cutoffs,
    ]
    timeline = with_running_totals(
        union_all(events).fillna(0),
        ["patient_id"],
        ["at", asc_nulls_first("encounter_id")],
        stays=col("new_stays"),
        diagnoses=col("new_diagnoses"),
    )
    return (
        timeline.dropna(subset="encounter_id")
        .groupBy("encounter_id")
        .pivot("moment", list(_LOOKBACK_DAYS))
        .agg(F.max("stays").alias("stays"), F.max("diagnoses").alias("diagnoses"))
    )


def stay_features(
    stg_encounters: DataFrame, stg_conditions: DataFrame, stg_patients: DataFrame
) -> DataFrame:
    """Return completed acute stays with the `readmitted` label and `FEATURES` as of discharge, to avoid leakage."""
    discharges = materialize(
        acute_readmissions(stg_encounters).drop("next_encounter_id", "next_start"),
        "discharges",
    )
    stays = project(
        acute_stays(stg_encounters),
        encounter_id="id",
        start="start",
        encounter_class="encounterclass",
    )
    history = _compute_history_features(discharges, stg_encounters, stg_conditions)
    birthdates = project(stg_patients, patient_id="id", birthdate="birthdate")
    enriched_stays = lookup_join(
        discharges.join(stays, "encounter_id").join(history, "encounter_id"),
        birthdates,
        "patient_id",
    )
    age = clock.years_between("birthdate", "discharged_at")
    return project(
        enriched_stays,
        encounter_id="encounter_id",
        patient_id="patient_id",
        discharged_at="discharged_at",
        readmitted="readmitted",
        age=coalesce(age / 10, lit(0.0)),
        age_unknown=isnull(age).cast("double"),
        age_implausible=coalesce(~age.between(*_PLAUSIBLE_AGE_RANGE), lit(False)).cast(
            "double"
        ),
        inpatient=(col("encounter_class") == "inpatient").cast("double"),
        length_of_stay=log1p(
            greatest(clock.hours_between("start", "discharged_at") / 24, lit(0.0))
        ),
        diagnoses=log1p("discharge_diagnoses"),
        stays=log1p("discharge_stays"),
        stays_in_year=log1p(col("discharge_stays") - col("year_stays")),
        stays_in_month=log1p(col("discharge_stays") - col("month_stays")),
    )


@dataclass(frozen=True)
class ReadmissionModel(StoredModel):
    """Logistic regression model: the log odds of readmission are a weighted sum of `FEATURES`."""

    SCHEMA = "intercept double, weights map<string, double>"

    intercept: float
    weights: dict[str, float]

    @classmethod
    def train(cls, stays: DataFrame) -> ReadmissionModel:
        """Train on `stay_features` rows. If either class is missing, the model predicts 0.5 for every stay."""
        if stays.select("readmitted").distinct().count() < 2:
            return cls(0.0, {})
        train_df = project(
            stays,
            features=array_to_vector(array(*FEATURES)),
            label=col("readmitted").cast("double"),
        )
        model = LogisticRegression(family="binomial", regParam=0.01).fit(train_df)
        weights = {
            feature: round(float(weight), 4)
            for feature, weight in zip(FEATURES, model.coefficients)
        }
        return cls(round(model.intercept, 4), weights)

    def risk(self) -> Column:
        """Return the readmission probability for `stay_features` rows."""
        terms = (
            col(feature) * weight for feature, weight in sorted(self.weights.items())
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of `risk` against `readmitted`, or None if either class is missing."""
    if predictions.select("readmitted").distinct().count() < 2:
        return None
    labelled_df = predictions.withColumn("label", col("readmitted").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled_df)


@reads(
    stg_encounters="patient start stop encounterclass",
    stg_conditions="patient code start",
    stg_patients="birthdate",
)
def train_and_score(
    stg_encounters: DataFrame,
    stg_conditions: DataFrame,
    stg_patients: DataFrame,
    *,
    store: Table,
    test_from: date,
    as_of: date,
) -> DataFrame:
    """Train on stays discharged before `test_from`, save the model, score both splits, and log the test ROC AUC.

    Stays discharged within `FOLLOW_UP_PERIOD` of `as_of` are excluded because their labels may still change.
    """
    discharge_date = to_date("discharged_at")
    eligible_stays = stay_features(stg_encounters, stg_conditions, stg_patients).filter(
        discharge_date < as_of - FOLLOW_UP_PERIOD
    )
    stays = materialize(
        eligible_stays.withColumn(
            "split", when(discharge_date >= test_from, "test").otherwise("train")
        ),
        "stays",
    )
    model = ReadmissionModel.train(stays.filter(col("split") == "train"))
    model.save(store)

    predictions = stays.select(
        "encounter_id", "patient_id", "split", "readmitted", model.risk().alias("risk")
    )
    log.info(
        "area under the ROC curve on test stays: %s",
        area_under_roc(predictions.filter(col("split") == "test")),
    )
    return predictions


def score(
    stg_encounters: DataFrame,
    stg_conditions: DataFrame,
    stg_patients: DataFrame,
    *,
    store: Table,
) -> DataFrame:
    """Score every completed acute stay, including the most recent ones, with the saved model."""
    risk = ReadmissionModel.load(store).risk().alias("risk")
    return stay_features(stg_encounters, stg_conditions, stg_patients).select(
        "encounter_id", "patient_id", risk
    )
