"""Record linkage using connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from clinlake.models.declarations import reads
from clinlake.operators.columns import project
from clinlake.operators.components import label_components
from clinlake.operators.joins import lookup_join, union_all
from clinlake.sources.scratch import materialize

IDENTIFIER_COLUMNS = ["ssn", "drivers", "passport"]


def _add_component_metrics(
    nodes: DataFrame, id_col: str, edges: DataFrame, *metrics: Column
) -> DataFrame:
    """Aggregate `metrics` per connected component and join them back to each node."""
    labelled = label_components(nodes, id_col, edges)
    component_metrics = labelled.groupBy("component").agg(*metrics)
    return lookup_join(
        labelled.select(id_col, "component"), component_metrics, "component"
    ).drop("component")


def link_duplicate_patients(stg_patients: DataFrame) -> DataFrame:
    """Assign the same `person_id` to patient records that are transitively linked by shared identifiers.

    Values with no digit from 1 to 9 are ignored as placeholders. Each record is linked only to the minimum patient
    ID sharing its identifier, which yields the same connected components as linking all pairs.
    """
    patients = materialize(
        stg_patients.select(col("id").alias("patient_id"), *IDENTIFIER_COLUMNS),
        "patients",
    )
    identifiers = patients.unpivot(
        "patient_id", IDENTIFIER_COLUMNS, "kind", "value"
    ).filter(col("value").rlike("[1-9]"))
    min_patient_ids = identifiers.groupBy("kind", "value").agg(
        F.min("patient_id").alias("least_holder")
    )
    edges = lookup_join(identifiers, min_patient_ids, ["kind", "value"]).select(
        "patient_id", "least_holder"
    )
    return _add_component_metrics(
        patients,
        "patient_id",
        edges,
        F.min("patient_id").alias("person_id"),
        count("*").alias("records"),
    )


@reads(
    stg_encounters="start",
    stg_conditions="encounter",
    stg_medications="encounter reasoncode_ref",
    stg_procedures="encounter reasoncode_ref",
    stg_careplans="encounter reasoncode_ref",
)
def care_episodes(
    stg_encounters: DataFrame,
    stg_conditions: DataFrame,
    stg_medications: DataFrame,
    stg_procedures: DataFrame,
    stg_careplans: DataFrame,
) -> DataFrame:
    """Group encounters into episodes by linking each treatment's encounter to the one that diagnosed its condition."""
    treatments = union_all(
        df.select("encounter", "reasoncode_ref")
        for df in (stg_medications, stg_procedures, stg_careplans)
    )
    diagnoses = project(stg_conditions, reasoncode_ref="id", diagnosed_at="encounter")
    edges = lookup_join(treatments, diagnoses, "reasoncode_ref", "inner").select(
        "encounter", "diagnosed_at"
    )
    for endpoint_col in edges.columns:
        edges = lookup_join(
            edges,
            stg_encounters.select(col("id").alias(endpoint_col)),
            endpoint_col,
            "left_semi",
        )
    return _add_component_metrics(
        project(stg_encounters, encounter_id="id", start="start"),
        "encounter_id",
        edges,
        F.min("encounter_id").alias("episode_id"),
        count("*").alias("episode_encounters"),
        F.min("start").alias("episode_start"),
        F.max("start").alias("episode_last_start"),
    )
