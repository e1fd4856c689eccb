"""Builders for small test inputs. All people, identifiers and corrupt files are synthetic."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clinlake.sources import inputs
from clinlake.sources.files import METADATA_DIR

PRIOR_CONDITIONS_SCHEMA = (
    "id string, start_date date, stop_date date, patient string, encounter string, code string, description string, "
    "clinical_status string, loaded_at timestamp"
)
SCHEMAS = {
    "fhir_bundles": inputs.RAW_BUNDLES_SCHEMA,
    "load_watermark": inputs.LOAD_LOG_SCHEMA,
    "bucket_objects": inputs.BUCKET_OBJECTS_SCHEMA,
    "landing_files": inputs.LANDING_FILES_SCHEMA,
    "export_files": inputs.EXPORT_FILES_SCHEMA,
    "run_results": inputs.RUN_RESULTS_SCHEMA,
    "prior_conditions": PRIOR_CONDITIONS_SCHEMA,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def december_timestamp(day: float) -> datetime:
    """Return the UTC timestamp for a fractional day of December 2026; 1.5 is noon on December 1."""
    return datetime(2026, 12, 1, tzinfo=timezone.utc) + timedelta(days=day - 1)


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows, filling omitted trailing columns with nulls."""
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(", "))
    ]
    column_names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(column_names, row)) for row in rows], pa.schema(fields)
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def ref(target: str) -> dict:
    return {"reference": f"urn:uuid:{target}"}


def make_concept(
    code: str | None, display: str | None = None, text: str | None = None
) -> dict:
    return {"coding": [{"code": code, "display": display}], "text": text}


def make_resource(kind: str, resource_id: Any, /, **elements: Any) -> dict:
    return {"resourceType": kind, "id": resource_id, **elements}


def make_encounter(
    encounter_id: str,
    patient_id: str,
    start: str,
    end: str | None = None,
    kind: str = "ambulatory",
) -> dict:
    period = {"start": start, "end": end}
    return make_resource(
        "Encounter",
        encounter_id,
        subject=ref(patient_id),
        period=period,
        **{"class": {"code": kind}},
    )


def make_claim(
    claim_id: str,
    patient_id: str,
    created: str,
    *amounts: Any,
    insurer: str | None = None,
) -> dict:
    line_items = [
        {"net": {"value": amount}, "unitPrice": {"value": amount}} for amount in amounts
    ]
    return make_resource(
        "ExplanationOfBenefit",
        claim_id,
        patient=ref(patient_id),
        created=created,
        item=line_items,
        insurer={"display": insurer},
    )


def bundle(*resources: Any) -> str:
    entries = [{"resource": resource} for resource in resources]
    return json.dumps(
        {"resourceType": "Bundle", "type": "collection", "entry": entries},
        indent=1,
        ensure_ascii=False,
    )


def load(day: float, *resources: Any, key: str = "a.json") -> tuple:
    """Build a row of the raw bundles table from the given resources."""
    return (
        key,
        bundle(*resources),
        december_timestamp(day),
        december_timestamp(day) - timedelta(minutes=1),
        None,
        "folder",
    )


def raw(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, inputs.RAW_BUNDLES_SCHEMA, list(rows))


def write_dataset(output_dir: Path, **tables: list[tuple]) -> str:
    """Write a Parquet dataset with the given rows per table. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_tree(
    root: Path, files: dict[str, str | bytes], modified_at: datetime | None = None
) -> str:
    for relative_path, content in files.items():
        path = root / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
        if modified_at:
            os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))
    return str(root)


def read_tree(root: Path) -> dict[str, str]:
    """Return the contents of files under `root`, keyed by relative path, excluding the metadata directory."""
    files = (
        path
        for path in root.rglob("*")
        if path.is_file() and METADATA_DIR not in path.parts
    )
    return {str(path.relative_to(root)): path.read_bytes().decode() for path in files}


_MALFORMED_VALUES = (
    None,
    "",
    " ",
    "x/y",
    "2021-03-14T02:30:00.5",
    7,
    -2.5,
    True,
    [],
    [None],
    ["x"],
    {},
    {"a": 1},
)


def _corrupt_value(value: Any, rng: random.Random) -> Any:
    if rng.random() < 0.025:
        return rng.choice(_MALFORMED_VALUES)
    if isinstance(value, dict):
        return {
            key: _corrupt_value(member, rng)
            for key, member in value.items()
            if rng.random() > 0.01
        }
    if isinstance(value, list):
        return [
            _corrupt_value(item, rng) for item in value + value[: rng.random() < 0.1]
        ]
    return value


def _corrupt_json_text(text: str | None, rng: random.Random) -> str | None:
    try:
        document = json.loads(text)
    except (TypeError, ValueError):
        return text
    return json.dumps(_corrupt_value(document, rng)) + rng.choice(
        [""] * 40 + ["\n", " x", "}", ",1", "{}"]
    )


def write_corrupted_copy(source_dir: str, output_dir: Path, seed: int = 1) -> str:
    """Copy a dataset, randomly dropping JSON values, duplicating them or replacing them with malformed ones."""
    rng = random.Random(seed)
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        for index, column in enumerate(table.column_names):
            if column in ("bundle_data", "file_text"):
                texts = table[column].to_pylist()
                corrupted_texts = {
                    text: _corrupt_json_text(text, rng) for text in texts
                }
                table = table.set_column(
                    index,
                    column,
                    pa.array([corrupted_texts[text] for text in texts], pa.string()),
                )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
