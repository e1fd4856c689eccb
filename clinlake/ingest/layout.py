"""File naming conventions for ingestion. All names are case-sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, when

JSON_SUFFIX = ".json"
UPLOAD_MARKER = ".uploaded"
BUNDLE_PREFIX = "raw/patients/"


def is_json(column_name: str = "file_name") -> Column:
    """Check whether the file name or object key in `column_name` has the `.json` suffix used for bundles."""
    return col(column_name).endswith(JSON_SUFFIX)


def file_kind() -> Column:
    """Classify an exported file by its name as `hospital`, `practitioner` or `patient`."""
    file_name = col("file_name")
    return (
        when(file_name.startswith("hospitalInformation"), "hospital")
        .when(file_name.startswith("practitionerInformation"), "practitioner")
        .otherwise("patient")
    )


def file_key(prefix: str = "") -> Column:
    """Build the storage key of a file in a patient folder: `<prefix><folder>/<file_name>`."""
    return concat(lit(prefix), "folder", lit("/"), "file_name")
