"""Surrogate keys. Format timestamps with `clock.format_timestamp_millis` first so they hash consistently."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5

from clinlake.functions.documents import ColumnOrName

# Null placeholder used by existing marts; changing it would change their surrogate keys.
_MART_NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def _concat_md5(
    key_columns: tuple[ColumnOrName, ...], separator: str, null_placeholder: str
) -> Column:
    columns = (
        col(column) if isinstance(column, str) else column for column in key_columns
    )
    return md5(
        concat_ws(
            separator,
            *(
                coalesce(column.cast("string"), lit(null_placeholder))
                for column in columns
            ),
        )
    )


def staging_key(*key_columns: ColumnOrName) -> Column:
    """Return the MD5 hash of the columns joined by `|`. Null and the empty string produce the same key."""
    return _concat_md5(key_columns, "|", "")


def mart_key(*key_columns: ColumnOrName) -> Column:
    """Return the MD5 hash of the columns joined by `-`. Null and the empty string produce different keys."""
    return _concat_md5(key_columns, "-", _MART_NULL_PLACEHOLDER)
