"""Input declarations for models and reports.

Positional parameters are named after the input tables. Keyword-only parameters, such as `as_of`,
are options.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

Model = Callable[..., DataFrame]


def reads(**columns_by_table: str) -> Callable[[Model], Model]:
    """Declare all staging columns that a model reads, other than `id` and `loaded_at`.

    Spark prunes columns automatically when scanning a stored table. This declaration avoids extracting unused
    columns from JSON when the model is computed directly from bundles.
    """

    def decorator(model: Model) -> Model:
        model.columns_read = {
            table: names.split() for table, names in columns_by_table.items()
        }
        return model

    return decorator


def rereads(*tables: str) -> Callable[[Model], Model]:
    """Declare staging tables that a model reads more than once, so they are materialized when built from bundles."""

    def decorator(model: Model) -> Model:
        model.tables_reread = tables
        return model

    return decorator


def get_table_reads(model: Model) -> list[str]:
    """Return a model's input table names, listing those declared with `rereads` a second time."""
    return [*get_input_tables(model), *getattr(model, "tables_reread", ())]


def columns_read(model: Model, table: str) -> list[str] | None:
    """Return the columns declared with `reads` for an input table. None means all columns."""
    return getattr(model, "columns_read", {}).get(table)


def get_input_tables(model: Model) -> list[str]:
    """Return a model's input table names."""
    parameters = inspect.signature(model).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.kind is not parameter.KEYWORD_ONLY
    ]


def evaluate(
    model: Model, read_table: Callable[[str], DataFrame], **options: Any
) -> DataFrame:
    """Call a model with inputs from `read_table`, passing only the `options` that it accepts."""
    parameters = inspect.signature(model).parameters
    return model(
        *map(read_table, get_input_tables(model)),
        **{name: options[name] for name in options if name in parameters},
    )
