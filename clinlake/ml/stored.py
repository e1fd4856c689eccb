"""Persistence for trained models."""

from __future__ import annotations

from typing import ClassVar, Self

from clinlake.sources.literals import create_literal_df
from clinlake.sources.tables import Table


class StoredModel:
    """Base class for dataclasses of model parameters, persisted as a single row matching `SCHEMA`."""

    SCHEMA: ClassVar[str]

    @classmethod
    def load(cls, store: Table) -> Self:
        """Load the most recently saved model."""
        return cls(**store.read().first().asDict())

    def save(self, store: Table) -> None:
        """Overwrite the stored model."""
        store.replace(create_literal_df(store.spark, [vars(self)], self.SCHEMA))
