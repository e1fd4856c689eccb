"""Results and metrics for file-processing jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from clinlake.operators.joins import union_all

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's output (`rows`), excluded records that need review (`set_aside`) and metrics (`totals`)."""

    rows: DataFrame
    set_aside: DataFrame
    totals: dict[str, int]

    def complete_rows(self) -> DataFrame:
        """Return the output rows, or raise `OSError` if any file write failed. Other writes are not rolled back."""
        if self.totals.get("errors"):
            raise OSError(
                f"{self.totals['errors']} files could not be written: {self.totals}"
            )
        return self.rows


def report(job_name: str, *counts: DataFrame) -> dict[str, int]:
    """Sum single-row aggregates by column name, then log and return the job's totals."""
    combined = union_all(counts).fillna(0)
    rows = combined.collect()
    totals = {name: sum(row[name] for row in rows) for name in combined.columns}
    log.log(
        logging.ERROR if totals.get("errors") else logging.INFO,
        "%s: %s",
        job_name,
        totals,
    )
    return totals
