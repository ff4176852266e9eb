"""Result type returned by model jobs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from careatlas.sources.tables import write_table


class FitResult(NamedTuple):
    """A model's per-county results and a summary table of its parameters or accuracy metrics."""

    counties: DataFrame
    summary: DataFrame

    def store_summary(self, output_dir: str | None, table_name: str) -> DataFrame:
        """Write the summary to the named table and return the per-county results."""
        write_table(self.summary, output_dir, table_name)
        return self.counties
