"""Receipts: per-release ingest reports, stored as JSON alongside the landing tables.

A receipt is written only after its release has fully landed, so it doubles as a completion marker.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from careatlas.sources.files import exists, join_path, read_text, write_text
from careatlas.vocabulary import release_name


@dataclass(frozen=True)
class FileReport:
    """The ingest result for one file. ``status`` is usable, missing, no_key or empty."""

    category: str
    path: str
    status: str
    data_lines: int
    header_cells: int
    columns_read: int
    unmatched: tuple[str, ...]

    @property
    def used(self) -> bool:
        """Whether the file was included in the merged release."""
        return self.status == "usable"


@dataclass(frozen=True)
class ReleaseReport:
    """A release's file reports and the row and column counts of its merged table."""

    release: str
    files: tuple[FileReport, ...]
    row_count: int
    column_count: int

    @property
    def has_rows(self) -> bool:
        """Whether any file was usable; a release without one is skipped."""
        return any(file.used for file in self.files)


def write_receipt(
    spark: SparkSession, base_dir: str, report: ReleaseReport, run_id: str | None = None
) -> None:
    """Write a release's report and the run ID as a JSON receipt."""
    receipt = json.dumps({"run_id": run_id, **asdict(report)}, indent=2)
    write_text(spark, _receipt_path(base_dir, report.release), receipt)


def invalidate_receipt(spark: SparkSession, base_dir: str, release: str) -> None:
    """Truncate a release's receipt so that no run relies on a table that is being overwritten."""
    write_text(spark, _receipt_path(base_dir, release), "")


def read_receipt(
    spark: SparkSession, base_dir: str, release: str, run_id: str | None = None
) -> ReleaseReport | None:
    """Return a release's report, or None if there is no valid receipt from the given run."""
    path = _receipt_path(base_dir, release)
    if not exists(spark, path):
        return None
    try:
        receipt = json.loads(read_text(spark, path))
    except json.JSONDecodeError:
        return None
    if receipt.pop("run_id") != run_id:
        return None
    files = tuple(
        FileReport(**{**file, "unmatched": tuple(file["unmatched"])})
        for file in receipt["files"]
    )
    return ReleaseReport(**{**receipt, "files": files})


def _receipt_path(base_dir: str, release: str) -> str:
    return join_path(base_dir, "receipts", f"{release_name(release)}.json")
