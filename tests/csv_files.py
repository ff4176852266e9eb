"""Test helpers that write CSV deliveries."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from careatlas.plans.warehouse.ingest import Delivery
from careatlas.vocabulary import Release


def write_release(
    output_dir: Path, label: str = "2023-2024", **contents: str
) -> Delivery:
    """Write one CSV file per category from the given text and return a single-release delivery."""
    files = {category: f"{label} {category}.csv" for category in contents}
    for category, content in contents.items():
        (output_dir / files[category]).write_bytes(content.encode("latin-1"))
    return Delivery(str(output_dir), [Release(label, ("23", "22", "24", "21"), files)])


def write_delivery_from_archive(data_dir: str, output_dir: Path) -> Delivery:
    """Reconstruct the original CSV files from a line archive and return them as a delivery."""
    lines = (
        pq.read_table(f"{data_dir}/csv_lines.parquet").sort_by("line_id").to_pylist()
    )
    releases: dict[str, Release] = {}
    for file in pq.read_table(f"{data_dir}/release_files.parquet").to_pylist():
        label = file["release_year"]
        release = releases.setdefault(label, Release(label, file["year_suffixes"], {}))
        release.files[file["category"]] = file["file_path"]
        if file["header_line"] is not None:
            file_lines = [
                line["line_text"]
                for line in lines
                if line["file_id"] == file["file_id"]
            ]
            path = output_dir / file["file_path"]
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(
                "\n".join([file["header_line"], *file_lines, ""]).encode("latin-1")
            )
    return Delivery(str(output_dir), list(releases.values()))
