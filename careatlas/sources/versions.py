"""Versioned tables with atomic overwrites.

Each write goes to a new directory and becomes visible only when a small, numbered commit file
references it. Readers always see a complete snapshot, and failed writes are never visible.
Previous directories are retained for active readers; ``superseded`` lists them for cleanup.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from careatlas.operators.frames import union_by_name
from careatlas.sources.files import (
    create_text_file,
    is_folder,
    join_path,
    literal_path,
    resolve_hadoop_path,
    glob_paths,
    read_text,
)

COMMITS_DIR = "_commits"


@dataclass(frozen=True)
class CommitLog:
    """A table's log of numbered JSON commit files. The latest commit defines the table state."""

    spark: SparkSession
    path: str

    def latest(self) -> dict | None:
        """Return the latest commit, including its ``number``, or None if there are no commits."""
        if not is_folder(self.spark, self.path):
            return None
        commit_files = glob_paths(self.spark, self.path, f"{COMMITS_DIR}/[0-9]*.json")
        return (
            json.loads(read_text(self.spark, join_path(self.path, commit_files[-1])))
            if commit_files
            else None
        )

    def add(self, previous_commit: dict | None, content: dict) -> dict:
        """Write the commit after ``previous_commit``. Raise ``FileExistsError`` if it exists."""
        commit = {
            **content,
            "number": previous_commit["number"] + 1 if previous_commit else 0,
        }
        file_name = f"{commit['number']:010d}.json"
        create_text_file(
            self.spark, join_path(self.path, COMMITS_DIR, file_name), json.dumps(commit)
        )
        return commit


@dataclass(frozen=True)
class PublishedTable:
    """A table whose commits map each directory in ``versions`` to its live partitions."""

    spark: SparkSession
    path: str

    def read(self, schema: StructType | str | None = None) -> DataFrame | None:
        """Read the current snapshot, or return None if the table has not been published."""
        commit = CommitLog(self.spark, self.path).latest()
        return commit and self._rows(commit["versions"], schema or commit["schema"])

    def folders(self) -> list[str]:
        """List the current snapshot's directories. There is only one after a full overwrite."""
        commit = CommitLog(self.spark, self.path).latest()
        return (
            [join_path(self.path, version) for version in commit["versions"]]
            if commit
            else []
        )

    def superseded(self) -> list[str]:
        """List directories that new readers do not need. May include an in-progress write."""
        live_versions = (CommitLog(self.spark, self.path).latest() or {}).get(
            "versions", {}
        )
        unreferenced_paths = []
        for version in (
            glob_paths(self.spark, self.path, "versions/*") if live_versions else []
        ):
            folder = join_path(self.path, version)
            if version not in live_versions:
                unreferenced_paths.append(folder)
            elif live_partitions := live_versions[version]:
                partition_columns = [
                    segment.split("=")[0] for segment in live_partitions[0].split("/")
                ]
                all_partitions = self._partitions(version, partition_columns)
                unreferenced_paths += [
                    join_path(folder, name)
                    for name in all_partitions
                    if name not in live_partitions
                ]
        return unreferenced_paths

    def publish(
        self,
        frame: DataFrame,
        partition_by: Sequence[str] = (),
        keep_other_partitions: bool = False,
        on_written: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Atomically overwrite the table, or only the partitions present in ``frame``.

        ``on_written`` is a pre-commit hook that receives the staged rows and can abort by raising.
        """
        commit_log = CommitLog(self.spark, self.path)
        previous_commit = commit_log.latest()
        version = f"versions/{uuid.uuid4().hex}"
        folder = join_path(self.path, version)
        try:
            frame.write.partitionBy(*partition_by).parquet(folder)
            versions = {version: self._partitions(version, partition_by)}
            if on_written:
                on_written(self._rows(versions, frame.schema))
        except Exception:
            file_system, uncommitted_path = resolve_hadoop_path(self.spark, folder)
            file_system.delete(uncommitted_path, True)
            raise
        if keep_other_partitions:
            # An unversioned table stores its partitions directly under the table root.
            previous_versions = (
                previous_commit["versions"]
                if previous_commit
                else {".": self._partitions(".", partition_by)}
            )
            for previous_version, partitions in previous_versions.items():
                if retained_partitions := [
                    name for name in partitions if name not in versions[version]
                ]:
                    versions[previous_version] = retained_partitions
        commit_log.add(
            previous_commit,
            {"schema": frame.schema.toNullable().toDDL(), "versions": versions},
        )

    def _partitions(self, version: str, columns: Sequence[str]) -> list[str]:
        pattern = "/".join(f"{name}=*" for name in columns)
        return (
            glob_paths(self.spark, join_path(self.path, version), pattern)
            if columns
            else []
        )

    def _rows(
        self, versions: dict[str, list[str]], schema: StructType | str
    ) -> DataFrame:
        def read_version(version: str, partitions: list[str]) -> DataFrame:
            folder = join_path(self.path, version)
            paths = [join_path(folder, name) for name in partitions] or [folder]
            reader = self.spark.read.schema(schema).option("basePath", folder)
            return reader.parquet(*map(literal_path, paths))

        return union_by_name(read_version(*entry) for entry in versions.items())
