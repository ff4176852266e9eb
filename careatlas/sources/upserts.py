"""A keyed, merge-on-read Parquet table that supports batch upserts.

Parquet files are immutable, and rewriting the table for every batch would cost as much for ten
rows as for a billion. Instead, keys are hashed into buckets, each batch writes only its own rows to
``version=<n>/bucket=<b>`` directories, and reads deduplicate to the latest row per key. A bucket
that accumulates too many directories is compacted independently. A batch therefore reads and writes
only the affected buckets.

Directories become visible only when a commit references them, so an interrupted write is never seen
and can be retried. A table instance deletes the directories it wrote once they are two commits out
of date. Those from earlier runs are left to the storage retention policy; ``superseded`` lists them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careatlas.operators.frames import create_small_dataframe
from careatlas.sources.files import (
    join_path,
    literal_path,
    resolve_hadoop_path,
    glob_paths,
)
from careatlas.sources.versions import COMMITS_DIR, CommitLog

# ``partition_by`` values are hashed into this many groups, each with its own set of buckets.
_PARTITION_GROUPS = 64

# Data directories, identified by (version, bucket).
Folders = set[tuple[int, int]]


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per key, chosen by highest ``newest_by`` values and then latest batch.

    The first key column is hashed into one of ``buckets`` buckets. The count defaults to Spark's
    default parallelism when the table is created. ``partition_by`` lists low-cardinality key
    columns that further partition the data.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    buckets: int | None = None
    max_folders: int = 8
    _own: Folders = field(default_factory=set, init=False, compare=False)

    @classmethod
    def all_in(cls, spark: SparkSession, folder: str) -> dict[str, UpsertTable]:
        """Load all upsert tables in a directory from their commit metadata, keyed by name."""
        tables = {}
        for log_path in glob_paths(spark, folder, f"*/{COMMITS_DIR}"):
            name = log_path.split("/")[0]
            commit = CommitLog(spark, join_path(folder, name)).latest()
            if commit and "layout" in commit:
                schema = StructType.fromDDL(commit["schema"])
                tables[name] = cls(
                    spark, join_path(folder, name), schema, **commit["layout"]
                )
        return tables

    def read(
        self, before: int | None = None, touched_by: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot ``before`` the next or most recent batch.

        ``touched_by`` limits the result to the keys in that DataFrame and scans only their buckets.
        """
        commit = self._log.latest()
        folders = _get_live_folders(commit, before)
        if touched_by is None or not folders:
            return self._newest(self._stored_rows(folders), folders)
        keys_df = touched_by.select(*self.keys)
        affected_buckets = {
            bucket
            for (bucket,) in keys_df.select(self._bucket(commit)).distinct().collect()
        }
        folders = {folder for folder in folders if folder[1] in affected_buckets}
        matched_df = self._stored_rows(folders).join(
            keys_df.distinct(), list(self.keys), "left_semi"
        )
        return self._newest(matched_df, folders)

    def next_version(self) -> int:
        """Return the next version number, or 0 for a new table."""
        return _next_version(self._log.latest())

    def last_batch(self) -> int:
        """Return the last committed batch ID, or -1 if there is none."""
        return (self._log.latest() or {"batch": -1})["batch"]

    def upsert(self, updates_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows, which must be unique by key. Replaying the last ``batch_id`` replaces it."""
        previous_commit = self._log.latest()
        base_folders = _get_live_folders(previous_commit, batch_id)
        live_folders = base_folders | self._write(updates_df, previous_commit)
        commit = self._commit(
            previous_commit,
            live_folders,
            live_folders if batch_id is None else base_folders,
            batch_id,
        )

        folder_counts = Counter(bucket for _, bucket in live_folders)
        if to_compact := {
            folder
            for folder in live_folders
            if folder_counts[folder[1]] > self.max_folders
        }:
            compacted = self._write(
                self._newest(self._stored_rows(to_compact), to_compact), commit
            )
            self._commit(
                commit,
                live_folders - to_compact | compacted,
                _get_live_folders(commit, commit["batch"]),
                batch_id,
            )

    def replace(self, frame: DataFrame) -> None:
        """Atomically overwrite the table. Readers see the previous snapshot until the commit."""
        previous_commit = self._log.latest()
        live_folders = self._write(frame, previous_commit)
        self._commit(previous_commit, live_folders, live_folders, None)

    def superseded(self) -> list[str]:
        """List directories that new readers do not need. May include an in-progress write."""
        return sorted(
            map(
                self._folder,
                self._found("*") - _get_retained_folders(self._log.latest()),
            )
        )

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.path)

    def _layout(self, commit: dict | None) -> dict:
        """Return the key and bucketing configuration, which is immutable after the first commit."""
        if commit:
            return commit["layout"]
        column_config = {
            "keys": self.keys,
            "newest_by": self.newest_by,
            "partition_by": self.partition_by,
        }
        return {**column_config, "buckets": self.buckets or self._cores}

    @cached_property
    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism

    def _bucket(self, commit: dict | None) -> Column:
        layout = self._layout(commit)
        partition_group = F.pmod(
            F.xxhash64(F.lit(0), *layout["partition_by"]), F.lit(_PARTITION_GROUPS)
        )
        bucket_offset = F.pmod(F.xxhash64(layout["keys"][0]), F.lit(layout["buckets"]))
        return (partition_group * layout["buckets"] + bucket_offset).alias("bucket")

    def _write(self, frame: DataFrame, previous_commit: dict | None) -> Folders:
        version = _next_version(previous_commit)
        bucketed_df = frame.select(
            *self.schema.names, self._bucket(previous_commit)
        ).hint("rebalance", "bucket")
        version_path = join_path(self.path, f"version={version}")
        writer = bucketed_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("bucket").parquet(version_path)
        written_folders = self._found(version)
        self._own.update(written_folders)
        return written_folders

    def _commit(
        self,
        previous_commit: dict | None,
        live_folders: Folders,
        base_folders: Folders,
        batch_id: int | None,
    ) -> dict:
        if batch_id is None:
            batch_id = previous_commit["batch"] if previous_commit else -1
        metadata = {
            "schema": self.schema.toDDL(),
            "layout": self._layout(previous_commit),
        }
        state = {
            "batch": batch_id,
            "live": sorted(live_folders),
            "before": sorted(base_folders),
        }
        commit = self._log.add(previous_commit, metadata | state)

        expired_folders = (
            self._own
            - _get_retained_folders(commit)
            - _get_live_folders(previous_commit)
        )
        self._own.difference_update(expired_folders)
        expired_versions = {version for version, _ in expired_folders} - {
            version for version, _ in self._own
        }
        version_paths = [
            join_path(self.path, f"version={version}") for version in expired_versions
        ]
        for path in [
            *version_paths,
            *(self._folder(f) for f in expired_folders if f[0] not in expired_versions),
        ]:
            file_system, hadoop_path = resolve_hadoop_path(self.spark, path)
            file_system.delete(hadoop_path, True)
        return commit

    def _folder(self, folder: tuple[int, int]) -> str:
        return join_path(self.path, "version={}/bucket={}".format(*folder))

    def _found(self, version: int | str) -> Folders:
        paths = glob_paths(self.spark, self.path, f"version={version}/bucket=*")
        return {
            tuple(int(part.split("=")[1]) for part in path.split("/")) for path in paths
        }

    def _stored_rows(self, folders: Folders) -> DataFrame:
        schema = f"{self.schema.toNullable().toDDL()}, version BIGINT, bucket BIGINT"
        if not folders:
            return create_small_dataframe(self.spark, [], schema)
        paths = [literal_path(self._folder(folder)) for folder in sorted(folders)]
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _newest(self, frame: DataFrame, folders: Folders) -> DataFrame:
        if len({bucket for _, bucket in folders}) < len(folders):
            dedup_window = Window.partitionBy(*self.keys).orderBy(
                *map(F.desc, [*self.newest_by, "version"])
            )
            frame = frame.withColumn("_rank", F.row_number().over(dedup_window)).where(
                "_rank = 1"
            )
        return frame.select(*self.schema.names)


def _next_version(commit: dict | None) -> int:
    return commit["number"] + 1 if commit else 0


def _get_live_folders(commit: dict | None, before: int | None = None) -> Folders:
    """Return a commit's live directories, or its pre-batch ones if ``before`` is its batch ID."""
    if commit is None:
        return set()
    return set(map(tuple, commit["before" if commit["batch"] == before else "live"]))


def _get_retained_folders(commit: dict | None) -> Folders:
    """Return the directories needed to serve reads or replay the last batch."""
    return _get_live_folders(commit) | _get_live_folders(
        commit, commit and commit["batch"]
    )
