"""Read and write Parquet tables, each stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careatlas.operators.frames import create_small_dataframe
from careatlas.session import map_concurrently
from careatlas.sources.files import (
    exists,
    join_path,
    literal_path,
    glob_paths,
    size_in_bytes,
)
from careatlas.sources.scratch import (
    materialize,
    resolve_output_folder,
    temporary_steps,
)
from careatlas.sources.versions import PublishedTable
from careatlas.vocabulary import release_name

TABLE_SUFFIX = ".parquet"
RAW_PREFIX = "raw_"
RAW_PATTERN = RAW_PREFIX + "[0-9]*"

# Spark's minimum input split size, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 * 1024**2

# Input tables with a fixed schema. Raw tables have schema drift, so each uses its stored schema.
SCHEMAS = {
    "release_files": (
        "file_id BIGINT, release_year STRING, category STRING, file_path STRING, "
        "year_suffixes ARRAY<STRING>, header_line STRING"
    ),
    "csv_lines": "line_id BIGINT, file_id BIGINT, line_text STRING",
    "fips_codes_all": (
        "county_fips_code STRING, area_name STRING, state_fips_code STRING, summary_level STRING"
    ),
    "county_borders": "county_fips_code STRING, neighbor_fips_code STRING, road_km INT",
    "county_changes": (
        "change_id BIGINT, old_fips_code STRING, new_fips_code STRING, change_year INT, "
        "population_share DOUBLE"
    ),
    "measure_revisions": (
        "revision_id BIGINT, fips_st_cnty STRING, release_year STRING, measure_name STRING, "
        "new_value DOUBLE, revised_at TIMESTAMP, received_at TIMESTAMP, note STRING"
    ),
}


def table_path(folder: str, name: str) -> str:
    """Return the storage path of a table."""
    return join_path(folder, name + TABLE_SUFFIX)


def raw_table_name(release: str) -> str:
    """Return the raw table name for a release, such as ``raw_2022_2023``."""
    return RAW_PREFIX + release_name(release)


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table with the given or declared schema, falling back to its stored schema."""
    schema = schema or SCHEMAS.get(name)
    path = table_path(folder, name)
    if (published_df := PublishedTable(spark, path).read(schema)) is not None:
        return published_df
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(literal_path(path))


def read_table_parallel(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning if it has too few splits."""
    df = read_table(spark, folder, name)
    parallelism = spark.sparkContext.defaultParallelism
    estimated_splits = size_in_bytes(spark, table_path(folder, name)) / _MIN_SPLIT_BYTES
    return df.repartition(parallelism) if 2 * estimated_splits <= parallelism else df


def list_table_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of the tables in a directory that match a glob pattern."""
    paths = glob_paths(spark, folder, pattern + TABLE_SUFFIX)
    return [path.removesuffix(TABLE_SUFFIX) for path in paths]


def list_raw_table_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of all raw tables in a directory, oldest release first."""
    names = list_table_names(spark, folder, RAW_PATTERN)
    if not names:
        raise FileNotFoundError(f"{folder} holds no raw table")
    return names


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Discover and read all raw tables, keyed by name, so new releases need no code change."""
    names = list_raw_table_names(spark, folder)
    tables = map_concurrently(
        spark, lambda name: read_table(spark, folder, name), names
    )
    return dict(zip(names, tables))


def write_table(
    frame: DataFrame,
    folder: str | None,
    name: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Overwrite an unversioned table and read it back with the input's column order and types.

    If ``folder`` is not set, the table is written to scratch space. ``cluster_by`` range-partitions
    and sorts by those columns to enable data skipping on file statistics. ``keep_other_partitions``
    uses dynamic partition overwrite, replacing only the partitions present in ``frame``. In both
    overwrite modes, an existing table is modified only after all new rows have been staged.
    """
    spark = frame.sparkSession
    folder = resolve_output_folder(spark, folder)
    path = table_path(folder, name)
    with temporary_steps(spark):
        # Spark stages dynamic overwrites itself, but a static overwrite deletes the target first.
        source_df = (
            materialize(frame)
            if exists(spark, path) and not keep_other_partitions
            else frame
        )
        (
            _apply_clustering(source_df, partition_by, cluster_by)
            .write.mode("overwrite")
            .option(
                "partitionOverwriteMode",
                "dynamic" if keep_other_partitions else "static",
            )
            .partitionBy(*partition_by)
            .parquet(path)
        )
    stored_df = read_table(spark, folder, name, frame.schema)
    return stored_df.selectExpr(*frame.columns) if partition_by else stored_df


def publish_table(
    frame: DataFrame,
    folder: str | None,
    name: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
    on_written: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Like ``write_table``, but use a ``PublishedTable`` so readers never see a partial write."""
    spark = frame.sparkSession
    table = PublishedTable(
        spark, table_path(resolve_output_folder(spark, folder), name)
    )
    clustered_df = _apply_clustering(frame, partition_by, cluster_by)
    table.publish(clustered_df, partition_by, keep_other_partitions, on_written)
    return table.read().selectExpr(*frame.columns) if partition_by else table.read()


def write_batch(frame: DataFrame, folder: str, name: str, batch_id: int) -> None:
    """Write a batch to its own partition. Replaying the batch overwrites that partition."""
    frame.write.mode("overwrite").parquet(
        join_path(table_path(folder, name), f"batch={batch_id}")
    )


def clear_batches(spark: SparkSession, folder: str, name: str) -> None:
    """Overwrite a batch-partitioned table with an empty one."""
    write_table(
        spark.range(0).withColumn("batch", F.lit(0)),
        folder,
        name,
        partition_by=["batch"],
    )


def read_batches(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: str,
    max_batch_id: int | None = None,
) -> DataFrame:
    """Read any rows written by ``write_batch``, optionally up to and including ``max_batch_id``."""
    if not exists(spark, table_path(folder, name)):
        return create_small_dataframe(spark, [], schema)
    df = read_table(spark, folder, name, f"{schema}, batch BIGINT")
    return (
        df if max_batch_id is None else df.where(F.col("batch") <= max_batch_id)
    ).drop("batch")


def range_partition_and_sort(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition by the given columns and sort within each partition."""
    # Use the source partition ID as a tiebreaker so that a skewed key can span several files.
    return (
        frame.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*columns, "_source")
        .drop("_source")
        .sortWithinPartitions(*columns)
    )


def _apply_clustering(
    frame: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str]
) -> DataFrame:
    return (
        range_partition_and_sort(frame, [*partition_by, *cluster_by])
        if cluster_by
        else frame
    )
