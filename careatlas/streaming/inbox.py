"""Structured Streaming source for a directory of incoming Parquet files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from careatlas.session import ROCKSDB_STATE_STORE, STATE_STORE, setting
from careatlas.sources.files import join_path, literal_path
from careatlas.sources.scratch import temporary_steps


@dataclass(frozen=True)
class Inbox:
    """Input directory and trigger settings for a file stream.

    Without a ``poll_interval``, a job processes the available files and returns, which suits
    scheduled runs. With one, such as ``"5 minutes"``, it keeps running. ``files_per_batch`` limits
    the micro-batch size when there is a backlog.
    """

    folder: str
    files_per_batch: int | None = None
    poll_interval: str | None = None

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read the directory as a streaming DataFrame, oldest file first."""
        reader = spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(literal_path(self.folder))

    def run(
        self,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        output_dir: str,
        job_name: str,
    ) -> None:
        """Call ``batch_handler`` with each micro-batch's new or updated rows and its batch ID."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            # Spark disables AQE for stateful streams, but ``batch_handler`` runs batch queries.
            with setting(spark, "spark.sql.adaptive.enabled", "true"), temporary_steps(
                spark
            ):
                batch_handler(batch_df, batch_id)

        interval = self.poll_interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", join_path(output_dir, "_progress", job_name))
            .trigger(**trigger)
        )
        # State grows with the feed, so keep it on disk in RocksDB unless a provider is configured.
        session = stream.sparkSession
        with setting(
            session, STATE_STORE, session.conf.get(STATE_STORE, ROCKSDB_STATE_STORE)
        ):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
