"""Helpers for running kernels over text columns in Python workers."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from careatlas.llm.kernels.buffers import SLICE_BYTES, iter_bounded_slices

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Kept = TypeVar("Kept")
BatchTransform = Callable[[pa.Array], pa.Array]


def use_small_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size, unless the session already has one configured.

    Spark's default is tuned for short rows. A batch of texts passes through several off-heap
    buffers on its way to Python, and those buffers never shrink.
    """
    spark.conf.set(
        BATCH_BYTES_SETTING, spark.conf.get(BATCH_BYTES_SETTING, str(SLICE_BYTES))
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Kept]
) -> Callable[[], Kept]:
    """Cache the result of ``factory``, such as a memo table, across a Python worker's tasks."""
    # Each worker unpickles its own copy and retains it as long as its tasks reference it.
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Kept:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def sliced_udf(
    spark: SparkSession, transform_factory: Callable[[], BatchTransform], schema: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that builds a transform once per task and runs it on bounded slices."""

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            transform = transform or transform_factory()
            for row_slice in iter_bounded_slices(batch):
                yield transform(batch[row_slice])
            pa.default_memory_pool().release_unused()

    use_small_batches(spark)
    return F.arrow_udf(transform_batches, schema)


def read_tokenizer_json(path: str | None) -> str:
    """Read a local tokenizer file, defaulting to the one in ``$TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return tokenizer_path.read_text(encoding="utf-8")
