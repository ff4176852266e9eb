"""Validate the inputs, build and publish the fact table, and report the outcome in one call."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import Literal, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from careatlas.plans.warehouse.fact import build_fact, write_fact
from careatlas.plans.warehouse.staging import union_releases, find_missing_measures

log = logging.getLogger(__name__)


class PublishResult(NamedTuple):
    """The outcome of a publish attempt, with a reason if it did not succeed."""

    outcome: Literal["published", "refused", "failed"]
    reason: str | None = None


def publish_fact(
    raw_tables: Sequence[DataFrame],
    lookup_df: DataFrame,
    mart_dir: str,
    on_written: Callable[[DataFrame], None] | None = None,
) -> PublishResult:
    """Atomically replace the whole fact table, leaving it unchanged on failure.

    The input is rejected if all raw tables are empty or all lack the same measure. Failed writes
    are cleaned up. ``on_written`` is called with the written rows just before the commit.
    """
    try:
        if missing_measures := find_missing_measures(raw_tables):
            result = PublishResult(
                "refused", f"no raw table has {', '.join(missing_measures)}"
            )
        elif all(df.isEmpty() for df in raw_tables):
            result = PublishResult("refused", "the raw tables hold no row")
        else:
            fact_df = build_fact(union_releases(raw_tables), lookup_df)
            write_fact(fact_df, mart_dir, on_written=on_written)
            return PublishResult("published")
    except (OSError, Py4JJavaError, PySparkException) as error:
        result = PublishResult("failed", str(error))
    log.error("the fact table in %s stays as it is; %s: %s", mart_dir, *result)
    return result
