"""Store a tokenized corpus as wavelet matrices: compact files that can be queried directly.

Each shard is a single-row, Zstandard-compressed Parquet file, so Spark commits it like any other
output and can read it from any storage backend. Its columns are:

    part, first_token   the shard's range partition, and its token offset within that partition
    n_tokens            its token count
    doc_ids, doc_ends   its document ids, ascending, and the exclusive end offset of each
    alphabet            its distinct token ids, most frequent first
    planes, ranks       the bit planes of its tokens' alphabet indices, and rank directories
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.llm.kernels.token_shards import (
    SHARD_SCHEMA,
    Shard,
    build_shards,
    open_shards,
)
from careatlas.llm.kernels.vocabulary import build_library_encoder
from careatlas.llm.tasks import cache_per_worker, read_tokenizer_json, use_small_batches
from careatlas.sources.files import literal_path

SHARD_TOKENS = 2**21


@dataclass(frozen=True)
class TokenStore:
    """A directory of token shards. Positions are zero-based token offsets into the whole corpus."""

    shards: DataFrame
    part_starts: Mapping[int, int]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str | None = None,
        end_id: int = 0,
        shard_tokens: int = SHARD_TOKENS,
    ) -> TokenStore:
        """Tokenize each text in full, append ``end_id``, and write the ids by ascending ``doc_id``.

        ``path`` must not exist. A shard is closed once it reaches ``shard_tokens`` tokens, so a
        very long text produces an oversized shard. A null or empty text is stored as just
        ``end_id``. All rows are stored, including duplicates: null document ids sort first, and
        ties are broken by a hash of the text. Empty input produces an empty store.
        """
        use_small_batches(docs.sparkSession)
        tokenizer_json = read_tokenizer_json(tokenizer_path)
        get_encoder = cache_per_worker(
            docs.sparkSession, lambda: build_library_encoder(tokenizer_json)
        )
        sort_cols = ["doc_id", "tie"]
        (
            docs.select(
                F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")
            )
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .select(F.spark_partition_id().alias("part"), "doc_id", "text")
            .mapInArrow(
                partial(build_shards, get_encoder, end_id, shard_tokens), SHARD_SCHEMA
            )
            .write.options(maxRecordsPerFile=1, compression="zstd")
            .option("parquet.enable.dictionary", False)
            .parquet(path)
        )
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenStore:
        """Open a store and compute partition offsets, collecting one token count per write task."""
        shards = spark.read.schema(SHARD_SCHEMA).parquet(literal_path(path))
        part_sizes = dict(
            sorted(shards.groupBy("part").agg(F.sum("n_tokens")).collect())
        )
        return cls(
            shards, dict(zip(part_sizes, accumulate(part_sizes.values(), initial=0)))
        )

    def documents(self) -> DataFrame:
        """Return each document's ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit ints)."""
        return self._ask(
            lambda shard: [shard.documents()],
            "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Look up the ``token_id`` and ``doc_id`` at each ``position``, omitting any out of range."""
        unique_positions = np.unique(np.array(positions, np.int64))
        starts = list(self.part_starts.values())
        part_indices = set(np.searchsorted(starts, unique_positions, "right") - 1)
        parts = [
            part for index, part in enumerate(self.part_starts) if index in part_indices
        ]
        pruned_store = TokenStore(
            self.shards.where(F.col("part").isin(parts)), self.part_starts
        )
        return pruned_store._ask(
            lambda shard: [shard.tokens_at(unique_positions)],
            "position BIGINT, token_id BIGINT, doc_id BIGINT",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count ``occurrences`` of each ``token_id`` using only rank queries; omit absent ids."""
        unique_ids = np.unique(np.array(token_ids, np.int64))
        shard_counts = self._ask(
            lambda shard: [
                {"token_id": unique_ids, "found": shard.matrix.count(unique_ids)}
            ],
            "token_id BIGINT, found BIGINT",
        )
        occurrences = F.sum("found").alias("occurrences")
        return shard_counts.where("found > 0").groupBy("token_id").agg(occurrences)

    def occurrences(self, token_ids: Sequence[int]) -> DataFrame:
        """Find every ``position`` and ``doc_id`` of each ``token_id`` via wavelet matrix select."""
        unique_ids = sorted(set(token_ids))
        return self._ask(
            lambda shard: map(shard.occurrences, unique_ids),
            "position BIGINT, token_id BIGINT, doc_id BIGINT",
        )

    def _ask(
        self, query_fn: Callable[[Shard], Iterable[dict]], schema: str
    ) -> DataFrame:
        part_starts = self.part_starts

        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in open_shards(batches, part_starts):
                yield from map(pa.record_batch, query_fn(shard))

        return self.shards.mapInArrow(query_shards, schema)
