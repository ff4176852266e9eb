"""Jobs that run the corpus operators on a directory of tables and report per-row results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.llm import bpe, personal_data, secret_scan, sharding
from careatlas.llm.decontamination import flag_contamination
from careatlas.llm.kernels.vocabulary import TOKEN_ID_DTYPE
from careatlas.llm.language import identify_language, train_language_model
from careatlas.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from careatlas.llm.spans import format_spans, with_spans
from careatlas.llm.token_store import TokenStore
from careatlas.llm.top_k_search import quantize, top_inner_products
from careatlas.sources.files import join_path
from careatlas.sources.scratch import resolve_output_folder
from careatlas.sources.tables import read_table_parallel, read_table

NUM_SHARDS = 16

# DuckDB equivalent of ``nearest_embeddings``.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 10
"""


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and checksum."""
    tokens_dir = join_path(resolve_output_folder(spark, output_dir), "tokens")
    store = TokenStore.write(read_table(spark, data_dir, "documents"), tokens_dir)
    checksum = F.crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, using ``source`` as the owner column."""
    docs = read_table_parallel(spark, data_dir, "documents")
    return _build_span_report(
        docs, secret_scan.find_secrets(docs), secret_scan.CERTAIN_KINDS
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents held out from training."""
    docs = read_table_parallel(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        "lang",
        F.expr("crc32(string(doc_id)) % 3 <=> 1").alias("held_out"),
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at 85% Jaccard similarity over five-word shingles."""
    docs = read_table_parallel(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(percent=85))


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    docs = read_table_parallel(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs).selectExpr(
        "doc_id",
        f"octet_length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for every 100th vector, excluding self-matches."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    docs = read_table_parallel(spark, data_dir, "documents")
    return flag_contamination(docs, read_table(spark, data_dir, "benchmark"))


def stored_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents to 16 shards balanced by byte size, and return each document's location.

    ``slot`` is the position within the shard. Assignment depends on ``bytes`` as well as ids, so
    ``grown_shard`` is null: the assignment for 17 shards is unknown without rebalancing.
    """
    docs = read_table(spark, data_dir, "documents")
    output_root = resolve_output_folder(spark, output_dir)
    loads = sharding.SlotLoads.of(docs)
    slot_map = sharding.SlotMapStore(
        spark, join_path(output_root, "slot_maps")
    ).rebalance(loads, NUM_SHARDS)
    shards_dir = join_path(output_root, f"shards-{slot_map.version}")
    return sharding.write_shards(docs, shards_dir, slot_map, loads).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the personal data in each document."""
    docs = read_table_parallel(spark, data_dir, "documents")
    return _build_span_report(
        docs, personal_data.find_personal_data(docs), personal_data.CERTAIN_KINDS
    )


def _build_span_report(
    docs: DataFrame, spans: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """List each document's spans, with per-kind counts and a digest of the ``certain`` ones."""
    certain_spans = F.filter("spans", lambda span: span.certain)
    count_cols = [
        F.expr(
            f"bigint(size(filter(spans, s -> s.certain AND s.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in kinds
    ]
    return with_spans(docs.select("doc_id", "text"), spans).select(
        "doc_id",
        *count_cols,
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
