"""Near-duplicate detection using MinHash LSH with tensored banding.

1. Sketch every text in a single pass. Documents with identical shingle sets are linked immediately,
   and only the one with the smallest id continues to the next step.
2. Each sketch has two small collections of half keys. Every pair in their cross product is an LSH
   table key, so m * m tables need minhashes for only 2 * m half keys. Documents that share a table
   key are candidates.
3. Compare each bucket's members (followers) with its most representative member (the leader) on
   their full shingle sets. This resolves a group of near duplicates in linear time.
4. Where a bucket still spans several connected components, the shingles a document shares with
   other components give an exact upper bound on its similarity to them. The few documents that
   pass this filter are packed into blocks, and each probes the blocks containing its candidates.

Every candidate pair is therefore verified, pruned or already connected, and nothing is capped.
Every join on a potentially skewed key is salted by document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.llm.components import contract_to_stars
from careatlas.llm.frames import (
    broadcast_if_small,
    replicate_for_salts,
    salt,
    get_unused_column_name,
    with_group_aggregates,
)
from careatlas.llm.kernels import minhash
from careatlas.llm.tasks import sliced_udf
from careatlas.operators.joins import null_safe_join
from careatlas.sources.scratch import materialize, materialize_all

BLOCK_SHINGLES = 2**16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH recall settings for linking documents.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, after lowercasing A-Z
    and splitting on ASCII whitespace; a shorter text yields one shingle. Two documents are linked
    if their Jaccard similarity is at least ``percent`` percent. ``miss`` bounds the false negative
    rate of candidate generation at that threshold; the rate is far lower for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    hashes_per_half: int = 3
    miss: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    @property
    def halves(self) -> int:
        """Number of half keys per collection. A pair is missed unless it matches in both."""
        mismatch_prob = 1 - (self.percent / 100) ** self.hashes_per_half
        return math.ceil(math.log(self.miss / 2, mismatch_prob)) if mismatch_prob else 1

    def reached(self, overlap: str, size: str, other_size: str) -> str:
        """Build a SQL predicate that tests the Jaccard threshold from overlap and set sizes."""
        return f"{100 + self.percent} * {overlap} >= {self.percent} * ({size} + {other_size})"

    def links(self, shingles: str, other_shingles: str) -> str:
        """Build a SQL predicate that tests the Jaccard threshold on two full shingle sets."""
        set_exprs = (
            f"array_intersect({shingles}, {other_shingles})",
            shingles,
            other_shingles,
        )
        return self.reached(*[f"bigint(size({expr}))" for expr in set_exprs])


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    The component id is the smallest id in the document's connected component. Null or blank texts
    have no shingles and no links. Rows with the same id count as one document, linked through any
    of its texts. Rows with a null id cannot be linked: they get a null component and are kept.
    """
    sketches = _compute_sketches(docs, similarity)
    components = _find_components(docs, sketches, similarity).toDF("first", "doc_id")
    return sketches.join(broadcast_if_small(components), "doc_id", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(first, doc_id) AS component_id",
        "first IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the input rows that ``find_near_duplicate_groups`` marks as kept, unchanged.

    Rows with the same id are deduplicated, keeping one whose text sorts first (nulls last).
    """
    sketches = _compute_sketches(docs, similarity)
    dropped_ids = _find_components(docs, sketches, similarity).select("high")
    id_counts = sketches.where("doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids = materialize(id_counts.where("count > 1").select("doc_id"))
    retained_docs = _join_on_doc_id(docs, dropped_ids, "left_anti")
    if duplicate_ids.isEmpty():
        return retained_docs
    first_row = F.min_by(F.struct("*"), F.struct(F.col("text").isNull(), "text")).alias(
        "row"
    )
    deduplicated = (
        _join_on_doc_id(retained_docs, duplicate_ids, "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
        .select("row.*")
    )
    return _join_on_doc_id(retained_docs, duplicate_ids, "left_anti").union(
        deduplicated
    )


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_key = get_unused_column_name(docs, "_id")
    return docs.join(
        broadcast_if_small(ids.toDF(join_key)), F.col("doc_id") == F.col(join_key), how
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    kernel = partial(
        minhash.sketches,
        width=similarity.shingle_words,
        halves=similarity.halves,
        hashes_per_half=similarity.hashes_per_half,
    )
    schema = "size BIGINT, digest BINARY, halves ARRAY<BIGINT>"
    sketch_udf = sliced_udf(docs.sparkSession, lambda: kernel, schema)
    return materialize(
        docs.select("doc_id", sketch_udf("text").alias("s")).select("doc_id", "s.*")
    )


def _find_components(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each non-root document (``high``) to the smallest id in its component (``low``)."""
    nodes = sketches.where("size > 0 AND doc_id IS NOT NULL").withColumnRenamed(
        "doc_id", "node"
    )
    digest_matches = with_group_aggregates(
        nodes,
        "digest",
        "node",
        having="low < last",
        low=F.min("node"),
        last=F.max("node"),
    )
    exact_duplicates = materialize(
        digest_matches.where("low < node").select("low", "node", "digest")
    )
    keyed_nodes = _find_shared_half_keys(
        nodes.join(
            broadcast_if_small(exact_duplicates), ["node", "digest"], "left_anti"
        )
    )

    kernel = partial(minhash.shingle_lists, width=similarity.shingle_words)
    shingles = sliced_udf(docs.sparkSession, lambda: kernel, "ARRAY<BIGINT>")("text")
    candidates = _join_on_doc_id(
        docs.select("doc_id", "text"), keyed_nodes.select("node"), "left_semi"
    )
    shingle_sets, followers = materialize_all(
        candidates.select("doc_id", shingles).toDF("node", "shingles"),
        _get_bucket_followers(keyed_nodes),
    )

    leader_links = _find_leader_links(followers, shingle_sets, similarity)
    components = contract_to_stars(
        leader_links.union(exact_duplicates.select("low", "node"))
    )

    unresolved = _find_unresolved_followers(
        followers, components, shingle_sets, similarity
    )
    if unresolved.isEmpty():
        return components
    cross_links = _find_cross_component_links(
        unresolved.join(keyed_nodes, ["node", "size"]), shingle_sets, similarity
    )
    if cross_links.isEmpty():
        return components
    # Merge the component roots first, so their members can be relabeled in a single pass.
    return contract_to_stars(components.union(contract_to_stars(cross_links)))


def _find_shared_half_keys(nodes: DataFrame) -> DataFrame:
    """Return documents that have shared half keys in both collections, along with those keys.

    Each half key is replaced by a hash of the set of documents containing it. This deduplicates
    half keys shared by the same documents, eliminating most table keys without losing candidates.
    """
    shared_keys = with_group_aggregates(
        nodes.select("node", "size", F.explode("halves").alias("half")),
        "half",
        spread_by="node",
        having="holders > 1",
        holders=F.count("*"),
        name=F.bit_xor(F.xxhash64("node")),
    )
    return materialize(
        shared_keys.groupBy("node", "size")
        .agg(
            F.expr("collect_set(name) FILTER (WHERE half & 1 = 0) AS firsts"),
            F.expr("collect_set(name) FILTER (WHERE half & 1 = 1) AS seconds"),
            F.expr(
                "max(struct(holders, name)) FILTER (WHERE half & 1 = 0).name AS commonest"
            ),
            F.sum("holders").alias("company"),
        )
        .where("size(firsts) > 0 AND size(seconds) > 0")
    )


def _get_bucket_followers(keyed_nodes: DataFrame) -> DataFrame:
    """Return each bucket's members except its ``leader``, which has the most half-key matches."""
    members = (
        keyed_nodes.withColumn("first", F.explode("firsts"))
        .withColumn("second", F.explode("seconds"))
        .select(
            F.xxhash64("first", "second").alias("bucket"), "node", "size", "company"
        )
    )
    leader = F.min(F.struct((-F.col("company")).alias("rarity"), "node", "size"))
    with_leader = with_group_aggregates(
        members,
        "bucket",
        "node",
        having="members > 1",
        leader=leader,
        members=F.count("*"),
    )
    return with_leader.where("node != leader.node").select(
        "bucket", "node", "size", "leader"
    )


def _count_blocks() -> Column:
    """Return an aggregate for the number of blocks needed to hold a group's shingle sets."""
    return F.ceil(F.sum("size") / BLOCK_SHINGLES)


def _salt_by_size(df: DataFrame, key: str) -> DataFrame:
    """Materialize rows with one ``salt`` per block of their key, to limit costly join replication."""
    with_salt_counts = with_group_aggregates(df, key, "node", salts=_count_blocks())
    return materialize(
        with_salt_counts.select(*df.columns, salt("node", F.col("salts")).alias("salt"))
    )


def _find_leader_links(
    followers: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each follower-leader pair once, replicating the leader's set per follower block."""
    size_compatible = followers.where(
        similarity.reached("least(size, leader.size)", "size", "leader.size")
    )
    pairs = size_compatible.selectExpr(
        "node", "size", "leader.node AS other"
    ).distinct()
    pairs = _salt_by_size(pairs, "other")
    return materialize(
        pairs.join(shingle_sets, "node")
        .join(
            replicate_for_salts(pairs, shingle_sets.toDF("other", "others"), "other"),
            ["other", "salt"],
        )
        .where(similarity.links("shingles", "others"))
        .selectExpr("least(node, other) AS low", "greatest(node, other) AS high")
    )


def _find_unresolved_followers(
    followers: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return followers that could still link to another ``component`` in one of their buckets.

    ``shared`` counts their shingles that occur in other components, an upper bound on any overlap.
    """
    labeled = followers.join(
        broadcast_if_small(components), F.col("node") == F.col("high"), "left"
    )
    labeled = labeled.selectExpr(
        "bucket", "node", "size", "coalesce(low, node) AS component"
    )
    spans_components = F.min("component") < F.max("component")
    member_cols = ["node", "size", "component"]
    mixed_buckets = with_group_aggregates(
        labeled, "bucket", "node", having="mixed", mixed=spans_components
    )
    candidates = materialize(mixed_buckets.select(member_cols).distinct())
    shingles = shingle_sets.join(broadcast_if_small(candidates), "node").select(
        *member_cols, F.explode("shingles").alias("shingle")
    )
    return materialize(
        with_group_aggregates(
            shingles, "shingle", "node", having="mixed", mixed=spans_components
        )
        .groupBy(member_cols)
        .agg(F.count("*").alias("shared"))
        .where(similarity.reached("shared", "size", "shared"))
    )


def _find_cross_component_links(
    unresolved: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find links by probing the candidate groups that share one of a document's ``firsts`` keys.

    Each large component forms its own group (``shelf``); other documents are grouped by their most
    frequent half key. Groups are split into blocks of bounded size, producing one row per document
    and block rather than per document pair. A document only probes higher-ranked components, so
    members of a large component are never compared with each other.
    """
    ranked = with_group_aggregates(
        unresolved, "component", "node", bulk=_count_blocks()
    ).selectExpr(
        *("node", "size", "shared", "firsts"),
        "struct(bulk, component) AS rank",
        "if(bulk > 1, xxhash64(component), commonest) AS shelf",
    )
    with_block_counts = with_group_aggregates(
        ranked, "shelf", "node", blocks=_count_blocks()
    )
    members = materialize(with_block_counts.join(shingle_sets, "node"))

    half_keys = members.withColumn("salt", salt("node")).withColumn(
        "half", F.explode("firsts")
    )
    bound_exprs = map(
        F.expr, ("max(rank) AS rank", "max(shared) AS shared", "min(size) AS size")
    )
    group_bounds = half_keys.groupBy("half", "shelf", "blocks").agg(
        F.struct(*bound_exprs).alias("other")
    )
    prefilter = "rank < other.rank AND " + similarity.reached(
        "least(shared, other.shared)", "size", "other.size"
    )
    key_matches = half_keys.drop("shelf", "blocks").join(
        replicate_for_salts(half_keys, group_bounds, "half"), ["half", "salt"]
    )
    candidate_groups = (
        key_matches.where(prefilter)
        .select("node", "size", "shelf", "blocks")
        .distinct()
    )
    candidate_groups = _salt_by_size(candidate_groups, "shelf")
    block_id = F.expr("explode(sequence(0, blocks - 1))").alias("block")
    probes = (
        members.drop("shelf", "blocks")
        .join(candidate_groups, ["node", "size"])
        .select("*", block_id)
    )
    blocks = members.groupBy(
        "shelf", F.expr("pmod(xxhash64(node), blocks) AS block")
    ).agg(
        F.collect_list(F.struct("rank", "size", "shared", "shingles")).alias("bundle")
    )
    link_predicate = (
        f"other -> {prefilter} AND {similarity.links('shingles', 'other.shingles')}"
    )
    linked_components = (
        f"array_distinct(filter(bundle, {link_predicate}).rank.component)"
    )
    replicated_blocks = replicate_for_salts(
        candidate_groups.select("shelf", "salt", block_id), blocks, "shelf", "block"
    )
    return materialize(
        null_safe_join(probes, replicated_blocks, ["shelf", "block", "salt"], "inner")
        .where(f"exists(bundle, {link_predicate})")
        .selectExpr("rank.component", f"explode({linked_components}) AS other")
        .selectExpr(
            "least(component, other) AS low", "greatest(component, other) AS high"
        )
    )
