"""Detect benchmark contamination in documents, even when numbers, names or units are changed.

Text is tokenized into words and numbers, ignoring case and punctuation. Its template has a typed
placeholder (slot) for every number, unit and name (a capitalized word or a pronoun). Sliding token
windows (n-grams) of the documents are hash-joined with those of the benchmark items, both verbatim
and as templates. Matches at the same offset form a passage, which qualifies only if it has literal
words and fills the item's slots consistently: where the item repeats a value, the passage must
repeat its substitute.

Only built-in functions are used. A fixed-size Bloom filter prunes almost all windows before the
join, so the corpus is not shuffled regardless of benchmark size. The join is salted to handle skew,
since one leaked passage may appear in very many documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.llm.frames import (
    broadcast_if_small,
    replicate_for_salts,
    row_key,
    salt,
    get_unused_column_name,
)
from careatlas.llm.word_lists import NUMBER_WORDS, PRONOUNS, UNITS
from careatlas.sources.scratch import materialize

TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+"

# Templates store hashes for literal words and these codes for placeholders.
NUMBER, UNIT, NAME = 1, 2, 3
_PLACEHOLDERS_SQL = f"({NUMBER}, {UNIT}, {NAME})"

# The Bloom filter has at most 2 ** 21 rows of 64 bits. Each key sets two bits in one row.
_BLOOM_ROW_SQL = "shiftrightunsigned(key, 43)"
_BLOOM_MASK_SQL = (
    "shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63))"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds for matching a document to a benchmark item.

    Windows have ``window`` tokens; a shorter item forms a single window. Items with fewer than
    ``shortest_item`` tokens are too short to match reliably and are skipped. Consistent passages
    must cover ``least_tokens`` of an item, or all of a shorter one. A passage may violate up to
    ``conflict_share`` of the item's repeated values, since two parameters can be equal by chance.

    Slots alone match any list of numbers or names, so a non-verbatim passage needs
    ``least_plain_words`` literal (non-slot) words, or just one if it spans the whole item.
    """

    window: int = 8
    least_tokens: int = 13
    shortest_item: int = 4
    conflict_share: float = 1 / 3
    least_plain_words: int = 4


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per document and matching benchmark item (``item_id``, ``text``).

    ``matched_tokens`` counts how many of the ``item_tokens`` are covered, and ``changed_slots`` how
    many of those have a substituted value. Items that are shorter than a window or contain only
    slots must match verbatim. Null and empty texts match nothing, and the result is empty if either
    input is. Rows are keyed by id and text: duplicates count once, and ids may be null.
    """
    index_df = materialize(_build_benchmark_index(benchmark_df, config))
    widths = [width for (width,) in index_df.select("width").distinct().collect()]
    bloom_df = index_df.groupBy(F.expr(_BLOOM_ROW_SQL).alias("filter_row")).agg(
        F.bit_or(F.expr(_BLOOM_MASK_SQL)).alias("bits")
    )
    might_contain = F.expr(
        f"{_BLOOM_ROW_SQL} = filter_row AND ({_BLOOM_MASK_SQL}) & ~bits = 0"
    )
    probes_df = materialize(
        _build_windows(
            _build_templates(docs_df, "doc_id"), F.lit(widths or [config.window])
        )
        .selectExpr("row", "at", "key", "slice(words, at, width) AS found")
        .join(F.broadcast(bloom_df), might_contain)
        .select("row", "at", "key", "found", salt("row").alias("salt"))
    )
    return (
        _get_consistent_tokens(_find_window_matches(probes_df, index_df), config)
        .groupBy("row", "item", "item_tokens", "place")
        .agg(F.bool_and(F.col("original") != F.col("value")).alias("changed"))
        .groupBy("row", "item", "item_tokens")
        .agg(
            F.count("*").alias("matched_tokens"),
            F.count_if("changed").alias("changed_slots"),
        )
        .where(f"matched_tokens >= least(item_tokens, {config.least_tokens})")
        .select(
            "row.doc_id",
            "row",
            "item.item_id",
            "item_tokens",
            "matched_tokens",
            "changed_slots",
        )
    )


def flag_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return a ``contaminated`` flag and the number of matching items (``n_items``) for each row.

    ``item_id``, ``matched_tokens`` and ``changed_slots`` describe the longest match, with ties
    broken by the lowest item id. They are null for uncontaminated rows.
    """
    matches_df = materialize(find_contamination(docs_df, benchmark_df, config))
    sort_key = F.struct(
        -F.col("matched_tokens"), "item_id", "matched_tokens", "changed_slots"
    )
    summary_df = matches_df.groupBy("row").agg(
        F.count("*").alias("items"), F.min(sort_key).alias("best")
    )
    return (
        docs_df.select("doc_id", row_key().alias("row"))
        .join(broadcast_if_small(summary_df, matches_df), "row", "left")
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "coalesce(items, 0) AS n_items",
            *("best.item_id", "best.matched_tokens", "best.changed_slots"),
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the uncontaminated rows unchanged, including those with null or empty text."""
    key = get_unused_column_name(docs_df, "_row")
    matches_df = materialize(
        find_contamination(docs_df, benchmark_df, config).select("row").toDF(key)
    )
    return (
        docs_df.withColumn(key, row_key())
        .join(broadcast_if_small(matches_df), key, "left_anti")
        .drop(key)
    )


def _build_templates(texts_df: DataFrame, id_column: str) -> DataFrame:
    """Tokenize each text into hashed ``words`` and a ``template`` with placeholder codes."""

    def in_word_list(word: Column, word_list: Sequence[str]) -> Column:
        return word.isin([entry.upper() for entry in word_list])

    def encode_token(token: Column, word: Column) -> Column:
        slot_type = (
            F.when(in_word_list(word, UNITS), UNIT)
            .when(in_word_list(word, PRONOUNS), NAME)
            .otherwise(NUMBER)
        )
        return (
            F.when(word < "A", NUMBER)
            .when(in_word_list(word, NUMBER_WORDS + UNITS + PRONOUNS), slot_type)
            .when(word.startswith(F.substring(token, 1, 1)) & (token != word), NAME)
            .otherwise(F.xxhash64(word))
        )

    tokens = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(TOKEN_PATTERN), 0
    )
    # Case-fold with upper(): lower() would not match letters like U+00DF to their uppercase form.
    return (
        texts_df.select(row_key(id_column).alias("row"), tokens.alias("tokens"))
        .withColumn("folded", F.transform("tokens", lambda token: F.upper(token)))
        .select(
            "row",
            F.transform("folded", lambda word: F.xxhash64(word)).alias("words"),
            F.zip_with("tokens", "folded", encode_token).alias("template"),
        )
    )


def _build_windows(templates_df: DataFrame, widths: Column) -> DataFrame:
    """Emit a template key and a verbatim (``worded``) key for each window, starting at ``at``."""
    starts_sql = (
        "if(size(words) >= width, sequence(1, size(words) - width + 1), array())"
    )
    keys_sql = (
        "xxhash64(0, slice(template, at, width)), xxhash64(1, slice(words, at, width))"
    )
    return (
        templates_df.withColumn("width", F.explode(widths))
        .withColumn("at", F.explode(F.expr(starts_sql)))
        .selectExpr("*", f"posexplode(array({keys_sql})) AS (worded, key)")
    )


def _build_benchmark_index(benchmark_df: DataFrame, config: OverlapConfig) -> DataFrame:
    templates_df = _build_templates(
        benchmark_df.select("item_id", "text").distinct(), "item_id"
    )
    width_sql = f"greatest({config.shortest_item}, least(size(words), {config.window}))"
    return (
        _build_windows(templates_df, F.array(F.expr(width_sql)))
        .selectExpr(
            *("key", "width", "worded", "row AS item", "at AS item_at"),
            "size(words) AS item_tokens",
            "slice(words, at, width) AS originals",
            f"transform(slice(template, at, width), code -> code IN {_PLACEHOLDERS_SQL}) AS slots",
        )
        .where(f"worded = 1 OR width = {config.window}")
    )


def _find_window_matches(probes_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return matching document and benchmark window pairs for every candidate passage.

    Joining on the key alone would pair every window of a numeric table with every number list in
    the benchmark. Since a passage needs a literal word, slot-only templates are instead looked up
    by position within the passages found by the other windows.
    """
    is_slot_only = F.expr("worded = 0 AND array_min(slots)")
    matches_df = probes_df.join(
        replicate_for_salts(probes_df, index_df.where(~is_slot_only), "key"),
        ["key", "salt"],
    )
    slot_only_df = index_df.where(is_slot_only)
    if slot_only_df.isEmpty():
        return matches_df
    passages_df = materialize(
        matches_df.where("worded = 0")
        .selectExpr("row", "salt", "item", "at - item_at AS by")
        .distinct()
    )
    slot_matches_df = (
        passages_df.join(
            replicate_for_salts(passages_df, slot_only_df, "item"), ["item", "salt"]
        )
        .withColumn("at", F.col("item_at") + F.col("by"))
        .join(probes_df, ["row", "salt", "at", "key"])
    )
    return matches_df.unionByName(slot_matches_df.drop("by"))


def _get_consistent_tokens(matches_df: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return consistent passages' tokens: item position (``place``), ``original`` and ``value``."""
    passage_keys = [
        "row",
        "item",
        "item_tokens",
        "worded",
        (F.col("at") - F.col("item_at")).alias("by"),
    ]
    token_struct = F.expr(
        "struct(item_at + pos AS place, slots[pos] AS is_slot, originals[pos] AS original, "
        "col AS value)"
    )
    num_bindings_sql = "size(array_distinct(transform(slots, slot -> array(slot.original, slot.value))))"
    min_literals_sql = f"if(size(tokens) = item_tokens, 1, {config.least_plain_words})"
    return (
        matches_df.select("*", F.posexplode("found"))
        .groupBy(*passage_keys)
        .agg(F.collect_set(token_struct).alias("tokens"))
        .withColumn("slots", F.filter("tokens", lambda token: token.is_slot))
        .where(f"worded = 1 OR size(tokens) - size(slots) >= {min_literals_sql}")
        .withColumn("parameters", F.size(F.array_distinct("slots.original")))
        .where(
            F.expr(f"{num_bindings_sql} - parameters")
            <= F.expr("size(slots) - parameters") * config.conflict_share
        )
        .select("row", "item", "item_tokens", F.inline("tokens"))
    )
