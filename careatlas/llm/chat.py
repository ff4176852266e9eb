r"""Convert chat event logs to training text with a loss mask, using only built-in functions.

A log has one row per event: ``conv_id``, ``turn`` and ``message_id`` identify a message, ``seq``
orders its events, and ``kind`` determines how ``role`` and ``text`` are applied:

    message, edit, regenerate   replace the content with the text
    delta                       append the text
    delete                      remove the message until its content is replaced

Each final message is rendered as ``### role: text</turn>`` followed by a newline. Roles and texts
are escaped by inserting a backslash into every ``###`` and ``</turn>`` and before every backslash.
Colons in roles are escaped too. This prevents delimiter injection and keeps rendering reversible.

Conversations are split into parts with a bounded number of turns, so that very large ones are
distributed across tasks. Concatenating the parts in order gives the full text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careatlas.llm.frames import broadcast_if_small
from careatlas.llm.spans import extract_span_texts, prefix_scan
from careatlas.operators.joins import null_safe_join
from careatlas.sources.scratch import materialize

TURNS_PER_PART = 256
TRAINED_ROLE = "assistant"
OPENING, SEPARATOR, CLOSING = "### ", ": ", "</turn>\n"

# Listed in tie-break order: a message's events with the same ``seq`` are applied in this order.
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")

_CONTROL_PATTERN = r"\\|#(?<=##)(?=#)|/(?<=</)(?=turn>)"
_TURN_PATTERN = rf"(?s)\A{OPENING}((?:[^\\:]|\\.)*+){SEPARATOR}(.*)"
_PART_KEYS = ("conv_id", "part")


def replay_events(
    events_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay an event log and return the final state of each message.

    Output columns are ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.
    Events are deduplicated, and those with a null or unknown kind are dropped. Null text is treated
    as empty, and a null ``seq`` sorts first. A message takes the last non-null role of its events,
    defaulting to the empty string. Null is a valid id, and null turns go in the last part.
    """
    message_keys = [*_PART_KEYS, "turn", "message_id"]
    sort_keys = [
        F.col("seq"),
        F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind")),
        "text",
        "role",
    ]
    event_window = Window.partitionBy(*message_keys).orderBy(*sort_keys)
    full_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reset_step = F.when(F.col("kind") != "delta", F.col("step"))
    fragments = F.sort_array(F.collect_list(F.struct("step", "text")))
    return (
        events_df.where(F.col("kind").isin(*EVENT_KINDS))
        .selectExpr(
            *("conv_id", "turn", "message_id", "seq", "kind", "role"),
            "coalesce(text, '') AS text",
            f"coalesce(turn DIV {turns_per_part}, {2**63 - 1}) AS part",
        )
        .repartition(*_PART_KEYS)
        .distinct()
        .withColumn("step", F.row_number().over(event_window))
        .withColumns(
            {
                "restart": F.max(reset_step).over(full_window),
                "speaker": F.last("role", ignorenulls=True).over(full_window),
            }
        )
        .where("step >= coalesce(restart, 0)")
        .groupBy(*message_keys)
        .agg(
            F.coalesce(F.max("speaker"), F.lit("")).alias("role"),
            F.array_join(fragments["text"], "").alias("text"),
            F.bool_or(F.col("kind") == "delete").alias("deleted"),
        )
        .where("NOT deleted")
        .drop("deleted")
    )


def render_conversations(
    messages_df: DataFrame, trained_role: str = TRAINED_ROLE
) -> DataFrame:
    """Render final messages into ``text`` and ``loss_spans`` per ``conv_id`` and ``part``.

    Spans are code point offsets into the part's text. They cover the trained role's content and
    exclude the chat template. Messages are ordered by turn, then id. Empty input produces empty
    output.
    """
    escaped_role = _escape(F.col("role"), _CONTROL_PATTERN + "|:")
    turn_struct = F.struct(
        "turn",
        "message_id",
        F.concat(F.lit(OPENING), escaped_role, F.lit(SEPARATOR)).alias("head"),
        _escape(F.col("text"), _CONTROL_PATTERN).alias("body"),
        F.col("role").eqNullSafe(trained_role).alias("trained"),
    )

    def get_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(CLOSING)
        start = end - F.length(turn.body)
        return F.when(turn.trained, F.struct(start.alias("start"), end.alias("end")))

    rendered = F.transform(
        "turns", lambda turn: F.concat(turn.head, turn.body, F.lit(CLOSING))
    )
    end_offsets = prefix_scan(
        F.transform("written", lambda turn_text: F.length(turn_text))
    )
    return (
        messages_df.groupBy(*_PART_KEYS)
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .withColumn("written", rendered)
        .select(
            *_PART_KEYS,
            F.array_join("written", "").alias("text"),
            F.array_compact(F.zip_with("turns", end_offsets, get_loss_span)).alias(
                "loss_spans"
            ),
        )
    )


def parse_conversations(rendered_df: DataFrame) -> DataFrame:
    """Parse rendered ``text`` and add the ``turns`` (role, text) and ``loss_text`` columns."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            _unescape(F.regexp_extract(turn, _TURN_PATTERN, group)) for group in (1, 2)
        )
        return F.struct(role.alias("role"), text.alias("text"))

    span_texts = extract_span_texts(F.col("text"), F.col("loss_spans"))
    return rendered_df.withColumns(
        {
            "turns": F.transform(
                F.array_remove(F.split("text", CLOSING), ""), parse_turn
            ),
            "loss_text": _unescape(F.array_join(span_texts, "")),
        }
    )


def compute_conversation_digests(rendered_df: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests for validating stored conversations against their source.

    Each turn is hashed as role, newline, text, newline. Partial digests cannot be merged, so this
    is the only step that requires a whole conversation to fit in one row. Only multi-part
    conversations are shuffled.
    """
    turn_texts = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    part_struct = F.struct(
        "part", F.array_join(turn_texts, "").alias("plain"), "loss_text"
    )
    counts_df = rendered_df.groupBy("conv_id").count()
    multipart_ids_df = broadcast_if_small(
        materialize(counts_df.where("count > 1").select("conv_id"))
    )
    single_part_df, multipart_df = (
        parse_conversations(
            null_safe_join(rendered_df, multipart_ids_df, ["conv_id"], how)
        ).select(
            "conv_id",
            F.size("turns").alias("n_turns"),
            F.array(part_struct).alias("parts"),
            F.length("text").alias("formatted_chars"),
        )
        for how in ("left_anti", "left_semi")
    )
    merged_df = multipart_df.groupBy("conv_id").agg(
        F.sum("n_turns"),
        F.sort_array(F.flatten(F.collect_list("parts"))),
        F.sum("formatted_chars"),
    )
    loss_text = F.array_join("parts.loss_text", "")
    return single_part_df.union(merged_df).select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.plain", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _escape(text: Column, pattern: str) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), pattern, r"\\$0")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")
