"""Find, collect and redact text spans using only built-in Spark functions.

A span has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point offsets.
Processing time is near-linear in the length of the text, regardless of the number of spans.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careatlas.llm.frames import broadcast_if_small, row_key, get_unused_column_name
from careatlas.sources.scratch import materialize

CONTEXT_CHARACTERS = 40

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class Pattern:
    """A span kind, its Java regex, and a cheap prefilter regex that any matching text must pass."""

    kind: str
    expression: str
    hint: str = ""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in the body reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the running sums or maxima of an array of counts, doubling the stride each pass."""

    def scan(counts: Column) -> Column:
        passes = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(counts), F.lit(1))).cast("int")
        )
        return F.aggregate(
            F.transform(passes, lambda exponent: F.pow(F.lit(2), exponent).cast("int")),
            counts,
            lambda acc, stride: F.transform(
                acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - stride)))
            ),
        )

    return let(values, scan)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract each span's substring, slicing as UTF-32 for constant-time access by offset."""

    def slice_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substring(utf32, 4 * span.start + 1, 4 * (span.end - span.start))
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: slice_span(utf32, s)),
    )


def find_matches(
    docs: DataFrame, patterns: Sequence[Pattern], *passthrough_cols: Column
) -> DataFrame:
    """Return one row per leftmost, non-overlapping match of each pattern in each text.

    Each match has its document's ``row`` key, its ``kind``, its pattern's list index as ``rank``,
    ``start``, ``end`` and ``value``, and the context ``before`` and ``after`` it. The context stops
    at the adjacent match of the same pattern.
    """
    text = F.col("text")
    match_arrays = [
        F.when(
            text.rlike(hint) if hint else text.isNotNull(),
            F.concat(
                *[_match_pattern(text, pattern, rank) for rank, pattern in hint_group]
            ),
        ).otherwise(F.array())
        for hint, hint_group in groupby(
            enumerate(patterns), lambda entry: entry[1].hint
        )
    ]
    # inline_outer stops Spark from running the regexes a second time to filter out empty arrays.
    doc_matches = docs.select(
        row_key().alias("row"),
        *passthrough_cols,
        F.concat(*match_arrays).alias("found"),
    )
    return (
        doc_matches.select("*", F.inline_outer("found"))
        .drop("found")
        .where("kind IS NOT NULL")
    )


def with_spans(
    docs: DataFrame, spans: DataFrame, output_col: str = "spans"
) -> DataFrame:
    """Add an array of each document's spans, sorted by start then rank; empty if it has none.

    ``spans`` holds ``find_matches`` rows with a ``certain`` flag. An uncertain span is dropped if
    another span contains it.
    """
    spans = materialize(spans.select("row", "start", "rank", "end", "kind", "certain"))
    span_window = Window.partitionBy("row").orderBy(
        "start", F.desc("end"), F.desc("certain"), "rank"
    )
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    join_key = get_unused_column_name(docs, "_row")
    spans_col = get_unused_column_name(docs, "_found")
    spans_by_doc = (
        spans.repartition("row")
        .distinct()
        .withColumn("covered", F.zeroifnull(max_previous_end))
        .where("certain OR end > covered")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct(*spans.columns[1:]))))
        .toDF(join_key, spans_col)
    )
    return (
        docs.withColumn(join_key, row_key())
        .join(broadcast_if_small(spans_by_doc, spans), join_key, "left")
        .withColumn(output_col, F.coalesce(spans_col, F.array()))
        .drop(join_key, spans_col)
    )


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span in ``text`` with ``<KIND>``; overlapping spans share one placeholder."""
    spans_col = get_unused_column_name(docs, "_spans")
    text, doc_spans = F.col("text"), F.col(spans_col)

    def replace_spans(max_ends: Column) -> Column:
        def build_gap(start: Column, i: Column) -> Column:
            end = F.coalesce(F.get(doc_spans, i).start, F.length(text))
            return F.struct(start.alias("start"), F.greatest(start, end).alias("end"))

        def build_placeholder(span: Column, i: Column) -> Column:
            return F.when(span.start >= max_ends[i], F.format_string("<%S>", span.kind))

        gaps = extract_span_texts(text, F.transform(max_ends, build_gap))
        placeholders = F.transform(doc_spans, build_placeholder)
        return F.array_join(
            F.zip_with(gaps, placeholders, lambda a, b: F.concat_ws("", a, b)), ""
        )

    max_ends = prefix_scan(F.array_prepend(doc_spans.end, 0), F.greatest)
    redacted_text = F.when(
        F.size(doc_spans) > 0, let(max_ends, replace_spans)
    ).otherwise(text)
    return (
        with_spans(docs, spans, spans_col)
        .withColumn("text", redacted_text)
        .drop(spans_col)
    )


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def _match_pattern(text: Column, pattern: Pattern, rank: int) -> Column:
    """Return a pattern's matches. Spark gives no offsets, so they come from match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths),
            lambda end, i: F.struct(
                F.lit(pattern.kind).alias("kind"),
                F.lit(rank).alias("rank"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern.expression), 0),
        lambda matches: F.when(
            F.size(matches) > 0,
            let(
                F.split(text, pattern.expression),
                lambda gaps: locate_matches(matches, gaps),
            ),
        ).otherwise(F.array()),
    )
