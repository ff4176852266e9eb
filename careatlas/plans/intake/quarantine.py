"""Validate source lines before the merge and quarantine the invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.operators.joins import lookup_join
from careatlas.sources.archive import MEASURE_SLOTS, LineArchive, with_measure_slots
from careatlas.sources.scratch import materialize
from careatlas.sources.tables import write_table
from careatlas.vocabulary import KEY

# Row-level validation rules. The repeated_key check is separate, as it depends on earlier lines.
LINE_REJECTION_RULES = {
    "bad_key": rf"{KEY} NOT RLIKE r'^[0-9A-Z]{{1,5}}\z'",
    "long_line": "size(cells) > size(header_cells)",
    "missing_key": f"{KEY} IS NULL",
    "short_line": "size(cells) < size(header_cells)",
    "unreadable_number": " OR ".join(
        f"(value_{slot} IS NULL AND text_{slot} NOT IN ('', '.'))"
        for slot in MEASURE_SLOTS
    ),
}


def validate_lines(archive: LineArchive) -> DataFrame:
    """Return every data line with its comma-separated rejection ``reasons`` (empty if valid).

    Only the first line with a given key can pass, so accepted keys are unique per file.
    """
    lines = archive.data_lines()
    duplicate_keys = materialize(
        lines.where(f"{KEY} IS NOT NULL")
        .groupBy("file_id", KEY)
        .agg(F.min("line_id").alias("first_line_id"), F.count("*").alias("lines"))
        .where("lines > 1")
        .drop("lines")
    )
    rule_exprs = [
        f"{condition} AS {name}" for name, condition in LINE_REJECTION_RULES.items()
    ]
    flagged_lines = with_measure_slots(lines).selectExpr(
        "line_id", "file_id", KEY, "line_text", *rule_exprs
    )
    reasons = [
        F.when(F.col(name), name)
        for name in sorted([*LINE_REJECTION_RULES, "repeated_key"])
    ]
    return (
        lookup_join(flagged_lines, duplicate_keys, ["file_id", KEY])
        .withColumn("repeated_key", F.expr("line_id > first_line_id"))
        .select(
            "line_id",
            "file_id",
            KEY,
            F.concat_ws(",", *reasons).alias("reasons"),
            "line_text",
        )
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all data lines as accepted or quarantined, and return the quarantined lines.

    The two outcomes are partitions of one table, so every line belongs to exactly one of them.
    """
    validated_lines = validate_lines(LineArchive.read(spark, data_dir)).withColumn(
        "outcome", F.expr("if(reasons = '', 'accepted', 'quarantined')")
    )
    written_lines = write_table(
        validated_lines, output_dir, "checked_lines", partition_by=["outcome"]
    )
    return written_lines.where("outcome = 'quarantined'").drop("outcome")
