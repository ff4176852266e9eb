"""Convert raw documents to training tokens in five stages, writing the output of each stage.

Each stage consumes the output of the previous one. All but the last preserve their input columns,
including any extra ones, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.llm import bpe
from careatlas.llm.decontamination import drop_contaminated
from careatlas.llm.kernels.vocabulary import TOKEN_ID_DTYPE
from careatlas.llm.language import keep_known_languages, train_language_model
from careatlas.llm.near_duplicates import drop_near_duplicates
from careatlas.llm.secret_scan import redact_secrets
from careatlas.session import session_builder
from careatlas.sources.scratch import resolve_output_folder, temporary_steps
from careatlas.sources.tables import read_table_parallel, read_table, write_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labeled languages and drop documents without a confident match.

    Texts that are null, empty or contain no letters are dropped. A null label alone does not
    cause a document to be dropped.
    """
    return keep_known_languages(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate cluster, and all rows with a null ID."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop each document whose own text contains an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except widely copied example values, and recompute ``n_chars``."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids``, a token count and a lossless round-trip flag.

    Null and empty texts both produce no tokens.
    """
    return (
        bpe.round_trip(docs)
        .withColumn(
            "n_tokens", F.expr(f"octet_length(ids) DIV {TOKEN_ID_DTYPE.itemsize}")
        )
        .withColumn("lossless", F.expr("decoded = coalesce(text, '')"))
        .drop("text", "decoded")
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing a table named after each stage."""
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_table_parallel(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_steps(spark):
            docs = write_table(stage(spark, docs, sf_dir), output_root, name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the final document and token counts."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--data", required=True, help="folder of the documents and the benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the table of each stage"
    )
    args = parser.parse_args()
    tokenized_df = run(session_builder().getOrCreate(), args.data, args.output)
    tokenized_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
