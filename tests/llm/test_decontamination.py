"""Copied and re-parameterized benchmark questions are flagged, and other texts are not.

The questions in this module are synthetic test data.
"""

from __future__ import annotations

import re

from careatlas.llm import queries
from careatlas.llm.decontamination import drop_contaminated, flag_contamination
from careatlas.operators.frames import create_small_dataframe
from careatlas.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    generate_text,
    with_clashing_columns,
)

QUESTION = (
    "{} walks {} {} to the market with {}. Then {} walks back {} {} without {}. "
    "How many {} has {} walked in all?"
)
ITEM = QUESTION.format(
    "Tom", 3, "miles", "Sue", "Tom", 2, "miles", "Sue", "miles", "Tom"
)
VARIANT = QUESTION.format(
    "Ravi", "12.5", "km", "Noor", "Ravi", "seven", "km", "Noor", "km", "Ravi"
)
INCONSISTENT_VARIANT = QUESTION.format(
    "Ravi", 4, "km", "Noor", "Pia", 9, "days", "Lev", "grams", "Omar"
)
LONG_ITEM = f"die Straße {generate_text(50, 'item')}"
SHORT_ITEM = "What is the capital of Zorbia?"
NUMBER_SEQUENCE = " ".join(map(str, range(20)))
ITEMS = [
    (1, ITEM),
    (2, LONG_ITEM),
    (2, LONG_ITEM),
    (None, SHORT_ITEM),
    (4, NUMBER_SEQUENCE),
]


def make_benchmark(spark, items=(*ITEMS, (5, None), (6, ""), (7, "x"))):
    return with_clashing_columns(
        create_small_dataframe(spark, items, "item_id LONG, text STRING")
    )


def test_flags_only_contaminated_documents(spark, plans):
    words = LONG_ITEM.split()
    cases = {
        ITEM: (1, 25, 0),
        VARIANT: (1, 25, 10),
        ITEM.lower(): (1, 25, 0),
        ITEM.title(): (1, 25, 0),
        "!! ".join(words).upper(): (2, 52, 0),
        " ".join(words[20:33]): (2, 13, 0),
        f"{generate_text(100_000, 'long')} {LONG_ITEM}": (2, 52, 0),
        SHORT_ITEM: (None, 6, 0),
        NUMBER_SEQUENCE: (4, 20, 0),
        INCONSISTENT_VARIANT: None,
        " ".join(words[20:32]): None,
        " ".join(words[::-1]): None,
        " ".join(map(str, range(100, 200))): None,
        "What is the capital of Quuxland?": None,
    }
    rows = [
        (n, f"{generate_text(30, n)} {text} {generate_text(30, -n)}")
        for n, text in enumerate(cases)
    ]
    flags_df = flag_contamination(
        with_clashing_columns(documents(spark, rows)), make_benchmark(spark)
    )
    actual = [
        row[3:] if row.contaminated else None for row in sorted(flags_df.collect())
    ]
    assert actual == list(cases.values())
    assert_no_python_udfs(plans(flags_df))


def test_flags_variants_of_heavily_parameterized_questions(spark):
    drive_template = "{} drives for {} hours at {} mph and {} hours at {} mph. How many miles did {} drive?"
    run_template = "{} ran {} {} in {} minutes, {} {} in {} minutes and {} {} in {} minutes. How far is it?"
    mean_template = "Find the mean of {} and round it."
    convert_template = "Convert {} miles {} yards {} feet to {}."
    numbers = " ".join(map(str, range(100, 120)))
    items = {
        1: drive_template.format("John", 3, 60, 2, 30, "he"),
        2: run_template.format("Tom", 5, "miles", 40, 3, "miles", 25, 2, "miles", 15),
        None: mean_template.format(NUMBER_SEQUENCE),
        4: convert_template.format(5, 300, 2, "meters"),
    }
    cases = {
        drive_template.format("Mary", 4, 50, 5, 20, "she"): (1, 20, 6),
        run_template.format("Noor", 8, "km", 50, 6, "km", 35, 4, "km", 20): (2, 22, 10),
        mean_template.format(numbers): (None, 27, 20),
        convert_template.format(7, 150, 1, "km"): (4, 9, 4),
        run_template.format("Noor", 8, "km", 50, 6, "days", 35, 4, "grams", 20): None,
        numbers: None,
        f"scores of {numbers} and more": None,
    }
    rows = [
        (n, f"{generate_text(30, n)} {text} {generate_text(30, -n)}")
        for n, text in enumerate(cases)
    ]
    docs_df = documents(spark, rows)
    benchmark_df = make_benchmark(spark, items.items())
    flags = sorted(flag_contamination(docs_df, benchmark_df).collect())
    assert [row[3:] if row.contaminated else None for row in flags] == list(
        cases.values()
    )
    assert sorted(
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    ) == [4, 5, 6]


def test_filters_rows_with_null_or_duplicate_ids_independently(spark, tiny_tasks):
    clean_rows = [(None, text) for text in EDGE_CASE_TEXTS] + [
        (1, generate_text(40, 1))
    ]
    contaminated_rows = [
        (None, ITEM),
        (1, VARIANT),
        *[(n // 2, LONG_ITEM) for n in range(80)],
    ]
    result_df = drop_contaminated(
        with_clashing_columns(documents(spark, clean_rows + contaminated_rows)),
        make_benchmark(spark),
    )
    expected = with_clashing_columns(documents(spark, clean_rows)).collect()
    assert sorted(result_df.collect(), key=repr) == sorted(expected, key=repr)


def test_breaks_ties_by_lowest_item_id(spark):
    benchmark_df = make_benchmark(spark, [(9, ITEM), (8, ITEM)])
    flags_df = flag_contamination(documents(spark, [(1, ITEM)]), benchmark_df)
    assert flags_df.collect() == [(1, True, 2, 8, 25, 0)]


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, ITEM)]), make_benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        flag_contamination(documents(spark, []), make_benchmark(spark)).collect() == []
    )


def test_report_flags_ngram_overlap_in_sample_data(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[n : n + 13]) for n in range(len(words) - 12)}

    items = read_table(spark, sample_dir, "benchmark").collect()
    benchmark_ngrams = set().union(*[extract_ngrams(item.text) for item in items])
    docs = read_table(spark, sample_dir, "documents").collect()
    expected = {
        doc.doc_id: bool(benchmark_ngrams & extract_ngrams(doc.text)) for doc in docs
    }
    report_df = queries.contamination_report(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert any(expected.values()) and dict(report_df.collect()) == expected
