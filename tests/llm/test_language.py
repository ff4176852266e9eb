"""Language identification classifies held-out documents using only their text."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from careatlas.llm import queries
from careatlas.llm.language import (
    identify_language,
    keep_known_languages,
    train_language_model,
)
from careatlas.sources.tables import read_table
from tests.llm.corpus import SYLLABLES, documents, generate_text, with_clashing_columns

TRAINING_ROWS = [
    (n, generate_text(40, (name, n), name), name)
    for name in SYLLABLES
    for n in range(60)
]
UNIDENTIFIABLE_TEXTS = [None, "", " \n", "12 345 !!! 😀"]


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [
        (0, generate_text(40, 0), None),
        *[(0, text, "xx") for text in UNIDENTIFIABLE_TEXTS],
    ]
    return train_language_model(
        with_clashing_columns(documents(spark, TRAINING_ROWS + unusable_rows))
    )


def predict_languages(spark, model, texts):
    docs_df = with_clashing_columns(
        documents(spark, [(None, text, "wrong") for text in texts])
    )
    return [
        (row.lang_pred, row.score)
        for row in identify_language(docs_df, model).collect()
    ]


def test_family_classifiers_precede_pairwise_classifiers(model):
    assert model.families == (("de", "en"), ("es", "fr"))
    assert model.machines(model.families)[2:] == [(["de"], ["en"]), (["es"], ["fr"])]


def test_classifies_held_out_texts_of_varying_length(spark, model):
    cases = [
        (language, num_words)
        for language in SYLLABLES
        for num_words in (*range(6, 30), 30_000)
    ]
    predictions = predict_languages(
        spark,
        model,
        [
            generate_text(num_words, num_words, language)
            for language, num_words in cases
        ],
    )
    assert [language for language, _ in predictions] == [
        language for language, _ in cases
    ]
    assert all(0.5 < score <= 1 for _, score in predictions)


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(2000, 1, 'en')} {generate_text(20_000, 1, 'es')}"
    assert predict_languages(spark, model, [text])[0][0] == "es"


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    assert predict_languages(spark, model, UNIDENTIFIABLE_TEXTS) == [
        ("und", 0.0)
    ] * len(UNIDENTIFIABLE_TEXTS)
    supported_text = generate_text(30, "clean", "fr")
    unsupported_text = "这是一段完全不同的文字" * 20
    docs_df = with_clashing_columns(
        documents(
            spark,
            [
                (1, t)
                for t in [
                    *UNIDENTIFIABLE_TEXTS,
                    unsupported_text,
                    supported_text,
                    supported_text,
                ]
            ],
        )
    )
    filtered_df = keep_known_languages(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and [row.text for row in filtered_df.collect()] == [supported_text] * 2
    )


def test_capped_training_sample_ignores_ids_order_and_duplicates(spark):
    perturbed_rows = [
        (None, *row[1:]) for row in TRAINING_ROWS[::-1] + TRAINING_ROWS[:1] * 200
    ]
    baseline_model, perturbed_model = (
        train_language_model(documents(spark, rows), examples_per_language=20)
        for rows in (TRAINING_ROWS, perturbed_rows)
    )
    assert baseline_model.weights.any() and np.array_equal(
        baseline_model.weights, perturbed_model.weights
    )


def test_handles_three_language_family_and_label_without_family(spark):
    label_map = {"en": "nl", "de": "de", "fr": "sv", "es": "invented"}
    relabeled_model = train_language_model(
        documents(
            spark, [(n, text, label_map[label]) for n, text, label in TRAINING_ROWS]
        )
    )
    assert relabeled_model.families == (("de", "nl", "sv"), ("invented",))
    predictions = predict_languages(
        spark,
        relabeled_model,
        [generate_text(30, "new", language) for language in label_map],
    )
    assert [language for language, _ in predictions] == list(label_map.values())


def test_handles_single_language_and_empty_training_sets(spark):
    single_language_model = train_language_model(documents(spark, TRAINING_ROWS[:3]))
    assert predict_languages(spark, single_language_model, ["text"]) == [("en", 1.0)]
    empty_model = train_language_model(documents(spark, []))
    assert predict_languages(spark, empty_model, ["text"]) == [("und", 0.0)]
    assert predict_languages(spark, single_language_model, []) == []
    assert (
        keep_known_languages(
            documents(spark, [(1, "text"), (2, "1")]), empty_model
        ).count()
        == 1
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "lang").collect()
    )
    rows = queries.language_report(spark, sample_dir).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
