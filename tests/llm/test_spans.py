"""Secret and PII detection: exact spans, corpus-based classification, and redaction.

All credentials, names and numbers in this module are synthetic test data.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from careatlas.llm import queries
from careatlas.llm.personal_data import find_personal_data, redact_personal_data
from careatlas.llm.secret_scan import find_secrets, redact_secrets
from careatlas.llm.weak_supervision import LabelModel
from careatlas.operators.frames import create_small_dataframe
from careatlas.sources.tables import read_table, write_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    generate_text,
    with_clashing_columns,
)


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match):
    reversed_digits = extract_digits(match)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_FRAGMENTS = [
    *"=:\"' é😀\nſ",
    *"token Token= API_KEY: AKIA ab".split(),
    "Q7" * 4,
    "0af3" * 3,
]
PII_FRAGMENTS = [*"..@@ -+_(é😀\n", *"a b.c 0 1.2 255. 256 4242 42424242 +1".split()]
REPORTS = {
    "secrets": (queries.secret_report, SECRET_RULES, SECRET_FRAGMENTS),
    "personal": (queries.personal_data_report, PII_RULES, PII_FRAGMENTS),
}
LEAKED = "x8Kq2Lm9Zt4Rv7Wp"
COPIED = "Jd7Hs2Kf9Lq4Mz6T"


def assert_report_follows_rules(report_df, rules, texts):
    rows = report_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        expected_spans = sorted(
            (match.start(), rank, kind, match.end())
            for rank, (kind, (pattern, is_valid)) in enumerate(rules.items())
            for match in filter(is_valid, re.finditer(pattern, texts[row.doc_id] or ""))
        )
        serialized_spans = [
            f"{kind}:{start}:{end}" for start, _, kind, end in expected_spans
        ]
        assert set(serialized_spans) <= set(row.spans.split(",")), texts[row.doc_id]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in rules] == [
            sum(span[2] == kind for span in expected_spans) for kind in rules
        ]
    return rows


@pytest.mark.parametrize("name", REPORTS)
def test_high_confidence_spans_match_reference_regexes(spark, tmp_path, plans, name):
    job, rules, fragments = REPORTS[name]
    rng = random.Random(name)
    random_texts = [
        "".join(rng.choices(fragments, k=size)) for size in [*[40] * 1500, 100_000]
    ]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *random_texts, "a@b.c_d@e.f", "secret=token: abcdefgh"]
        )
    )
    write_table(
        with_clashing_columns(documents(spark, texts.items())),
        str(tmp_path),
        "documents",
    )
    report_df = job(spark, str(tmp_path))
    rows = assert_report_follows_rules(report_df, rules, texts)
    assert all(sum(row[f"n_{kind}"] for row in rows) > 5 for kind in rules)
    assert_no_python_udfs(plans(report_df))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_follow_rules_on_sample_data(spark, sample_dir, name):
    job, rules, _ = REPORTS[name]
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    for row in assert_report_follows_rules(job(spark, sample_dir), rules, texts):
        assert not row.spans or re.search("[0-9]{2}", texts[row.doc_id])


@pytest.mark.parametrize("redact", [redact_secrets, redact_personal_data])
def test_redaction_preserves_clean_edge_case_and_long_texts(spark, redact):
    long_texts = [
        "z" * 300_000 + " @",
        "1 " * 200_000,
        "+1" + "(" * 300_000,
        "eyJ" * 100_000 + " 1",
    ]
    docs_df = with_clashing_columns(
        documents(spark, [(None, text) for text in [*EDGE_CASE_TEXTS, *long_texts]])
    )
    assert sorted(redact(docs_df).collect(), key=repr) == sorted(
        docs_df.collect(), key=repr
    )
    assert redact(documents(spark, [])).collect() == []


def test_owner_count_distinguishes_examples_from_leaks(spark, tiny_tasks):
    leaked_token = f"ghp_{LEAKED}{LEAKED}"
    example_token = f"ghp_{COPIED}{COPIED}"
    rows = [
        *[
            (n, f"token={COPIED} {example_token}", "en", f"owner{n % 3}")
            for n in range(30)
        ],
        *[(n, f"token={LEAKED}", "en", "careless") for n in range(30, 60)],
        *[(60, f"password: changeme1 {leaked_token}", "en", None)] * 2,
    ]
    secrets_df = find_secrets(documents(spark, rows))
    assert set(
        secrets_df.groupBy("kind", "verdict", "owners", "repositories")
        .count()
        .collect()
    ) == {
        ("assign", "example", 3, 30, 30),
        ("assign", "live", 1, 30, 30),
        ("assign", "weak", 1, 1, 2),
        ("vendor", "live", 1, 1, 2),
    }


def test_redacts_secret_values_and_preserves_examples(spark):
    example = f"token={COPIED}"
    raw_text = f"\ufeffé😀 secret = '{'0af3' * 8}', db://me:{LEAKED}@host {example} Bearer {LEAKED}"
    rows = [(n, example, "en", f"owner{n}") for n in range(5)]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, (None, raw_text), (None, raw_text), (None, "clean")])
    )
    redacted_text = f"\ufeffé😀 secret = '<ASSIGN>', db://me:<URL_PASSWORD>@host {example} Bearer <BEARER>"
    result_df = redact_secrets(docs_df)
    assert result_df.columns == docs_df.columns
    assert sorted(row.text for row in result_df.collect()) == [
        "clean",
        *[example] * 5,
        redacted_text,
        redacted_text,
    ]


def test_labeling_functions_detect_pii_missed_by_high_confidence_patterns(spark):
    cases = {
        "Dear Maria Schmidt, hello": "Dear <NAME>, hello",
        "ask Dr. Zorblat Quuxen today": "ask Dr. <NAME> today",
        "they live at 12 Maple Street now": "they live at <ADDRESS> now",
        "call (555) 010-4477": "call <PHONE>",
        "or +1 (555) 010-4477.": "or <PHONE>.",
        "ssn 123-45-6789": "ssn <SSN>",
        "card 4242 4242 4242 4241 mistyped": "card <CARD> mistyped",
        "to DE00 1234 5678 9012 3456 78 please": "to <IBAN> please",
        "me@mail.example.com": "<EMAIL>",
        "under the General Public License": None,
        "in Upper Zorblat Valley": None,
        "version 10.300.2.7": None,
        "isbn 9780000000001": None,
        "part 000-00-0000": None,
    }
    docs_df = documents(
        spark, enumerate([*cases, *[generate_text(50, seed) for seed in range(20)]])
    )
    result = (
        redact_personal_data(with_clashing_columns(docs_df))
        .orderBy("doc_id")
        .take(len(cases))
    )
    assert [row.text for row in result] == [
        redacted_text or text for text, redacted_text in cases.items()
    ]
    assert all(0 < row.probability < 1 for row in find_personal_data(docs_df).collect())


def test_label_model_learns_accuracies_without_ground_truth(spark):
    true_accuracies = {"a": 0.95, "b": 0.85, "c": 0.6, "d": 0.6}
    rng = random.Random(0)

    def simulate_row(label):
        votes = [
            (rng.random() < 0.8) * (label if rng.random() < accuracy else -label)
            for accuracy in true_accuracies.values()
        ]
        return (label, *votes, ["telling"] if rng.random() < 0.5 + 0.3 * label else [])

    rows = [simulate_row(rng.choice([1, -1])) for _ in range(20_000)]
    schema = "truth INT, a INT, b INT, c INT, d INT, traits ARRAY<STRING>"
    train_df = create_small_dataframe(spark, rows[5000:], schema)
    held_out = rows[:5000]
    model = LabelModel.fit(train_df.drop("truth"), dict.fromkeys(true_accuracies, 0.7))
    assert model.reliabilities == pytest.approx(true_accuracies, abs=0.03)

    predictions = (
        create_small_dataframe(spark, held_out, schema)
        .select("truth", model.probability())
        .collect()
    )
    model_correct = sum(
        (label > 0) == (probability > 0.5) for label, probability in predictions
    )
    majority_vote_correct = sum((row[0] > 0) == (sum(row[1:5]) > 0) for row in held_out)
    assert (
        model_correct > 0.9 * len(held_out)
        and model_correct > majority_vote_correct + 300
    )
