"""Event logs are replayed into the correct messages, and rendered text round-trips exactly."""

from __future__ import annotations

import hashlib
import random

from careatlas.llm import chat
from careatlas.operators.frames import create_small_dataframe
from tests.llm.corpus import assert_no_python_udfs, with_clashing_columns

# All conversations in this module are synthetic test data.
SCHEMA = "conv_id LONG, turn LONG, message_id INT, seq INT, kind STRING, role STRING, text STRING"


def run_fold_events(spark, events, **options):
    return chat.replay_events(
        with_clashing_columns(create_small_dataframe(spark, events, SCHEMA)), **options
    )


def collect_turns(messages_df):
    parts = (
        chat.parse_conversations(
            chat.render_conversations(with_clashing_columns(messages_df))
        )
        .orderBy("part")
        .collect()
    )
    return [tuple(turn) for part in parts for turn in part.turns]


def test_applies_deltas_edits_regenerations_and_deletions_in_order(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "Helo"),
        (1, 1, 0, 2, "message", "assistant", None),
        (1, 1, 0, 3, "delta", None, "Pardon"),
        (1, 0, 0, 4, "edit", None, "Hello"),
        (1, 1, 0, 5, "regenerate", None, ""),
        (1, 1, 0, 6, "delta", None, "Ha"),
        (1, 1, 0, 7, "delta", None, "Ha"),
        (1, 1, 0, 7, "delta", None, "Ha"),
        (1, 2, 0, 8, "message", "user", "Oops"),
        (1, 2, 0, 9, "delete", None, None),
        (1, 2, 0, 10, "delta", None, "too late"),
        (1, 3, 0, 11, "delete", "user", None),
        (1, 3, 0, 12, "edit", None, "Back"),
        (1, 3, 0, 13, "rating", None, "five stars"),
        (1, 3, 0, 14, None, None, "noise"),
    ]
    random.Random(0).shuffle(events)
    (row,) = chat.render_conversations(run_fold_events(spark, events)).collect()
    assert row.text == (
        "### user: Hello</turn>\n### assistant: HaHa</turn>\n### user: Back</turn>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["HaHa"]


def test_orders_nulls_and_ties_deterministically(spark):
    events = [
        (None, None, 0, 0, "message", "user", "last"),
        (None, 0, 2, 0, "message", None, None),
        (None, 0, None, 5, "delta", "user", "c"),
        (None, 0, None, 5, "delta", "user", "b"),
        (None, 0, None, None, "delta", "user", "a"),
    ]
    assert collect_turns(run_fold_events(spark, events)) == [
        ("user", "abc"),
        ("", ""),
        ("user", "last"),
    ]


def test_escapes_template_delimiters_in_text_and_roles(spark, plans):
    rng = random.Random(1)
    fragments = [
        "#",
        "###",
        "### user: ",
        "\\",
        "</turn>",
        "</turn>\n",
        "<",
        "/",
        ": ",
        "😀",
        "\ufeff",
    ]

    def generate_noise():
        return "".join(rng.choices([*fragments, "\n", "$1"], k=rng.randint(0, 8)))

    turns = [
        (rng.choice(["assistant", generate_noise()]), generate_noise())
        for _ in range(700)
    ]
    turns.append(("assistant", "é very long " * 50_000))
    events = [(1, n, 0, n, "message", *turn) for n, turn in enumerate(turns)]
    messages_df = run_fold_events(spark, events, turns_per_part=100)
    assert collect_turns(messages_df) == turns

    rendered_df = chat.render_conversations(messages_df)
    parts = [row.text for row in rendered_df.orderBy("part").collect()]
    assert len(parts) == 8
    assert "".join(parts).count("###") == "".join(parts).count("</turn>") == len(turns)

    digests_df = chat.compute_conversation_digests(rendered_df)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    plain_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    plain_sha, loss_sha = (
        hashlib.sha256(text.encode()).hexdigest() for text in (plain_text, loss_text)
    )
    expected = (
        1,
        len(turns),
        plain_sha,
        len(loss_text),
        loss_sha,
        sum(map(len, parts)),
    )
    assert [tuple(row) for row in digests_df.collect()] == [expected]
    assert_no_python_udfs(plans(digests_df))


def test_replay_and_rendering_use_one_shuffle(spark, plans):
    (plan,) = plans(
        chat.render_conversations(
            run_fold_events(spark, [(1, 0, 0, 0, "message", "user", "Hi")])
        )
    )
    assert plan.count("Exchange") == 1


def test_empty_log_returns_no_conversations(spark):
    assert (
        chat.compute_conversation_digests(
            chat.render_conversations(run_fold_events(spark, []))
        ).collect()
        == []
    )
