"""All conversations in these tests are synthetic."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardwarden.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
    extract_loss_texts,
)
from cardwarden.llm.corpus import CONVERSATIONS
from cardwarden.llm.queries import chat_windows
from cardwarden.llm.sql import CONVERSATION_DIGESTS
from tests.llm.corpora import create_df, with_conflicting_columns
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_rows,
)

FRAGMENTS = [
    *ChatTemplate().controls,
    "&",
    "&amp;",
    "&#60;s>",
    "<",
    "/s>",
    "\n",
    "\U0001f600",
    "plain words ",
    "é",
]


def make_edge_case_turns():
    rng = random.Random(5)
    rows = [
        (0, -1, "system", "be brief"),
        (1, -1, "system", "s" * 900),
        (2, 40, "assistant", "long " * 20_000),
    ]
    for conv_id in [None, *range(12)]:
        for turn in range(rng.choice([1, 3, 60])):
            text = "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 2, 6, 20])))
            role = rng.choice(
                ["user", "assistant", "user", "assistant", "system", None, "<|sep|>"]
            )
            row = conv_id, rng.choice([turn] * 8 + [7, None]), role, text or None
            rows += [row] * rng.choice([1] * 9 + [2])
    return rows


def test_windows_match_hand_computed_example(spark):
    roles = ["system", *["user", "assistant"] * 3]
    turns = create_df(
        spark,
        CONVERSATIONS.ddl,
        [(1, n, role, f"{role[0]}{n}") for n, role in enumerate(roles)],
    )
    windows = format_conversations(
        turns, budget=25, history_tokens=5, count_tokens=lambda _: F.lit(1)
    )
    first, second = sorted(windows.collect())
    assert (first.first_turn, first.n_context, first.n_tokens) == (0, 0, 25)
    assert [first.text[start:end] for start, end in first.loss_spans] == ["a2", "a4"]
    assert (
        second.text
        == "<s>system<|sep|>s0</s><s>assistant<|sep|>a4</s><s>user<|sep|>u5</s><s>assistant<|sep|>a6</s>"
    )
    assert (
        second.n_context,
        [second.text[start:end] for start, end in second.loss_spans],
    ) == (2, ["a6"])


def test_edge_case_conversations_round_trip_within_token_budget(spark):
    rows, budget = make_edge_case_turns(), 150
    expected_turns = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        expected_turns[conv_id].append((role or "", text or ""))
    turns = with_conflicting_columns(create_df(spark, CONVERSATIONS.ddl, rows))
    windows = format_conversations(turns, budget, history_tokens=50, turns_per_task=4)
    parsed = windows.withColumns(
        {"turns": ChatTemplate().parse(F.col("text")), "loss": extract_loss_texts()}
    )

    actual_turns = defaultdict(list)
    loss_texts = defaultdict(list)
    n_repeated = 0
    for window in sorted(parsed.collect(), key=lambda row: row.first_turn):
        prior_turns, window_turns = actual_turns[window.conv_id], list(
            map(tuple, window.turns)
        )
        system_turns = [turn for turn in prior_turns[:1] if turn[0] == "system"]
        n_history = window.n_context - len(system_turns)
        assert (
            n_history <= 2
            and window_turns[: window.n_context]
            == system_turns + prior_turns[len(prior_turns) - n_history :]
        )
        assert window.first_turn == len(prior_turns) and "[INST]" not in window.text
        assert window.n_tokens <= budget or (
            window.over_budget and len(window_turns) <= len(system_turns) + 1
        )
        prior_turns += window_turns[window.n_context :]
        loss_texts[window.conv_id] += window.loss
        n_repeated += n_history
    assert actual_turns == expected_turns and n_repeated > 20
    assert loss_texts == {
        conv: [text for role, text in conv_turns if role == "assistant"]
        for conv, conv_turns in expected_turns.items()
    }

    unsplit = format_conversations(turns, budget, history_tokens=50)
    assert_same_rows(
        collect_rows(unsplit.drop("loss_spans")),
        collect_rows(windows.drop("loss_spans")),
    )


def test_digests_match_sql_with_one_shuffle_and_no_python_udfs(spark, sample_dir):
    digests = compute_conversation_digests(chat_windows(spark, sample_dir)).drop(
        "formatted_chars", "n_windows"
    )
    assert assert_matches_sql(digests, connect(sample_dir), CONVERSATION_DIGESTS) > 0
    plan = digests.select("*")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and not re.search(
        "Python|Arrow|Pandas|SinglePartition", plan
    )


def test_handles_empty_input_and_rejects_unsafe_templates(spark):
    assert (
        compute_conversation_digests(
            format_conversations(create_df(spark, CONVERSATIONS.ddl, []))
        ).count()
        == 0
    )
    for unsafe_kwargs in ({"role_end": "\n"}, {"turn_end": "<s>"}):
        with pytest.raises(ValueError):
            ChatTemplate(**unsafe_kwargs)
