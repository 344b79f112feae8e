"""Round-trip tests between conversations and training examples. All turns are synthetic."""

import random
from collections import Counter, defaultdict

from shiftledger.llm.chat import ChatTemplate, expand_conversations, extract_target_text
from shiftledger.llm.jobs import chat_example_report
from shiftledger.operators.frames import create_constant_df
from tests.llm.corpus import to_multiset, sha256

TEMPLATE = ChatTemplate()


def make_turns_df(spark, rows):
    turns_df = create_constant_df(
        spark, "conv_id BIGINT, turn BIGINT, role STRING, text STRING", rows
    )
    return turns_df.selectExpr("*", "1 AS turns", "2 AS cuts", "3 AS header")


def make_edge_case_turns():
    rng = random.Random(6)
    fragments = [
        *TEMPLATE.controls,
        TEMPLATE.escape,
        "<",
        "|end|>",
        "\\",
        "$1",
        "\n",
        "😀",
        "ok",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    roles = ["user", "assistant", "assistant", "system", None, "assistant<|text|>"]
    rows = [
        (
            conv_id,
            rng.choice([turn, turn, 0, None]),
            rng.choice(roles),
            rng.choice([random_text(), None]),
        )
        for conv_id in [*range(40), None]
        for turn in range(200 if conv_id == 7 else rng.randint(1, 6))
    ]
    return rows + rows[:5] + [(50, 0, "assistant", "long " * 50_000)]


def group_turns_by_conversation(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def test_renders_expected_text_and_loss_span(spark):
    rows = [(1, 2, "user", "Bye"), (1, 1, "assistant", "a</s>"), (1, 0, "user", "Hi")]
    (example,) = expand_conversations(
        make_turns_df(spark, rows), keep_unanswered=False
    ).collect()
    assert (
        example.text
        == "<|turn|>user<|text|>Hi<|end|><|turn|>assistant<|text|>a<␛/s><|end|>"
    )
    assert example.text[example.loss_start : example.loss_end] == "a<␛/s>"


def test_each_example_has_full_context_and_targets_only_its_reply(spark):
    expected = Counter(
        (conv_id, tuple(turns[:n]), text if role == "assistant" else "")
        for conv_id, turns in group_turns_by_conversation(
            make_edge_case_turns()
        ).items()
        for n, (role, text) in enumerate(turns, start=1)
        if role == "assistant" or n == len(turns)
    )
    examples_df = expand_conversations(make_turns_df(spark, make_edge_case_turns()))
    parsed_rows = examples_df.select(
        "*", TEMPLATE.read_turns(examples_df.text), extract_target_text()
    ).collect()
    assert (
        Counter(
            (row.conv_id, tuple(map(tuple, row[-2])), row[-1]) for row in parsed_rows
        )
        == expected
    )
    for row in parsed_rows:
        assert (
            list(map(row.text.count, TEMPLATE.controls)) == [row.n_turns] * 3 + [0] * 5
        )


def test_report_covers_every_turn_and_each_reply_once(spark):
    def summarize_conversation(conv_id, turns):
        replies = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        return conv_id, len(turns), sha256(transcript), len(replies), sha256(replies)

    report_df = chat_example_report(make_turns_df(spark, make_edge_case_turns()))
    expected = Counter(
        summarize_conversation(*entry)
        for entry in group_turns_by_conversation(make_edge_case_turns()).items()
    )
    assert to_multiset(report_df, *report_df.columns[:5]) == expected


def test_empty_input_returns_empty_report(spark):
    assert chat_example_report(make_turns_df(spark, [])).collect() == []
