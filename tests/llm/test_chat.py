from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs
from tallyhouse.llm.chat import (
    COMMON_CONTROL_TOKENS,
    ChatTemplate,
    select_best_branches,
    turns_to_messages,
    format_branches,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.rows import values
from tests.support.sessions import LARGE_DATA_SETTINGS, get_physical_plan, settings

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def rank_conversation_paths(messages):
    by_id = {message[1]: message for message in messages}
    paths = []
    for leaf in by_id.keys() - {message[2] for message in messages}:
        path = [leaf]
        while by_id[path[0]][2] in by_id:
            path.insert(0, by_id[path[0]][2])
        paths.append(
            (-sum(by_id[m][5] or 0 for m in path) / len(path), -len(path), leaf, path)
        )
    return [path for *_, path in sorted(paths)]


def test_best_branches_match_brute_force_ranking(spark):
    rng = Random(0)
    parent_fns = [lambda n: n - 1, lambda n: 0, rng.randrange, lambda n: max(0, n - 2)]
    trees = [
        [
            (
                conv_id,
                n,
                get_parent(n) if n else None,
                "user",
                "made up",
                rng.choice([None, 1.0, 2.0]),
            )
            for n in range(21)
        ]
        for conv_id, get_parent in enumerate(parent_fns)
    ]
    messages_df = with_conflicting_columns(
        spark.createDataFrame(sum(trees, []), MESSAGES_SCHEMA)
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        actual = values(
            select_best_branches(messages_df, 3),
            "conv_id",
            "branch",
            "turn",
            "message_id",
        )
    assert actual == [
        (conv_id, branch, turn, message_id)
        for conv_id, rows in enumerate(trees)
        for branch, path in enumerate(rank_conversation_paths(rows)[:3], 1)
        for turn, message_id in enumerate(path)
    ]


def test_best_branches_handle_orphans_duplicates_and_cycles(spark):
    edges = [(1, 1, 99), (1, 2, 1), (1, 2, 1), (1, None, 1), (None, 1, None)]
    edges += [(2, 1, 2), (2, 2, 1), (2, 3, 2), (2, 4, 4), (2, 5, None)]
    messages_df = spark.createDataFrame(
        [(*edge, None, None, None) for edge in edges], MESSAGES_SCHEMA
    )
    actual = values(
        select_best_branches(messages_df, 5), "conv_id", "turn", "message_id"
    )
    assert actual == [(1, 0, 1), (1, 1, 2), (2, 0, 5)]


def test_template_round_trips_text_and_prevents_turn_injection(spark):
    # Synthetic turns that attempt to inject control tokens into the template.
    rng, template = Random(1), ChatTemplate()
    parts = [
        *COMMON_CONTROL_TOKENS,
        "<|im_end|>",
        "<|im_start|>",
        "<|im_sep|>",
        "\\",
        "<",
        "/s>",
        "é\n",
    ]
    texts = (
        EDGE_CASE_TEXTS
        + ["".join(rng.choices(parts, k=12)) for _ in range(60)]
        + ["ab " * 50_000]
    )
    roles = ["user", "assistant", "assistant", None, "<|im_sep|>\n"]
    rows = [(n % 20, n, rng.choice(roles), text) for n, text in enumerate(texts)]
    formatted_df = format_branches(
        select_best_branches(
            turns_to_messages(spark.createDataFrame(rows, TURNS_SCHEMA))
        )
    )
    parsed_df = formatted_df.withColumns(
        {
            "turns": template.parse(F.col("text")),
            "learned": template.masked_texts(F.col("text"), F.col("loss_spans")),
        }
    )
    conversations = collect_by_key(parsed_df, "conv_id")
    assert len(conversations) == 20
    for conv_id, row in conversations.items():
        expected_turns = [
            (role or "", text or "") for conv, _, role, text in rows if conv == conv_id
        ]
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == expected_turns
        assert row["learned"] == [
            text for role, text in expected_turns if role == "assistant"
        ]
        assert row["text"].count("<|im_end|>") == row["n_turns"] == len(expected_turns)
        assert not any(token in row["text"] for token in COMMON_CONTROL_TOKENS)


def test_keeps_tied_duplicate_and_null_turns_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    messages_df = turns_to_messages(
        with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    assert values(messages_df, "message_id", "text") == [
        (1, "a"),
        (2, "a"),
        (3, "b"),
        (4, "z"),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert (
        values(
            format_branches(
                select_best_branches(spark.createDataFrame([], MESSAGES_SCHEMA))
            )
        )
        == []
    )


def test_template_rejects_unescapable_markers():
    with pytest.raises(ValueError, match="reversibly"):
        ChatTemplate(turn_end="###")


def test_formats_all_sample_turns_without_python_udfs(spark, sample_dir):
    formatted_df = jobs.formatted_conversations(spark, sample_dir)
    assert "Python" not in get_physical_plan(formatted_df)
    turn_count = sum(
        row["n_turns"] for row in collect_by_key(formatted_df, "conv_id").values()
    )
    assert turn_count == len(read_sample_rows(sample_dir, "conversations"))
