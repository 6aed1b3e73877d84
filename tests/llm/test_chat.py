"""Test path selection against tree traversal, and lossless formatting round trips. All chat turns are synthetic."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from terrapanel.llm import reply_trees
from terrapanel.llm.chat import ChatTemplate, format_conversations, format_reply_trees
from terrapanel.llm.reply_trees import select_best_paths, conversations_to_messages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    get_executed_plan,
    with_conflicting_columns,
)

MESSAGE_SCHEMA = (
    "tree_id INT, message_id INT, parent_id INT, role STRING, text STRING, score DOUBLE"
)
TURN_SCHEMA = "conv_id INT, turn INT, role STRING, text STRING"


def collect_conversation_paths(turns_df) -> dict[tuple[int, int], list[int]]:
    paths = defaultdict(list)
    rows = turns_df.select("tree_id", "branch", "position", "message_id").collect()
    for tree_id, branch, position, message_id in sorted(rows):
        assert position == len(paths[tree_id, branch])
        paths[tree_id, branch].append(message_id)
    return paths


def test_best_paths_match_leaf_to_root_traversal(spark):
    rng, rows, expected = random.Random(0), [], {}
    for tree_id in range(40):
        message_ids = rng.sample(range(100), tree_id + 1)
        parents = {
            message_id: rng.choice(message_ids[max(n - 3, 0) : n] or [None])
            for n, message_id in enumerate(message_ids)
        }
        scores = {message_id: float(rng.randrange(3)) for message_id in message_ids}
        rows += [
            (tree_id, message_id, parents[message_id], "user", "", scores[message_id])
            for message_id in message_ids
        ]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (tree_id, branch): path for branch, path in enumerate(paths[:3], 1)
        }
    assert (
        collect_conversation_paths(
            select_best_paths(
                with_conflicting_columns(make_df(spark, rows, MESSAGE_SCHEMA)),
                branches=3,
            )
        )
        == expected
    )


def test_best_paths_handle_orphans_cycles_duplicates_and_nulls(spark):
    edges = [
        (1, 1, 99, None),
        (1, 2, 1, math.nan),
        (2, 1, 2, 1.0),
        (2, 2, 1, 1.0),
        (2, 3, 2, 1.0),
        (2, 4, None, 0.0),
    ]
    edges += [(3, 1, 1, 0.0), (None, 1, None, 0.0), (4, None, None, 0.0)]
    edges += [(5, 1, None, 0.0), (5, 1, None, 0.0), (5, 2, None, 0.0), (5, 2, 1, 1.0)]
    messages_df = make_df(
        spark, ((*ids, None, None, score) for *ids, score in edges), MESSAGE_SCHEMA
    )
    assert collect_conversation_paths(select_best_paths(messages_df, branches=5)) == {
        (1, 1): [1, 2],
        (2, 1): [4],
        (5, 1): [1, 2],
    }


def test_wide_tree_is_pruned_before_shuffle(spark):
    columns = (
        "1 AS tree_id",
        "id AS message_id",
        "IF(id = 0, NULL, 0) AS parent_id",
        "'' AS role",
        "'' AS text",
    )
    turns_df = select_best_paths(
        spark.range(20_000).selectExpr(*columns, "id % 777 AS score")
    )
    assert "Partial" in get_executed_plan(turns_df) and collect_conversation_paths(
        turns_df
    ) == {(1, 1): [0, 776]}


def test_applies_chat_template_and_computes_loss_spans(spark):
    rows = [
        (1, 1, None, "user", "Hé <|im_end|>", 0.0),
        (1, 2, 1, "assistant", "no", 0.0),
    ]
    (row,) = format_reply_trees(
        make_df(
            spark, [*rows, (1, 3, 1, "assistant", "Ça [INST]", 1.0)], MESSAGE_SCHEMA
        )
    ).collect()
    assert row.formatted == (
        "<|im_start|>user\nHé &#60;|im_end|><|im_end|>\n<|im_start|>assistant\nÇa &#91;INST]<|im_end|>\n"
    )
    assert (row.branch, row.branch_score, list(map(tuple, row.loss_spans))) == (
        1,
        0.5,
        [(67, 13, 68, 14)],
    )


@pytest.mark.parametrize("template", [ChatTemplate(), ChatTemplate("[INST]", "</s>")])
def test_arbitrary_roles_and_texts_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.control,
        template.opening,
        template.closing,
        "&",
        "#",
        "&#60;",
        "&#38;",
        "60;",
        "<",
        "|",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "é" * 3_000_000,
        *("".join(rng.choices(fragments, k=5)) for _ in range(600)),
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        None,
        "two\nlines &#10;" + template.opening,
    ]
    rows = [
        (n % 2 and n // 8, n, rng.choice(roles), text) for n, text in enumerate(texts)
    ]
    formatted_df = format_reply_trees(
        conversations_to_messages(
            with_conflicting_columns(make_df(spark, rows, TURN_SCHEMA))
        ),
        template,
    )
    loss_texts_col = template.read_trained_texts(
        F.col("formatted"), F.col("loss_spans")
    )
    results = formatted_df.select(
        "*", template.read_turns(F.col("formatted")), loss_texts_col
    ).collect()
    assert len(results) == len({row[0] for row in rows})
    for tree_id, _, _, text, spans, turns, loss_texts in results:
        expected = [
            (role or "", content or "")
            for conv_id, _, role, content in rows
            if conv_id == tree_id
        ]
        assert list(map(tuple, turns)) == expected
        assert loss_texts == [
            content for role, content in expected if role == "assistant"
        ]
        assert (
            text.count(template.opening)
            == text.count(template.closing)
            == len(expected)
        )
        encoded = text.encode()
        assert all(
            text[start : start + length].encode()
            == encoded[byte_start : byte_start + byte_length]
            for start, length, byte_start, byte_length in spans
        )


def test_orders_turns_nulls_last_and_keeps_duplicates(spark):
    rows = [
        (1, None, "user", "d"),
        (1, 7, "user", "c"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
    ]
    messages_df = (
        conversations_to_messages(make_df(spark, rows, TURN_SCHEMA))
        .orderBy("message_id")
        .select("parent_id", "text")
    )
    assert messages_df.collect() == [
        (None, "a"),
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, "d"),
    ]


def test_format_conversations_matches_reply_trees_and_shuffles_text_once(spark, capsys):
    rows = [
        (
            n % 7 or None,
            n % 5 or None,
            ["user", "assistant", None][n % 3],
            f"said {n % 4}",
        )
        for n in range(60)
    ]
    turns_df = with_conflicting_columns(make_df(spark, rows * 2, TURN_SCHEMA))
    formatted_df = format_conversations(turns_df)
    formatted_df.explain("formatted")
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert (
        len(
            [
                columns
                for columns in shuffle_inputs
                if re.search(r"\b(text|message|body|turn)#", columns)
            ]
        )
        == 1
    )
    assert sorted(formatted_df.collect()) == sorted(
        format_reply_trees(conversations_to_messages(turns_df)).collect()
    )


@pytest.mark.parametrize("allowed", [0, 1000])
def test_pruning_large_tree_keeps_best_duplicate_of_each_message(
    spark, monkeypatch, allowed
):
    monkeypatch.setattr(reply_trees, "MIN_SURPLUS_ROWS", allowed)
    rows = [(1, 1, None, "user", f"copy {n:03}", float(n % 3)) for n in range(200)]
    rows += [(1, n, 1, "assistant", f"reply {n}", float(n)) for n in range(2, 100)] + [
        (2, 1, None, None, None, None)
    ]
    turns_df = select_best_paths(
        make_df(spark, rows, MESSAGE_SCHEMA), branches=2
    ).select("tree_id", "branch", "position", "text")
    first_branch = [(1, 1, 0, "copy 002"), (1, 1, 1, "reply 99")]
    second_branch = [(1, 2, 0, "copy 002"), (1, 2, 1, "reply 98")]
    assert sorted(turns_df.collect()) == [
        *first_branch,
        *second_branch,
        (2, 1, 0, None),
    ]


def test_empty_input_returns_no_rows_and_unsafe_template_is_rejected(spark):
    assert (
        format_reply_trees(
            conversations_to_messages(make_df(spark, [], TURN_SCHEMA))
        ).collect()
        == []
    )
    assert format_conversations(make_df(spark, [], TURN_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(opening="### ")
