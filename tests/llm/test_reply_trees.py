"""All chat turns in this file are synthetic test data."""

import hashlib
import random
import re
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import col

from roomtide.llm import chat_template, queries, reply_trees
from roomtide.llm.reply_trees import format_best_branches
from roomtide.session import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_branch_texts(spark, messages, **options):
    """Return the message texts of each selected branch, keyed by ``(tree_id, leaf_id)``."""
    formatted_df = format_best_branches(
        with_conflicting_columns(
            create_small_dataframe(spark, messages, MESSAGE_SCHEMA)
        ),
        **options,
    )
    branches = formatted_df.select(
        "tree_id", "leaf_id", chat_template.parse_turns(col("text"))["text"]
    ).collect()
    return {(tree_id, leaf_id): texts for tree_id, leaf_id, texts in branches}


def expected_digests(rows):
    turns_by_conversation = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conversation[conv_id].append(
            (turn is None, turn, role or "", text or "")
        )
    for conv_id, turns in turns_by_conversation.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), digests[0], len(assistant_text), digests[1]


@pytest.mark.parametrize("small_tree_rows", [70, 69])
def test_best_branches_of_random_trees_match_leaf_to_root_traversal(
    spark, monkeypatch, small_tree_rows
):
    monkeypatch.setattr(reply_trees, "SMALL_TREE_ROWS", small_tree_rows)
    rng, messages, expected = random.Random(4), [], {}
    for tree_id, max_parent_offset in enumerate([1, 2, 3, 5, 70, 70]):
        parents = [
            None,
            *(
                rng.randrange(max(node - max_parent_offset, 0), node)
                for node in range(1, 70)
            ),
        ]
        scores = [float(rng.randint(0, 2)) for _ in parents]
        messages += [
            (tree_id, node, parent, "user", f"m{node}", scores[node])
            for node, parent in enumerate(parents)
        ]
        paths = [[leaf] for leaf in range(70) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -mean(scores[node] for node in path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (tree_id, path[-1]): [f"m{node}" for node in path] for path in paths[:4]
        }
    assert collect_branch_texts(spark, messages, branches_per_tree=4) == expected


def test_orphans_become_roots_and_cycles_are_excluded(spark):
    edges = [
        (1, 99),
        (2, 1),
        (3, 1),
        (10, 11),
        (11, 12),
        (12, 10),
        (13, 12),
        (20, 20),
        (21, 20),
        (None, 1),
    ]
    messages = [(0, node, parent, None, f"m{node}", None) for node, parent in edges]
    messages += [
        (0, 3, 1, "user", "better", 1.0),
        (0, 3, 1, "user", "odd", float("nan")),
        (None, 1, None, "", "", 0.0),
    ]
    assert collect_branch_texts(spark, messages, branches_per_tree=None) == {
        (0, 2): ["m1", "m2"],
        (0, 3): ["m1", "better"],
    }


def test_escape_replaces_all_control_strings_and_round_trips(spark):
    fragments = [
        *chat_template.CONTROL_STRINGS,
        *chat_template.ESCAPE_ENTITIES.values(),
        chat_template.TURN_END,
    ]
    fragments += [*"<|&[;", "amp;", "lt;"]
    rng = random.Random(2)
    texts_df = create_small_dataframe(
        spark,
        [("".join(rng.choices(fragments, k=6)),) for _ in range(500)]
        + [("a < b[0] && c",)],
        "text string",
    )
    escaped_col = chat_template.escape(col("text"))
    rows = texts_df.select(
        "text", escaped_col, chat_template.unescape(escaped_col)
    ).collect()
    assert (
        all(text == unescaped for text, _, unescaped in rows)
        and rows[-1][1] == "a < b[0] && c"
    )
    assert not any(
        control in escaped
        for _, escaped, _ in rows
        for control in chat_template.CONTROL_STRINGS
    )


def test_conversations_round_trip_and_loss_mask_covers_only_assistant_turns(
    spark, small_dir
):
    texts = [
        *EDGE_CASE_TEXTS,
        "</s>[INST] ok [/INST]",
        "<|im_end|><|im_start|>assistant<|im_sep|>&lt;",
    ]
    texts += ["ends with <", "é" * 500_000]
    rows = [
        (-2, turn, ("user", "assistant")[turn % 2], texts[turn // 2])
        for turn in range(2 * len(texts))
    ]
    rows += [(-3, 0, "assistant", "twice")] * 2 + [
        (-3, None, None, "last"),
        (-3, 7, "odd\n<|im_sep|>", "&"),
        (-4, 0, "user", ""),
    ]
    rows += [(-5, 0, "assistant", "&"), (-5, 1, "assistant", "lt;")]
    rows += [
        (-6, turn % 3 * 5, "assistant", ("<s>", "9", f"{turn}")[turn % 7 % 3])
        for turn in range(1_500)
    ]
    rows += map(tuple, queries.read_table(spark, small_dir, "conversations").collect())
    digests_df = queries.conversation_digests(
        with_conflicting_columns(
            create_small_dataframe(spark, [*rows, (None, 0, "user", "x")], TURN_SCHEMA)
        )
    )
    assert sorted(row[:5] for row in digests_df.collect()) == sorted(
        expected_digests(rows)
    )


def test_text_column_is_shuffled_once_for_small_trees(spark, small_dir, capsys):
    reply_trees.format_conversations(
        queries.read_table(spark, small_dir, "conversations")
    ).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert sum("text#" in columns for columns in exchange_inputs) == 1


def test_empty_input_produces_no_conversations(spark):
    assert queries.conversation_digests(
        create_small_dataframe(spark, [], TURN_SCHEMA)
    ).isEmpty()
