"""Convert reply trees into formatted conversations.

Repeated self-joins of the parent edge table (pointer doubling) give every message's ancestors at distances 1, 2, 4 and
so on. Joining the leaves through those tables enumerates every path to a root, in a number of joins logarithmic in the
depth. These joins use only ids; texts are joined to the selected paths at the end.

The texts of a small tree are shuffled once, to the task that formats all its branches. Those of a large tree are
partitioned by message and then by branch to avoid skew, so a single tree may hold any share of the messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    desc_nulls_last,
    inline,
    lag,
    length,
    lit,
    nanvl,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from roomtide.llm.chat_template import TURN_END, escape, turn_prefix
from roomtide.operators.partitioning import broadcast_if_small
from roomtide.sources.workspace import materialize

MESSAGE = ["tree_id", "message_id"]
BRANCH = ["tree_id", "leaf_id"]
LOSS_ROLES = ("assistant",)
SMALL_TREE_ROWS = 1_000
LAST_TURN = 2**63 - 1


def format_conversations(
    conversations: DataFrame, loss_roles: Sequence[str] = LOSS_ROLES
) -> DataFrame:
    """Format linear conversations of ``conv_id, turn, role, text``, with the output of :func:`format_best_branches`.

    Each turn replies to the previous one. Every row with a non-null ``conv_id`` is formatted, including duplicates.
    Turns are integers and may have gaps. Null turns sort last, and ties are broken by role and then text.
    """
    turn = coalesce(col("turn").cast("long"), lit(LAST_TURN))
    rows = conversations.select(
        col("conv_id").alias("tree_id"), turn.alias("message_id"), *_role_and_text()
    )
    rows = rows.dropna(subset="tree_id")
    previous_id = lag("message_id").over(
        Window.partitionBy("tree_id").orderBy("message_id")
    )
    edges = (
        rows.groupBy(*MESSAGE)
        .count()
        .withColumns({"parent_id": previous_id, "score": lit(0.0)})
    )
    return _format_trees(materialize(edges), rows, 1, loss_roles)


def format_best_branches(
    messages: DataFrame,
    branches_per_tree: int | None = 1,
    loss_roles: Sequence[str] = LOSS_ROLES,
) -> DataFrame:
    """Format the best root-to-leaf paths of each tree of ``tree_id, message_id, parent_id, role, text, score``.

    Branches are ranked by highest mean score, then greatest length, then smallest leaf id; ``branches_per_tree=None``
    keeps all of them. Each output row has ``tree_id``, ``leaf_id``, ``score``, ``n_turns``, the formatted ``text``, and
    ``loss_spans``: the start and stop offsets, in code points, of the texts from ``loss_roles``.

    Null roles and texts become empty strings. Null and NaN scores are ignored, and a branch with no scores ranks last.
    A message whose parent is null or missing is a root. Messages with a null tree or message id are dropped, as are
    those whose ancestors form a cycle. Rows with the same id are deduplicated, keeping the highest score. Other columns
    are ignored, and empty input gives an empty result.
    """
    score = nanvl(col("score").cast("double"), lit(None)).alias("score")
    rows = messages.select(*MESSAGE, score, "parent_id", *_role_and_text()).dropna(
        subset=MESSAGE
    )
    edges = materialize(_deduplicate_messages(rows.drop("role", "text")))
    duplicate_rows, unique_rows = _split_by_keys(
        rows, edges.filter("count > 1").select(*MESSAGE)
    )
    return _format_trees(
        edges,
        unique_rows.union(_deduplicate_messages(duplicate_rows).drop("count")),
        branches_per_tree,
        loss_roles,
    )


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """Return ``tree_id, leaf_id, message_id, height`` for every message on every path. Leaves have height 0."""
    ids = messages.select(*MESSAGE)
    replies = messages.select(*MESSAGE, col("parent_id").alias("ancestor")).dropna(
        subset="ancestor"
    )
    parents = materialize(
        replies.join(
            ids.toDF("tree_id", "ancestor"), ["tree_id", "ancestor"], "left_semi"
        )
    )
    ancestor_tables, cyclic_messages = _build_ancestor_tables(parents)

    excluded_ids = parents.select("tree_id", col("ancestor").alias("message_id")).union(
        cyclic_messages.select(*MESSAGE)
    )
    paths = ids.join(excluded_ids.distinct(), MESSAGE, "left_anti")
    paths = paths.withColumns(
        {"leaf_id": col("message_id"), "height": lit(0).cast("long")}
    )
    for level, ancestors in reversed(list(enumerate(ancestor_tables))):
        current_node = struct("message_id", "height")
        ancestor_node = struct(
            col("ancestor").alias("message_id"),
            (col("height") + 2**level).alias("height"),
        )
        paths = paths.join(ancestors, MESSAGE, "left").select(
            *BRANCH, inline(array(current_node, ancestor_node))
        )
        paths = paths.dropna(subset="message_id")
    return paths.select(*BRANCH, "message_id", "height")


def _build_ancestor_tables(parents: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return the ancestor tables for distances 1, 2, 4 and so on, and the messages whose ancestors form a cycle.

    Each doubling drops at least one more message of a tree, so a table that stops shrinking holds only messages that
    are in or descend from a cycle.
    """
    ancestor_tables = []
    ancestors = parents
    row_count = parents.count()
    while row_count:
        next_hop = ancestors.select(
            "tree_id", col("message_id").alias("via"), "ancestor"
        )
        doubled = materialize(
            ancestors.withColumnRenamed("ancestor", "via")
            .join(next_hop, ["tree_id", "via"])
            .drop("via")
        )
        if (doubled_count := doubled.count()) == row_count:
            break
        ancestor_tables.append(ancestors)
        ancestors, row_count = doubled, doubled_count
    return ancestor_tables, ancestors


def _role_and_text() -> list[Column]:
    return [
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    ]


def _deduplicate_messages(rows: DataFrame) -> DataFrame:
    """Keep the maximum row per message, comparing columns in order, and add the message's original row ``count``."""
    best = F.max(struct(*rows.drop(*MESSAGE).columns)).alias("best")
    return (
        rows.groupBy(*MESSAGE)
        .agg(best, count("*").alias("count"))
        .select(*MESSAGE, "best.*", "count")
    )


def _split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that match ``keys`` and the rest. Small key sets are broadcast to avoid a shuffle."""
    if not (num_keys := keys.count()):
        return rows.filter(lit(False)), rows
    keys = broadcast_if_small(keys, num_keys)
    return rows.join(keys, keys.columns, "left_semi"), rows.join(
        keys, keys.columns, "left_anti"
    )


def _format_trees(
    edges: DataFrame,
    rows: DataFrame,
    branches_per_tree: int | None,
    loss_roles: Sequence[str],
) -> DataFrame:
    """Select paths using the narrow ``edges`` table, then join the roles and texts from ``rows`` and format them."""
    paths = materialize(root_to_leaf_paths(edges))
    selected_paths = paths.join(
        _select_best_branches(paths, edges, branches_per_tree), BRANCH
    )
    tree_sizes = edges.groupBy("tree_id").agg(F.sum("count").alias("count"))
    large_tree_ids = materialize(
        tree_sizes.filter(col("count") > SMALL_TREE_ROWS).select("tree_id")
    )
    large_paths, small_paths = _split_by_keys(selected_paths, large_tree_ids)
    large_rows, small_rows = _split_by_keys(
        rows.select(*MESSAGE, "role", "text"), large_tree_ids
    )
    small_formatted = _format_turns(_join_by_tree(small_paths, small_rows), loss_roles)
    return small_formatted.union(
        _format_turns(large_paths.join(large_rows, MESSAGE), loss_roles)
    )


def _join_by_tree(paths: DataFrame, rows: DataFrame) -> DataFrame:
    """Join on the message key while partitioning by tree, so that grouping by branch needs no further shuffle."""
    positions = paths.select(
        *MESSAGE, struct("leaf_id", "score", "height").alias("place")
    )
    combined = rows.unionByName(positions, allowMissingColumns=True).repartition(
        "tree_id"
    )
    with_positions = combined.withColumn(
        "places", collect_list("place").over(Window.partitionBy(*MESSAGE))
    )
    return with_positions.dropna(subset="text").select(
        "tree_id", "role", "text", inline("places")
    )


def _format_turns(turns: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    order_window = Window.partitionBy(*BRANCH).orderBy(desc("height"), "role", "text")
    turns = turns.withColumn("position", row_number().over(order_window))
    turns = turns.withColumns(
        {"opening": turn_prefix(col("role")), "text": escape(col("text"))}
    )
    cumulative_window = (
        Window.partitionBy(*BRANCH)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turn_length = length("opening") + length("text") + len(TURN_END)
    turns = turns.withColumn(
        "stop", F.sum(turn_length).over(cumulative_window) - len(TURN_END)
    )
    turn = struct("stop", concat("opening", "text", lit(TURN_END)).alias("turn"))
    span = struct((col("stop") - length("text")).alias("start"), "stop")
    return turns.groupBy(*BRANCH, "score").agg(
        count("*").alias("n_turns"),
        array_join(sort_array(collect_list(turn))["turn"], "").alias("text"),
        sort_array(collect_list(when(col("role").isin(*loss_roles), span))).alias(
            "loss_spans"
        ),
    )


def _select_best_branches(
    paths: DataFrame, messages: DataFrame, branches_per_tree: int | None
) -> DataFrame:
    # Sum the scores in sorted order, so that floating-point ties between branches do not depend on row order.
    scores = sort_array(collect_list("score"))
    mean_score = try_divide(
        aggregate(scores, lit(0.0), lambda acc, score: acc + score), count("score")
    )
    scored = paths.join(messages.select(*MESSAGE, "score"), MESSAGE)
    branches = scored.groupBy(*BRANCH).agg(
        mean_score.alias("score"), count("*").alias("length")
    )
    if branches_per_tree is not None:
        rank_window = Window.partitionBy("tree_id").orderBy(
            desc_nulls_last("score"), desc("length"), "leaf_id"
        )
        branches = branches.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= branches_per_tree
        )
    return branches.select(*BRANCH, "score")
