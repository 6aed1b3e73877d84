"""Select the best root-to-leaf paths of reply trees using pointer doubling.

Self-join iteration ``k`` finds each message's ancestor ``2**k`` levels up, so a tree of depth ``d`` takes ``log2(d)``
iterations. Only a length and a score are propagated with the pointers. The selected paths are then reconstructed by
following the jump pointers from longest to shortest, so no row ever holds a full path.

These joins exclude the message texts, which are shuffled once, by tree, and keep that partitioning until formatted.
"""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from terrapanel.frames import collect_bounded
from terrapanel.session import get_shuffle_partitions
from terrapanel.sources.folders import ScratchFolder, get_shared_folder

# Up to this rank, Spark applies the window group limit to a tree's branches in each task before the shuffle.
MAX_BRANCHES = 1000

# A tree is pruned before its texts are partitioned by tree if its surplus rows exceed both this value and a quarter of
# the average number of rows per task.
MIN_SURPLUS_ROWS = 1000

_MESSAGE_KEY = ["tree_id", "message_id"]
_PATH_COLUMNS = ["tree_id", "branch", "branch_score"]


def conversations_to_messages(conversations: DataFrame) -> DataFrame:
    """Convert a flat ``(conv_id, turn, role, text)`` log to reply trees in which each row replies to the previous one.

    Rows are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as separate turns.
    """
    turn_window = Window.partitionBy("tree_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    rows = _repartition_by_tree(
        conversations.selectExpr("conv_id AS tree_id", "turn", "role", "text")
    )
    return _add_parent_links(
        rows.withColumn("message_id", F.row_number().over(turn_window)), "role", "text"
    )


def conversations_to_links(conversations: DataFrame) -> DataFrame:
    """Build the output of :func:`conversations_to_messages` without roles and texts, using only row counts."""
    lengths = conversations.groupBy("conv_id").count()
    return _add_parent_links(
        lengths.selectExpr(
            "conv_id AS tree_id", "explode(sequence(1, int(count))) AS message_id"
        )
    )


def select_best_paths(
    messages: DataFrame, branches: int = 1, links: DataFrame | None = None
) -> DataFrame:
    """Return the turns of each tree's top ``branches`` root-to-leaf paths.

    Messages are ``(tree_id, message_id, parent_id, role, text, score)``; other columns are ignored. Paths are ranked by
    mean message score (null and NaN count as 0), then by descending length, then by ascending leaf id. A message whose
    parent is null or missing is a root. Messages with a null tree or message id, or whose ancestors form a cycle, are
    excluded. Rows with the same ids are deduplicated, keeping the highest score.

    The messages are scanned twice, first without their texts. Pass ``links`` as a cheaper source for the first scan.

    Returns ``tree_id``, ``branch`` (the 1-based rank), ``branch_score``, ``position`` (0-based), ``message_id``,
    ``role`` and ``text``.
    """
    if not 1 <= branches <= MAX_BRANCHES:
        raise ValueError(f"Choose between 1 and {MAX_BRANCHES} branches per tree")
    links = _deduplicate_links(messages if links is None else links)
    _, links, num_replies = _store(links, counting="parent_id")
    pointers, iterations = _pointer_jump_to_roots(links, num_replies)

    parents = links.selectExpr("tree_id", "parent_id AS message_id").distinct()
    rooted = pointers.filter("above IS NULL").selectExpr(
        *_MESSAGE_KEY, "length", "score / length AS branch_score"
    )
    leaves = rooted.join(parents, _MESSAGE_KEY, "left_anti")
    rank_window = Window.partitionBy("tree_id").orderBy(
        F.desc("branch_score"), F.desc("length"), "message_id"
    )
    top_leaves = leaves.withColumn("branch", F.row_number().over(rank_window)).filter(
        F.col("branch") <= branches
    )

    turns = top_leaves.selectExpr(
        *_PATH_COLUMNS, "message_id", "length - 1 AS position"
    )
    for level in reversed(range(iterations)):
        current = "named_struct('message_id', message_id, 'position', position)"
        ancestor = f"named_struct('message_id', jumps[{level}], 'position', position - {1 << level})"
        expanded = f"inline(IF(position >= {1 << level}, array({current}, {ancestor}), array({current})))"
        turns = turns.join(
            pointers.select(*_MESSAGE_KEY, "jumps"), _MESSAGE_KEY
        ).selectExpr(*_PATH_COLUMNS, expanded)
    return _attach_message_texts(
        turns,
        _deduplicate_messages(messages, "role", "text"),
        _find_skewed_trees(links, rooted),
    )


def _add_parent_links(messages: DataFrame, *columns: str) -> DataFrame:
    return messages.selectExpr(
        *_MESSAGE_KEY, "nullif(message_id - 1, 0) AS parent_id", *columns, "0D AS score"
    )


def _repartition_by_tree(rows: DataFrame) -> DataFrame:
    """Repartition by tree with a fixed partition count, so a union of the results needs no further shuffle."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), "tree_id")


def _deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with null keys and build a ``message`` struct. Callers deduplicate by taking its minimum per key."""
    cost = "0D - coalesce(nanvl(CAST(score AS DOUBLE), 0D), 0D) AS cost"
    message = f"struct({', '.join([cost, 'parent_id', *columns])}) AS message"
    return messages.selectExpr(*_MESSAGE_KEY, message).dropna(subset=_MESSAGE_KEY)


def _deduplicate_links(messages: DataFrame) -> DataFrame:
    deduped = (
        _deduplicate_messages(messages)
        .groupBy(*_MESSAGE_KEY)
        .agg(F.min("message").alias("message"), F.count("*").alias("copies"))
    )
    return deduped.selectExpr(
        *_MESSAGE_KEY, "message.parent_id", "0D - message.cost AS score", "copies"
    )


def _find_skewed_trees(links: DataFrame, rooted: DataFrame) -> list:
    """Return the ids of trees with too many rows outside their longest path (at most four per shuffle partition)."""
    max_trees = 4 * get_shuffle_partitions(links.sparkSession)
    threshold = max(
        MIN_SURPLUS_ROWS, (links.agg(F.sum("copies")).first()[0] or 0) // max_trees
    )
    rows = links.selectExpr("tree_id", "copies", "0L AS length").union(
        rooted.selectExpr("tree_id", "0L", "length")
    )
    trees = rows.groupBy("tree_id").agg(
        (F.sum("copies") - F.max("length")).alias("surplus")
    )
    return [
        tree.tree_id
        for tree in collect_bounded(
            trees.filter(F.col("surplus") > threshold), max_trees, "crowded trees"
        )
    ]


def _attach_message_texts(
    turns: DataFrame, messages: DataFrame, skewed_tree_ids: list
) -> DataFrame:
    """Add roles and texts to the turns and return them partitioned by tree.

    Uses a union and a window, since a join would repartition by message. Only messages of ``skewed_tree_ids`` are
    first shuffled by message, to drop duplicates and messages that are not on a selected path.
    """
    if skewed_tree_ids:
        is_skewed = F.col("tree_id").isin(skewed_tree_ids)
        deduped = (
            messages.filter(is_skewed)
            .groupBy(*_MESSAGE_KEY)
            .agg(F.min("message").alias("message"))
        )
        messages = messages.filter(~is_skewed).union(
            deduped.join(turns.filter(is_skewed), _MESSAGE_KEY, "left_semi")
        )
    combined = _repartition_by_tree(messages).unionByName(
        _repartition_by_tree(turns), allowMissingColumns=True
    )
    best_message = F.min("message").over(Window.partitionBy(*_MESSAGE_KEY))
    enriched = combined.withColumn("message", best_message).filter("branch IS NOT NULL")
    return enriched.select(
        *_PATH_COLUMNS, "position", "message_id", "message.role", "message.text"
    )


def _store(rows: DataFrame, counting: str) -> tuple[ScratchFolder, DataFrame, int]:
    """Materialize rows and count non-null ``counting`` values in one pass. Return the folder, DataFrame and count."""
    folder = ScratchFolder(get_shared_folder(rows.sparkSession), "replies")
    observation = Observation()
    materialized = folder.hold(
        rows.observe(observation, F.count(counting).alias("count"))
    )
    return folder, materialized, observation.get.get("count", 0)


def _pointer_jump_to_roots(
    messages: DataFrame, num_replies: int
) -> tuple[DataFrame, int]:
    """Return each message's ``jumps``, cumulative ``length`` and ``score``, and ``above``, plus the iteration count.

    ``above`` is the next ancestor to visit, or null once the path includes the root. In a forest every iteration
    resolves at least one message, so an iteration without progress means that only cycles remain.
    """
    empty_jumps = "array_repeat(parent_id, 0) AS jumps"
    pointers = messages.selectExpr(
        *_MESSAGE_KEY, "parent_id AS above", "1L AS length", "score", empty_jumps
    )
    folder = None
    num_pending = num_replies
    prev_num_pending = None
    iterations = 0
    while num_pending and num_pending != prev_num_pending:
        ancestors = pointers.selectExpr(
            "struct(above, length, score) AS onward", "tree_id", "message_id AS above"
        )
        pending = pointers.filter("above IS NOT NULL").join(
            ancestors, ["tree_id", "above"], "left"
        )
        doubled = pending.selectExpr(
            *_MESSAGE_KEY,
            "onward.above",
            "length + coalesce(onward.length, 0) AS length",
            "score + coalesce(onward.score, 0) AS score",
            "concat(jumps, array(above)) AS jumps",
        )
        prev_folder = folder
        prev_num_pending = num_pending
        iterations = iterations + 1
        folder, pointers, num_pending = _store(
            doubled.union(pointers.filter("above IS NULL")), counting="above"
        )
        if prev_folder is not None:
            prev_folder.remove()
    return pointers, iterations
