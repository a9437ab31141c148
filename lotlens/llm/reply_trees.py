"""Convert reply trees to conversations by selecting the best root-to-leaf paths with pointer-doubling self-joins.

A messages DataFrame has columns ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    nanvl,
    nullif,
    row_number,
    sort_array,
    struct,
)

from lotlens.llm.corpus import reset_size_estimate
from lotlens.llm.text import null_to_empty
from lotlens.operators.joins import lookup_join, union_by_name
from lotlens.operators.ranking import top_k_per_group
from lotlens.session import materialize, materialize_with_metrics

_MESSAGE_KEY = ["conv_id", "message_id"]
_ANCESTOR_KEY = ["conv_id", "ancestor"]


def turns_to_messages(conversations: DataFrame) -> DataFrame:
    """Convert linear conversations (``conv_id``, ``turn``, ``role``, ``text``) to messages linked to the previous turn.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by role, then text.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), asc_nulls_last("role"), null_to_empty("text")
    )
    numbered = conversations.select(
        "conv_id", row_number().over(turn_window).alias("message_id"), "role", "text"
    )
    return numbered.withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )


def select_best_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Return the top ``per_tree`` root-to-leaf paths for each ``conv_id``, ranked by mean message score.

    Ties are broken by longer path, then smaller leaf id. Returns ``conv_id``, ``branch`` (1 is the best),
    ``leaf_id``, ``score`` and ``turns``, the ``role`` and ``text`` of each message in root-to-leaf order.

    A message with a null or missing parent is a root. Messages with a null ``conv_id`` or ``message_id`` are dropped,
    as are cycles and their descendants. Rows are deduplicated on both ids, keeping the highest score and breaking ties
    by the greatest remaining values. A null role or text is treated as empty, and a null or NaN score as 0. Other
    columns are ignored, and empty input yields empty output. Texts are joined only to the selected paths. Tree width
    is unbounded, but each path must fit in a single row.
    """
    messages = materialize(_deduplicate_messages(messages))
    edges = messages.select(*_MESSAGE_KEY, col("parent_id").alias("ancestor"), "score")
    paths, jump_tables = _compute_paths_by_doubling(edges)
    parents = edges.select("conv_id", col("ancestor").alias("message_id")).distinct()
    leaves = paths.join(parents, _MESSAGE_KEY, "anti").withColumn(
        "score", col("score") / col("length")
    )
    top_leaves = top_k_per_group(
        leaves,
        ["conv_id"],
        [desc("score"), desc("length"), "message_id"],
        per_tree,
        "branch",
    )
    path_nodes = top_leaves.selectExpr(
        *_MESSAGE_KEY, "branch", "message_id AS leaf_id", "score", "length AS at"
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        path_nodes = _with_ancestors(materialize(path_nodes), jump_table, 2**level)
    path_turns = materialize(path_nodes).join(
        messages.select(*_MESSAGE_KEY, struct("role", "text").alias("turn")),
        _MESSAGE_KEY,
    )
    turns = sort_array(collect_list(struct("at", "turn")))["turn"]
    return path_turns.groupBy("conv_id", "branch", "leaf_id", "score").agg(
        turns.alias("turns")
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0)).alias(
        "score"
    )
    content = struct(
        score,
        "parent_id",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    valid_messages = messages.select(*_MESSAGE_KEY, content.alias("content")).dropna(
        subset=_MESSAGE_KEY
    )
    return (
        valid_messages.groupBy(*_MESSAGE_KEY)
        .agg(F.max("content").alias("content"))
        .select(*_MESSAGE_KEY, "content.*")
    )


def _compute_paths_by_doubling(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``length`` and total ``score`` of each message's path from its root, plus ancestor jump tables.

    The jump tables hold the ancestors at distances 1, 2, 4, etc. Each join extends a partial path with the partial
    path of the ancestor at which it ends.
    """
    existing_ids = edges.select(
        "conv_id", col("message_id").alias("ancestor"), col("message_id").alias("found")
    )
    paths = lookup_join(
        edges, existing_ids, _ANCESTOR_KEY, "left", spread_by=["message_id"]
    )
    paths = paths.select(
        *_MESSAGE_KEY,
        col("found").alias("ancestor"),
        "score",
        lit(1).cast("long").alias("length")
    )
    completed_paths = []
    jump_tables = []
    n_active = None
    while True:
        paths, metrics = materialize_with_metrics(paths, climbing=count("ancestor"))
        paths = reset_size_estimate(paths)
        completed_paths.append(paths.filter("ancestor IS NULL"))
        # Each join completes at least one path while any can still reach a root, so no progress means only cycles remain.
        if metrics["climbing"] in (0, n_active):
            return union_by_name(completed_paths).drop("ancestor"), jump_tables
        n_active = metrics["climbing"]
        active_paths = paths.filter("ancestor IS NOT NULL")
        jump_tables.append(active_paths.select(*_MESSAGE_KEY, "ancestor"))
        ancestor_paths = union_by_name([*completed_paths, active_paths]).toDF(
            *_ANCESTOR_KEY, "beyond", "more_score", "more_length"
        )
        paths = lookup_join(
            active_paths, ancestor_paths, _ANCESTOR_KEY, spread_by=["message_id"]
        ).selectExpr(
            *_MESSAGE_KEY,
            "beyond AS ancestor",
            "score + more_score AS score",
            "length + more_length AS length"
        )


def _with_ancestors(
    path_nodes: DataFrame, jump_table: DataFrame, distance: int
) -> DataFrame:
    """Add a row for the ancestor ``distance`` levels above each known path node."""
    current_node = struct("message_id", "at")
    ancestor_node = struct(
        col("ancestor").alias("message_id"), (col("at") - distance).alias("at")
    )
    joined = lookup_join(
        path_nodes, jump_table, _MESSAGE_KEY, "left", spread_by=["leaf_id"]
    )
    expanded = joined.select(
        "conv_id",
        "branch",
        "leaf_id",
        "score",
        inline(array(current_node, ancestor_node)),
    )
    return expanded.filter("message_id IS NOT NULL")
