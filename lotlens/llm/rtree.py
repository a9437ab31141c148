"""Build and self-join a packed R-tree, stored as DataFrames, over the count vectors of token sets.

Within a token group, the overlap of two sets is at most the smaller of their counts. Summing the element-wise minima
of two boxes' upper corners therefore bounds the overlap, and so the Jaccard similarity, of any two sets inside them.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_and,
    col,
    floor,
    greatest,
    least,
    lit,
    log,
    struct,
    zip_with,
)

from lotlens.llm.corpus import reset_size_estimate
from lotlens.operators.ranking import add_running_total
from lotlens.session import materialize, materialize_with_metrics

# A leaf is capped by whichever limit it reaches first, so that the sets of two leaves fit in a task's memory.
LEAF_POINTS = 512
LEAF_TOKENS = 1 << 18
FANOUT = 32


def find_candidate_leaf_pairs(
    points: DataFrame, n_groups: int, threshold: Fraction
) -> DataFrame:
    """Return the leaf pairs that may contain similar sets, with one row per point that may have a match in the pair.

    ``points`` has ``doc_id``, ``size``, ``counts``, ``family`` (a blocking key shared by similar sets) and ``core``
    (a flag for points that need not be compared with each other). Returns the leaf ids ``left`` and ``right``, plus
    ``doc_id`` and its own ``leaf``. Two points are compared in at most one leaf pair. They are guaranteed to be
    candidates if their similarity can reach the threshold, unless both are core points.
    """
    entries, metrics = materialize_with_metrics(
        _pack_leaves(points), last=F.max("node")
    )
    levels = [materialize(_compute_bounding_boxes(entries, n_groups))]
    while FANOUT ** len(levels) <= (metrics["last"] or 0):
        levels.append(
            materialize(
                _compute_bounding_boxes(
                    levels[-1].withColumn("node", _parent()), n_groups
                )
            )
        )
    pairs = points.sparkSession.range(1).select(
        col("id").alias("left"), col("id").alias("right")
    )
    for nodes in reversed(levels):
        pairs = reset_size_estimate(
            materialize(_expand_child_pairs(pairs, nodes, threshold))
        )
    left_leaves = pairs.select(
        "left", "right", col("left").alias("node"), col("right_box").alias("other")
    )
    right_leaves = pairs.filter("left != right").select(
        "left", "right", col("right").alias("node"), "left_box"
    )
    candidates = entries.join(left_leaves.union(right_leaves), "node").filter(
        _may_be_similar(col("box"), col("other"), threshold)
    )
    return candidates.select("left", "right", "doc_id", col("node").alias("leaf"))


def _pack_leaves(points: DataFrame) -> DataFrame:
    """Sort points by family, core flag, size bucket and counts, then pack consecutive points into leaves."""
    weight = greatest("size", lit(LEAF_TOKENS // LEAF_POINTS))
    with_running_total = add_running_total(
        points, weight, ["family", "core", floor(log(1.1, "size")), "counts", "doc_id"]
    )
    box = _box(
        col("family"),
        col("family"),
        col("size"),
        col("size"),
        col("counts"),
        col("core"),
    )
    return with_running_total.select(
        "doc_id", floor((col("running") - weight) / LEAF_TOKENS).alias("node"), box
    )


def _box(*fields: Column) -> Column:
    names = ("first_family", "last_family", "min_size", "max_size", "corner", "core")
    return struct(*(field.alias(name) for field, name in zip(fields, names))).alias(
        "box"
    )


def _compute_bounding_boxes(children: DataFrame, n_groups: int) -> DataFrame:
    upper_corner = array(
        *(F.max(col("box.corner")[group]) for group in range(n_groups))
    )
    family_bounds = F.min("box.first_family"), F.max("box.last_family")
    size_bounds = F.min("box.min_size"), F.max("box.max_size")
    return children.groupBy("node").agg(
        _box(*family_bounds, *size_bounds, upper_corner, bool_and("box.core"))
    )


def _parent() -> Column:
    return floor(col("node") / FANOUT)


def _expand_child_pairs(
    pairs: DataFrame, nodes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Expand one level's candidate pairs into child pairs, pruning those that cannot reach the threshold."""
    child_pairs = pairs.select(
        col("left").alias("left_parent"), col("right").alias("right_parent")
    )
    for side in ("left", "right"):
        children = nodes.select(_parent(), "node", "box").toDF(
            f"{side}_parent", side, f"{side}_box"
        )
        child_pairs = child_pairs.join(children, f"{side}_parent")
    is_candidate = (col("left") <= col("right")) & _may_be_similar(
        col("left_box"), col("right_box"), threshold
    )
    return child_pairs.filter(is_candidate).select(
        "left", "right", "left_box", "right_box"
    )


def _may_be_similar(a: Column, b: Column, threshold: Fraction) -> Column:
    minima = zip_with(
        a["corner"], b["corner"], lambda count_a, count_b: least(count_a, count_b)
    )
    max_overlap = least(
        aggregate(minima, lit(0).cast("long"), lambda acc, x: acc + x),
        a["max_size"],
        b["max_size"],
    )
    min_union = a["min_size"] + b["min_size"] - max_overlap
    families_overlap = (a["first_family"] <= b["last_family"]) & (
        b["first_family"] <= a["last_family"]
    )
    return (
        families_overlap
        & ~(a["core"] & b["core"])
        & (max_overlap * threshold.denominator >= min_union * threshold.numerator)
    )
