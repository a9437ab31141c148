"""Exact k-nearest-neighbour search for low-dimensional points with coordinates in [0, 1], without a cross join.

Candidates are sorted along a Z-order curve and split into equal-sized leaves under a hierarchy of bounding boxes, as
in a packed R-tree. Each query gets an initial search radius from its adjacent leaf on the curve, then traverses the
boxes that intersect that radius, with one equi-join per level. Leaf size does not depend on point density, and
duplicate points are pruned before the search.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    call_function,
    col,
    collect_list,
    conv,
    count,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)

from lotlens.operators.joins import lookup_join, union_by_name
from lotlens.operators.ranking import top_k_per_group, add_running_total
from lotlens.session import materialize, materialize_with_metrics, ensure_parallelism

_LEAF_SIZE = 48
_FAN_OUT = 128
_SEARCHES_PER_RUN = 4096


def nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    coordinates: Sequence[str],
    key: str,
    k: int,
) -> DataFrame:
    """Add ``neighbors`` to each query: its ``k`` nearest candidates by Euclidean distance, ties by smallest ``key``.

    Each is a struct of ``distance`` and the candidate's other columns. The result is empty if there are no candidates.
    """
    point = struct(*coordinates).alias("point")
    candidate_cols = [
        key,
        *(name for name in candidates.columns if name not in (key, *coordinates)),
    ]
    # Among candidates with identical coordinates, only the first k can appear in any result.
    eligible = top_k_per_group(candidates, coordinates, [key], k).select(
        point, struct(*candidate_cols).alias("candidate")
    )
    with_z_order = union_by_name(
        [eligible, queries.select(point).distinct()]
    ).withColumn("z", _z_order(coordinates))
    is_candidate = col("candidate").isNotNull()
    ranked = add_running_total(
        with_z_order, is_candidate.cast("int"), ["z", "point", "candidate"]
    )
    with_search_ids = ranked.withColumn("search", monotonically_increasing_id())
    indexed_points, metrics = materialize_with_metrics(
        with_search_ids, candidates=count("candidate")
    )
    # Assign the remainder to the last leaf, so every leaf has at least k candidates if that many exist.
    leaf_size = max(_LEAF_SIZE, k)
    n_leaves = max(metrics["candidates"] // leaf_size, 1)
    indexed_points = indexed_points.withColumn(
        "node", least(_integer_divide(col("running") - 1, leaf_size), lit(n_leaves - 1))
    )
    leaves = materialize(
        indexed_points.filter(is_candidate)
        .groupBy("node")
        .agg(
            collect_list(struct(col("point").alias("site"), "candidate")).alias(
                "members"
            ),
            *_bounding_box_aggs("point", "point", coordinates),
        )
    )

    def join_leaf_members(searches: DataFrame) -> DataFrame:
        return _join_node_contents(searches, leaves.select("node", "members"))

    def distance_to(other_point: Column) -> Column:
        return _euclidean_norm(
            [col("point")[name] - other_point[name] for name in coordinates]
        )

    initial_leaves = join_leaf_members(
        ensure_parallelism(
            indexed_points.filter(~is_candidate).select("search", "point", "node"),
            "search",
        )
    )
    nearest_distances = F.slice(
        sort_array(transform(col("members")["site"], distance_to)), 1, k
    )
    searches = initial_leaves.select(
        "search", "point", "node", array_max(nearest_distances).alias("radius")
    )
    within_radius = (
        join_leaf_members(
            _find_leaves_within_radius(searches, leaves, n_leaves, coordinates)
        )
        .select("search", "point", "radius", inline("members"))
        .withColumn("distance", distance_to(col("site")))
        .filter(col("distance") <= col("radius"))
    )
    top_k = top_k_per_group(
        within_radius.select("search", "point", "distance", "candidate.*"),
        ["search"],
        ["distance", key],
        k,
    )
    neighbors_by_point = top_k.groupBy("search", "point").agg(
        sort_array(collect_list(struct("distance", *candidate_cols))).alias("neighbors")
    )
    return lookup_join(
        queries.select("*", point),
        neighbors_by_point.drop("search"),
        ["point"],
        spread_by=[key],
    ).drop("point")


def _find_leaves_within_radius(
    searches: DataFrame, boxes: DataFrame, n_boxes: int, coordinates: Sequence[str]
) -> DataFrame:
    """Expand each search's ``node`` to one row per same-level node whose bounding box intersects the search radius."""
    if n_boxes == 1:
        return searches
    parent_id = _integer_divide(col("node"), _FAN_OUT)
    parents = boxes.groupBy(parent_id.alias("parent")).agg(
        collect_list(struct("node", "low", "high")).alias("children"),
        *_bounding_box_aggs("low", "high", coordinates),
    )
    parents = parents.withColumnRenamed("parent", "node")
    parent_matches = _find_leaves_within_radius(
        searches.withColumn("node", parent_id),
        parents,
        -(-n_boxes // _FAN_OUT),
        coordinates,
    )
    with_children = _join_node_contents(
        parent_matches, parents.select("node", "children")
    )
    point = col("point")
    low = col("low")
    high = col("high")
    min_distance = _euclidean_norm(
        [
            greatest(low[name] - point[name], point[name] - high[name], lit(0.0))
            for name in coordinates
        ]
    )
    max_distance = _euclidean_norm(
        [
            greatest(point[name] - low[name], high[name] - point[name])
            for name in coordinates
        ]
    )
    within_radius = with_children.select(
        "search", "point", "radius", inline("children")
    ).filter(min_distance <= col("radius"))
    # Every box holds at least k candidates, so the distance to its farthest corner is an upper bound on the radius.
    radius = least("radius", F.min(max_distance).over(Window.partitionBy("search")))
    return (
        within_radius.withColumn("radius", radius)
        .filter(min_distance <= col("radius"))
        .drop("low", "high")
    )


def _join_node_contents(searches: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each search to the contents of its ``node``, which are far larger than the search row.

    Search ids follow the Z-order curve, so a run of consecutive searches visits the same few nodes and shares one copy
    of each. Salting by run still distributes hot nodes across tasks.
    """
    with_run_ids = searches.withColumn(
        "run", _integer_divide(col("search"), _SEARCHES_PER_RUN)
    )
    return lookup_join(with_run_ids, nodes, ["node"], spread_by=["run"]).drop("run")


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _euclidean_norm(deltas: Sequence[Column]) -> Column:
    return sqrt(sum(delta * delta for delta in deltas))


def _bounding_box_aggs(
    low_col: str, high_col: str, coordinates: Sequence[str]
) -> list[Column]:
    return [
        struct(
            *(agg_func(col(input_col)[name]).alias(name) for name in coordinates)
        ).alias(output_col)
        for output_col, input_col, agg_func in (
            ("low", low_col, F.min),
            ("high", high_col, F.max),
        )
    ]


def _z_order(coordinates: Sequence[str]) -> Column:
    """Interleave the leading bits of the coordinates, so that points close on the curve are close in space."""
    n_dims = len(coordinates)
    max_cell_index = (1 << 62 // n_dims) - 1

    def spread_bits(name: str) -> Column:
        # Parsing binary digits in base 2 ** n_dims inserts n_dims - 1 zero bits between them.
        return conv(
            F.bin((col("point")[name] * max_cell_index).cast("long")), 1 << n_dims, 10
        ).cast("long")

    return sum(
        shiftleft(spread_bits(name), axis) for axis, name in enumerate(coordinates)
    )


def nearest_neighbors_excluding_self(
    points: DataFrame, coordinates: Sequence[str], key: str, k: int
) -> DataFrame:
    """Return one row for each of a point's ``k`` nearest neighbours, excluding itself, with the rank in ``place``."""
    points = points.select(key, *coordinates)
    with_neighbors = nearest_neighbors(points, points, coordinates, key, k + 1)
    other_neighbors = F.slice(
        F.filter("neighbors", lambda neighbor: neighbor[key] != col(key)), 1, k
    )
    return with_neighbors.select(
        key, posexplode(other_neighbors).alias("position", "other")
    ).select(
        key,
        (col("position") + 1).alias("place"),
        col("other")[key].alias("neighbor"),
        "other.distance",
    )


def predict_by_majority_vote(
    queries: DataFrame,
    training_data: DataFrame,
    coordinates: Sequence[str],
    key: str,
    label_col: str,
    k: int = 5,
) -> DataFrame:
    """Add ``predicted``, the most frequent label among a query's ``k`` neighbours, breaking ties by smallest label."""
    with_neighbors = nearest_neighbors(
        queries, training_data.select(key, label_col, *coordinates), coordinates, key, k
    )
    labels = col("neighbors")[label_col]

    def vote_sort_key(label: Column) -> Column:
        return struct(
            size(array_remove(labels, label)).alias("against"), label.alias("name")
        )

    winner = array_min(transform(labels, vote_sort_key))
    return with_neighbors.select(
        *queries.columns,
        winner["name"].alias("predicted"),
        (size(labels) - winner["against"]).alias("votes"),
        col("neighbors")[0]["distance"].alias("nearest_distance"),
    )
