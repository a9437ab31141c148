"""Distributed connected components over a DataFrame of edges."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from lotlens.llm.corpus import reset_size_estimate
from lotlens.operators.joins import lookup_join
from lotlens.session import materialize, materialize_with_metrics

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge table to its ``root``, the smallest node in its component.

    Roots are omitted from the result, including nodes whose only edge is a self-loop.

    In each iteration, tasks first contract their local edges to stars. Every node then hooks onto its smallest
    neighbour and shortcuts one ancestor (Liu and Tarjan, 2019), which converges in a polylogarithmic number of
    iterations. A node's edges only go through aggregations and salted joins, so even very large stars cause no skew.
    """
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "root"
    )
    edges = edges.select(*endpoints)
    while True:
        edges, metrics = materialize_with_metrics(
            edges.filter("node != root"), n=count("*")
        )
        coalesced = edges.coalesce(max(math.ceil(metrics["n"] / EDGES_PER_TASK), 1))
        stars = materialize(
            coalesced.mapInArrow(
                partial(_contract_to_stars, most=EDGES_PER_TASK),
                "node bigint, root bigint",
            )
        )
        if metrics["n"] <= EDGES_PER_TASK or _are_stars_disjoint(stars):
            return stars
        edges = _hook_and_shortcut(reset_size_estimate(stars))


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the component root of each node from 0 to ``n_nodes - 1``, given one task's local edges."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], most: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer = [batch]
        while (
            sum(map(len, buffer)) < most
            and (next_batch := next(batches, None)) is not None
        ):
            buffer.append(next_batch)
        edges = pa.Table.from_batches(buffer)
        nodes, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in edges.columns]),
            return_inverse=True,
        )
        roots = nodes[find_component_roots(len(nodes), *np.split(endpoints, 2))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Return whether every node has a single root and is not itself the root of another node."""
    node_edges = stars.select("node", "root")
    root_self_loops = stars.select(col("root").alias("node"), "root")
    conflict_flags = (
        node_edges.union(root_self_loops)
        .groupBy("node")
        .agg((F.min("root") != F.max("root")).alias("torn"))
    )
    return (
        conflict_flags.filter("torn").isEmpty()
        and stars.groupBy("node").count().filter("count > 1").isEmpty()
    )


def _hook_and_shortcut(edges: DataFrame) -> DataFrame:
    """Return a graph with the same components and shorter paths."""
    parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
    hooked = materialize(lookup_join(edges, parents, ["node"], spread_by=["root"]))
    with_parents = lookup_join(
        hooked, parents.toDF("root", "beyond"), ["root"], "left", spread_by=["node"]
    )
    src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
    dst = coalesce("beyond", "root")
    return with_parents.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    ).distinct()
