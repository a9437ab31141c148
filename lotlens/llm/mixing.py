"""Mix sources by target weight, meeting each source's token budget with a subset sum over document lengths."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    nanvl,
    sequence,
    when,
    xxhash64,
)

from lotlens.llm.corpus import deduplicate_by_id
from lotlens.llm.text import word_count
from lotlens.operators.joins import join_group_stats
from lotlens.operators.ranking import add_row_numbers
from lotlens.session import materialize

# Tokens of each source's budget reserved for the knapsack solver. The rest are allocated proportionally.
KNAPSACK_TOKENS = 1 << 16
_QUOTA_SCHEMA = "source string, size bigint, source_size bigint, target double, passes bigint, quota bigint"


def assign_round_robin_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight_idx = ((col("place") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source", lit([float(weight) for weight in cycle])[weight_idx].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
    length: Column | None = None,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The token budget is ``share`` of all tokens, split across sources by ``weights`` (``source``, ``weight``). Each
    target is capped at ``max_passes`` times the source's size, and the excess is redistributed by weight. Each source
    contributes as many full passes as fit in its target. For the remainder, documents are grouped by length,
    :func:`fit_budget` sets a quota per length, and a hash of ``seed`` and the id selects documents deterministically.

    ``length`` is a document's token count and defaults to its word count. Returns one row per document: ``doc_id``,
    ``size``, ``source_size``, ``target``, ``taken`` (sampled tokens, including repeats) and ``n_copies``.

    Null is treated as its own source. Sources without a positive weight get no budget, and duplicate weight rows are
    summed. Null texts and texts without words have size 0 and are never sampled. Other columns are ignored, and empty
    input gives empty output. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the
    maximum text.
    """
    if share < 0 or max_passes < 1:
        raise ValueError(
            "share must not be negative, and max_passes must be at least 1"
        )
    size = greatest(
        word_count("text") if length is None else length.cast("long"), lit(0)
    )
    doc_sizes = materialize(
        deduplicate_by_id(docs).select(
            "doc_id", col("source").cast("string"), size.alias("size")
        )
    )
    lengths = materialize(
        doc_sizes.groupBy("source", "size").agg(count("*").alias("n"))
    )
    targets = _compute_source_targets(lengths, weights, share, max_passes)
    lengths = join_group_stats(lengths, targets, ["source"], ["size"]).withColumn(
        "seed", xxhash64(lit(seed), "source")
    )
    # Each source's group has one row per distinct length, so it has fewer than sqrt(2 * tokens) + 1 rows.
    quotas = materialize(
        lengths.groupBy("source").applyInArrow(_compute_quotas, _QUOTA_SCHEMA)
    )
    ranked_docs = add_row_numbers(
        doc_sizes, [xxhash64(lit(seed), "doc_id"), "doc_id"], ["source", "size"]
    )
    n_copies = when(
        col("size") > 0, col("passes") + (col("place") <= col("quota")).cast("long")
    ).otherwise(0)
    return join_group_stats(ranked_docs, quotas, ["source", "size"], ["doc_id"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (n_copies * col("size")).alias("taken"),
        n_copies.alias("n_copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate documents according to ``plan``, adding or overwriting a 1-based ``copy`` column."""
    copies = plan.filter("n_copies > 0").select(
        "doc_id", sequence(lit(1), "n_copies").alias("copy")
    )
    return (
        deduplicate_by_id(docs)
        .drop("copy")
        .join(copies, "doc_id")
        .withColumn("copy", explode("copy"))
    )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many of the ``counts`` documents of each size to sample for a token total close to ``budget``.

    First allocate the same fraction of documents at every length, preserving the source's length distribution. This
    leaves about ``KNAPSACK_TOKENS``, which a bounded knapsack fills as closely as the remaining documents allow.
    """
    allocated = _allocate_proportionally(
        sizes, counts, max(budget - KNAPSACK_TOKENS, 0), rng
    )
    return allocated + _solve_knapsack(
        sizes, counts - allocated, budget - int(allocated @ sizes), rng
    )


def _compute_source_targets(
    lengths: DataFrame, weights: DataFrame, share: float, max_passes: int
) -> DataFrame:
    """Compute the total tokens (``source_size``) and token ``target`` of each source."""
    size_rows = lengths.select(
        "source",
        (col("size") * col("n")).alias("source_size"),
        lit(0.0).alias("weight"),
    )
    weight_rows = weights.select(
        col("source").cast("string"),
        lit(0),
        nanvl(col("weight").cast("double"), lit(0)),
    )
    totals = (F.sum(name).alias(name) for name in ("source_size", "weight"))
    sources = materialize(size_rows.union(weight_rows).groupBy("source").agg(*totals))
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = col("source_size") * max_passes
    weight = greatest("weight", lit(0.0))
    # Water-filling: raise the tokens per unit of weight until no additional source reaches its cap.
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * tokens_per_weight
        n_capped, capped_tokens, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                least(cap, weight * tokens_per_weight).alias("target"),
            )
        tokens_per_weight = (budget - (capped_tokens or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _compute_quotas(lengths: pa.Table) -> pa.Table:
    lengths = lengths.sort_by("size")
    source_size, target, seed = (
        lengths[name][0].as_py() for name in ("source_size", "target", "seed")
    )
    passes, remainder = divmod(round(target), max(source_size, 1))
    quota = fit_budget(
        lengths["size"].to_numpy(),
        lengths["n"].to_numpy(),
        remainder,
        np.random.default_rng(seed % 2**64),
    )
    passthrough_cols = {
        name: lengths[name] for name in ("source", "size", "source_size", "target")
    }
    return pa.table(
        passthrough_cols | {"passes": np.full(len(lengths), passes), "quota": quota}
    )


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Allocate each length's share with stochastic rounding, longest first, carrying the rounding error forward."""
    allocated = np.zeros_like(counts)
    fraction = budget / max(int(sizes @ counts), 1)
    residual_tokens = 0.0
    for idx in np.argsort(-sizes)[: np.count_nonzero(sizes)]:
        residual_tokens += fraction * counts[idx] * sizes[idx]
        allocated[idx] = max(
            min(
                math.floor(residual_tokens / sizes[idx] + rng.random()),
                counts[idx],
                budget // sizes[idx],
            ),
            0,
        )
        residual_tokens -= allocated[idx] * sizes[idx]
        budget -= allocated[idx] * sizes[idx]
    return allocated


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts per length whose token total is closest to ``budget``, preferring the lower total on ties.

    Uses binary splitting to group documents of each length into bundles of 1, 2, 4 and so on.
    """
    bundles, max_total = [], 2 * budget
    for idx in np.flatnonzero(sizes):
        remaining = min(counts[idx], max_total // sizes[idx])
        bundle_size = 1
        while remaining > 0:
            bundles.append((idx, min(bundle_size, remaining)))
            remaining = remaining - bundle_size
            bundle_size = 2 * bundle_size
    rng.shuffle(bundles)
    reachable = np.arange(max_total + 1) == 0
    last_bundle = np.zeros(max_total + 1, np.int32)
    for bundle_idx, (idx, n) in enumerate(bundles):
        if reachable[budget]:
            break
        tokens = n * sizes[idx]
        new_totals = np.flatnonzero(reachable[:-tokens] & ~reachable[tokens:]) + tokens
        reachable[new_totals], last_bundle[new_totals] = True, bundle_idx
    totals = np.flatnonzero(reachable)
    allocated = np.zeros_like(counts)
    total = totals[np.abs(totals - budget).argmin()]
    while total:
        idx, n = bundles[last_bundle[total]]
        allocated[idx] += n
        total -= n * sizes[idx]
    return allocated
