"""Exact Jaccard similarity self-join on document word shingles, using a count-vector R-tree.

1. Deduplicate documents with identical shingle sets.
2. Hash shingles into groups and represent each set as a point: its vector of counts per group.
3. Self-join an R-tree over the points, using the sum of element-wise minima as an upper bound on overlap.
4. Filter the points in each leaf pair by that bound, then verify the remaining candidates against their shingles.

Unrelated texts of similar length have similar count vectors, so bounding boxes alone prune poorly. Each point
therefore gets an extra coordinate, its family: a candidate block that similar sets are guaranteed to share. Similarity
edges are never materialized as rows; each task emits per-set link counts and a spanning forest. Links within the core
of a dense family are known in advance (:mod:`lotlens.llm.cliques`), so the tree skips those pairs and handles large
groups of near duplicates in linear time.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    pmod,
    sequence,
    xxhash64,
)

from lotlens.functions.values import total
from lotlens.llm.cliques import core_links, core_members
from lotlens.llm.components import connected_components, find_component_roots
from lotlens.llm.corpus import (
    checkpoint_and_release_shuffles,
    deduplicate_by_id,
    texts_by_id,
)
from lotlens.llm.fingerprints import (
    CHUNK_BYTES,
    Occurrences,
    find_first_occurrences,
    window_fingerprints,
)
from lotlens.llm.rtree import find_candidate_leaf_pairs
from lotlens.llm.text import run_starts, iter_row_slices
from lotlens.operators.joins import lookup_join, union_by_name
from lotlens.session import materialize

# Number of passes for the shingle lookup. Only one pass's shuffle files are on disk at a time.
SWEEPS = 2
# Leaf pairs are also verified in waves. Each shuffles this many shingles, or the total across all points if larger.
WAVE_SHINGLES = 1 << 26
_POINTS = "doc_id bigint, family bigint, size bigint, n_copies bigint, counts array<bigint>, shingles binary"


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    n_groups: int = 64,
    use_families: bool = True,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``width`` consecutive ASCII-lowercased words, compared by 64-bit hash; a shorter text forms a single
    shingle. Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected
    component) and ``n_links`` (the number of other documents linked to it, including exact duplicates). Disabling
    ``use_families`` makes the R-tree prune on count vectors alone, which gives the same result but scales worse.

    Null texts and texts without words have no shingles or links. Other columns are ignored, and empty input gives empty
    output. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum text.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = texts_by_id(docs)
    digests = checkpoint_and_release_shuffles(
        texts.mapInArrow(
            partial(_hash_shingle_sets, width=width),
            "doc_id bigint, size bigint, digest binary",
        )
    )
    by_digest = digests.filter("size > 0").groupBy("digest", "size")
    distinct_sets = materialize(
        by_digest.agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_copies"))
    )

    families = (
        _find_candidate_families(texts, distinct_sets, width, min_similarity)
        if use_families
        else distinct_sets.selectExpr("doc_id", "0L AS family")
    )
    members = distinct_sets.drop("digest").join(families, "doc_id")
    points = checkpoint_and_release_shuffles(
        texts.join(members, "doc_id").mapInArrow(
            partial(_build_index_points, width, n_groups), _POINTS
        )
    )
    matches = _similarity_join(points, n_groups, min_similarity)

    roots = connected_components(matches.select("doc_id", "root")).toDF(
        "doc_id", "root"
    )
    link_counts = matches.groupBy("doc_id").agg(F.sum("n").alias("n"))
    clusters = (
        distinct_sets.join(roots, "doc_id", "left")
        .join(link_counts, "doc_id", "left")
        .selectExpr(
            "digest",
            "coalesce(root, doc_id) AS root",
            "coalesce(n, 0) + n_copies - 1 AS n",
        )
    )
    return lookup_join(
        digests, clusters.filter("n > 0"), ["digest"], "left", spread_by=["doc_id"]
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "coalesce(n, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id document in each cluster from :func:`cluster_near_duplicates`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = cluster_near_duplicates(docs, width, threshold).filter(
        "doc_id != component_id"
    )
    return docs.join(duplicates.select("doc_id"), "doc_id", "anti")


def _similarity_join(
    points: DataFrame, n_groups: int, min_similarity: Fraction
) -> DataFrame:
    """Return edges from ``doc_id`` to a reachable ``root``, with partial counts ``n`` of its links to other sets."""
    core = core_members(points, min_similarity)
    flagged_points = lookup_join(
        points, core.selectExpr("doc_id", "true AS core"), ["doc_id"], "left"
    ).fillna({"core": False})
    candidates = checkpoint_and_release_shuffles(
        find_candidate_leaf_pairs(
            flagged_points.drop("shingles", "n_copies"), n_groups, min_similarity
        )
    )
    fanout = (
        candidates.groupBy("doc_id")
        .count()
        .join(points.select("doc_id", "size"), "doc_id")
    )
    stored_shingles, shuffled_shingles = fanout.agg(
        total("size"), total(col("size") * col("count"))
    ).first()
    n_waves = max(math.ceil(shuffled_shingles / max(stored_shingles, WAVE_SHINGLES)), 1)

    def verify_wave(wave: int) -> DataFrame:
        wave_candidates = candidates.filter(
            pmod(xxhash64("left", "right"), lit(n_waves)) == wave
        )
        leaf_pairs = wave_candidates.join(flagged_points, "doc_id").groupBy(
            "left", "right"
        )
        return checkpoint_and_release_shuffles(
            leaf_pairs.applyInArrow(
                lambda leaf_pair: _verify(leaf_pair, min_similarity),
                "doc_id bigint, root bigint, n bigint",
            )
        )

    return union_by_name(
        [*map(verify_wave, range(n_waves)), materialize(core_links(core))]
    )


def _find_candidate_families(
    texts: DataFrame, distinct_sets: DataFrame, width: int, min_similarity: Fraction
) -> DataFrame:
    """Return ``doc_id`` and ``family`` for sets with a candidate match. Similar sets always share a family."""
    blocking_keys = checkpoint_and_release_shuffles(
        _build_blocking_keys(
            _count_shared_shingles(texts, width), distinct_sets, min_similarity
        )
    )
    blocks = blocking_keys.groupBy("knot").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    edges = lookup_join(
        blocking_keys, blocks.filter("first != last"), ["knot"], spread_by=["doc_id"]
    )
    components = connected_components(edges.select("doc_id", "first"))
    return components.union(
        components.select("root", col("root").alias("own")).distinct()
    ).toDF("doc_id", "family")


def _count_shared_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return partial counts ``n_shared`` of the shingles in ``doc_id`` first seen in an earlier ``source_id``."""
    extractors = (
        partial(_shingle_occurrences, width=width, sweep=sweep, n_sweeps=SWEEPS)
        for sweep in range(SWEEPS)
    )
    return union_by_name(
        checkpoint_and_release_shuffles(
            find_first_occurrences(texts, extractor, 1 / SWEEPS).drop(
                "piece", "source_piece"
            )
        )
        for extractor in extractors
    )


def _build_blocking_keys(
    shared_counts: DataFrame, distinct_sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return ``doc_id`` and blocking key (``knot``) rows such that any two similar sets share a key.

    A shingle's source is the first document that contains it. Given two similar sets, consider the latest source among
    their common shingles. In each set, the fraction of shingles from that source or earlier ones is at least
    ``min_similarity``. A set's own counts also give lower and upper bounds on the total overlap and on the overlap from
    that source. A key combines the source with log-scale buckets of those two overlaps, and each set emits every key
    within its bounds.

    Blocking on the source alone is not enough. In a large corpus, the edited parts of a near duplicate match unrelated
    texts by chance. Those matches would transitively merge the families into one, requiring all sets to be compared.
    """
    self_sources = distinct_sets.select(
        "doc_id", col("doc_id").alias("source_id"), "size"
    )
    by_source = (
        union_by_name([shared_counts, self_sources])
        .repartition("doc_id")
        .groupBy("doc_id", "source_id")
    )
    source_counts = by_source.agg(
        F.sum("n_shared").alias("n_shared"), F.max("size").alias("size")
    )
    doc_window = Window.partitionBy("doc_id").orderBy("source_id")
    size = F.max("size").over(
        doc_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    n_preceding = coalesce(
        F.sum("n_shared").over(doc_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    cumulative_counts = source_counts.withColumns(
        {"size": size, "earlier": n_preceding}
    )
    min_overlap = expr(
        f"(size * {min_similarity.numerator} + {min_similarity.denominator - 1}) div {min_similarity.denominator}"
    )
    n_preceding = col("earlier")
    n_current = coalesce("n_shared", col("size") - col("earlier"))

    def explode_log_buckets(base: float, low: Column, high: Column) -> Column:
        return explode(sequence(floor(log(base, low)), floor(log(base, high))))

    return (
        cumulative_counts.filter(
            (n_current > 0) & (n_preceding + n_current >= min_overlap)
        )
        .withColumn(
            "in_all",
            explode_log_buckets(
                max(min_similarity**-0.5, 1.05), min_overlap, n_preceding + n_current
            ),
        )
        .withColumn(
            "from_source",
            explode_log_buckets(
                4.0, greatest(min_overlap - n_preceding, lit(1)), n_current
            ),
        )
        .select("doc_id", xxhash64("source_id", "in_all", "from_source").alias("knot"))
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    hashes, rows, _ = window_fingerprints(
        pc.ascii_lower(texts), width, short_texts=True
    )
    hashes_per_text = map(
        np.sort, np.split(hashes, np.searchsorted(rows, np.arange(1, len(texts))))
    )
    return [shingles[run_starts(shingles)] for shingles in hashes_per_text]


def _shingle_occurrences(
    texts: pa.Array, width: int, sweep: int, n_sweeps: int
) -> Occurrences:
    shingle_sets = [
        shingles.compress(shingles % n_sweeps == sweep)
        for shingles in _shingle_sets(texts, width)
    ]
    rows = np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))
    return np.concatenate(shingle_sets), rows, np.zeros_like(rows)


def _iter_shingled_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for row_slice in iter_row_slices(batch["text"], CHUNK_BYTES):
            yield batch[row_slice], _shingle_sets(batch["text"][row_slice], width)


def _hash_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch, shingle_sets in _iter_shingled_batches(batches, width):
        digests = [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": list(map(len, shingle_sets)),
                "digest": digests,
            }
        )


def _build_index_points(
    width: int, n_groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, shingle_sets in _iter_shingled_batches(batches, width):
        passthrough_cols = {
            name: batch[name] for name in ("doc_id", "family", "size", "n_copies")
        }
        counts = [
            np.bincount(shingles % n_groups, minlength=n_groups)
            for shingles in shingle_sets
        ]
        yield pa.record_batch(
            passthrough_cols
            | {
                "counts": counts,
                "shingles": [shingles.tobytes() for shingles in shingle_sets],
            }
        )


def _verify(leaf_pair: pa.Table, min_similarity: Fraction) -> pa.Table:
    """Return the local component root and linked document count for each matched set in a leaf pair."""
    leaf_pair = leaf_pair.sort_by(
        [("leaf", "ascending"), ("family", "ascending"), ("size", "ascending")]
    )
    ids = leaf_pair["doc_id"].to_numpy()
    n_copies = leaf_pair["n_copies"].to_numpy()
    left, right = _find_similar_pairs(leaf_pair, min_similarity)
    n_links = np.zeros(len(leaf_pair), np.int64)
    np.add.at(
        n_links, np.concatenate([left, right]), n_copies[np.concatenate([right, left])]
    )
    roots = ids[find_component_roots(len(leaf_pair), left, right)]
    return pa.table({"doc_id": ids, "root": roots, "n": n_links}).filter(n_links > 0)


def _find_similar_pairs(
    leaf_pair: pa.Table, min_similarity: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of similar sets in a leaf pair, skipping pairs where both sets are core members."""
    leaf, family, is_core, sizes = (
        leaf_pair[name].to_numpy() for name in ("leaf", "family", "core", "size")
    )
    counts = pc.list_flatten(leaf_pair["counts"]).to_numpy().reshape(len(leaf_pair), -1)
    shingles = pa.array(
        np.frombuffer(b"".join(leaf_pair["shingles"].to_pylist()), np.int64)
    ).dictionary_encode()
    shingle_sets = np.split(shingles.indices.to_numpy(), np.cumsum(sizes)[:-1])
    in_current_set = np.zeros(len(shingles.dictionary), bool)
    candidate_mask = np.triu(family[:, None] == family, 1) & (
        (leaf[:, None] != leaf) | (leaf_pair["left"][0] == leaf_pair["right"][0])
    )
    candidate_mask &= ~(is_core[:, None] & is_core)
    match_mask = np.zeros_like(candidate_mask)

    def filter_by_similarity(
        row: int, candidates: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return candidates[
            overlap * min_similarity.denominator
            >= (sizes[row] + sizes[candidates] - overlap) * min_similarity.numerator
        ]

    for row in np.flatnonzero(candidate_mask.any(axis=1)):
        candidates = np.flatnonzero(candidate_mask[row])
        candidates = filter_by_similarity(
            row, candidates, np.minimum(counts[row], counts[candidates]).sum(axis=1)
        )
        if len(candidates):
            in_current_set[shingle_sets[row]] = True
            is_shared = in_current_set[
                np.concatenate(
                    [shingle_sets[candidate] for candidate in candidates.tolist()]
                )
            ]
            overlap = np.add.reduceat(
                is_shared,
                np.cumsum(sizes[candidates]) - sizes[candidates],
                dtype=np.int64,
            )
            match_mask[row, filter_by_similarity(row, candidates, overlap)] = True
            in_current_set[shingle_sets[row]] = False
    return np.nonzero(match_mask)
