"""Find the core of a large near-duplicate family: a clique of similar sets, identified without pairwise comparison.

Jaccard distance obeys the triangle inequality, so sets within half the maximum distance of a centroid are within the
maximum distance of each other. Results are correct for any centroid; a good one leaves few sets outside the core.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, xxhash64

from lotlens.llm.corpus import checkpoint_and_release_shuffles, reset_size_estimate
from lotlens.operators.joins import lookup_join
from lotlens.operators.ranking import top_k_per_group

# Families with at least this many sets get a centroid: the majority shingles of a small sample, selected by id hash.
CROWD = 64
_VOTERS = 9


def core_members(points: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``doc_id``, ``family`` and ``n_copies`` for the points in their family's core.

    ``points`` must also contain the packed ``shingles``. Any two members of a core meet the similarity threshold.
    """
    memberships = points.select("doc_id", "family")
    large_families = memberships.groupBy("family").count().filter(col("count") >= CROWD)
    sample = top_k_per_group(
        memberships, ["family"], [xxhash64("doc_id"), "doc_id"], _VOTERS
    ).join(large_families, "family")
    votes = lookup_join(
        points.select("doc_id", "family", "shingles"),
        sample.select("doc_id"),
        ["doc_id"],
    )
    centroids = votes.groupBy("family").applyInArrow(
        _compute_centroid, "family bigint, centre binary"
    )
    with_centroids = lookup_join(
        points.drop("counts"), centroids, ["family"], spread_by=["doc_id"]
    )
    candidates = with_centroids.filter(length("centre") <= 2 * length("shingles"))
    filter_core = partial(_filter_near_centroid, (1 + threshold) / 2)
    return reset_size_estimate(
        checkpoint_and_release_shuffles(
            candidates.mapInArrow(
                filter_core, "doc_id bigint, family bigint, n_copies bigint"
            )
        )
    )


def core_links(members: DataFrame) -> DataFrame:
    """Return each member's ``doc_id``, ``root`` (its core's smallest id) and ``n`` (other members' document count)."""
    cores = members.groupBy("family").agg(
        F.min("doc_id").alias("root"), F.sum("n_copies").alias("n")
    )
    return lookup_join(members, cores, ["family"], spread_by=["doc_id"]).selectExpr(
        "doc_id", "root", "n - n_copies AS n"
    )


def _compute_centroid(votes: pa.Table) -> pa.Table:
    shingles, n_votes = np.unique(
        np.frombuffer(b"".join(votes["shingles"].to_pylist()), np.int64),
        return_counts=True,
    )
    return pa.table(
        {
            "family": votes["family"][:1],
            "centre": [shingles[2 * n_votes > len(votes)].tobytes()],
        }
    )


def _filter_near_centroid(
    least: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def is_near_centroid(*packed: pa.BinaryScalar) -> bool:
        shingles, centroid = (
            np.frombuffer(value.as_py(), np.int64) for value in packed
        )
        overlap = len(np.intersect1d(shingles, centroid, assume_unique=True))
        return (
            overlap * least.denominator
            >= (len(shingles) + len(centroid) - overlap) * least.numerator
        )

    for batch in batches:
        mask = pa.array(
            map(is_near_centroid, batch["shingles"], batch["centre"]), pa.bool_()
        )
        yield batch.select(["doc_id", "family", "n_copies"]).filter(mask)
