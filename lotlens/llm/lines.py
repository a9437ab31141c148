"""Remove boilerplate lines that appear on many different sites, using only built-in Spark functions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from lotlens.functions.arrays import bind_once
from lotlens.llm.corpus import checkpoint_and_release_shuffles, deduplicate_by_id
from lotlens.operators.joins import lookup_join

# Only trust an approximate site count if it is this many standard errors away from the threshold.
_STANDARD_ERRORS = 6
_WHITESPACE = " \t\n\x0b\x0c\r"


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site: Column | str = "source",
    keep_first: bool = False,
    precision: int = 12,
) -> DataFrame:
    """Remove the lines that occur on at least ``min_sites`` distinct sites.

    Text is split on line feeds, and lines are trimmed before comparison. Blank lines are always kept. With
    ``keep_first``, a line is retained in the lowest-id document that contains it, preserving one copy of a widely
    syndicated article. ``precision`` is the base-2 logarithm of the number of registers in a HyperLogLog sketch.

    Returns the documents with the cleaned ``text``, plus ``n_lines`` and ``n_removed_lines``, overwriting any columns
    with those names. Null text stays null and has no lines. All null sites count as one site. Empty input gives empty
    output. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the row with the maximum text.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1")
    docs = deduplicate_by_id(docs)
    lines = checkpoint_and_release_shuffles(line_occurrences(docs, site))
    matches = lookup_join(
        lines,
        checkpoint_and_release_shuffles(
            find_boilerplate_lines(lines, min_sites, precision)
        ),
        ["line"],
        spread_by=["doc_id", "at"],
    )
    if keep_first:
        matches = matches.filter("doc_id != first_doc_id")
    removals = checkpoint_and_release_shuffles(
        matches.groupBy("doc_id").agg(collect_list("at").alias("n_removed_lines"))
    )
    removed_indices = col("n_removed_lines")
    all_lines = split("text", "\n")
    return (
        docs.drop("n_removed_lines")
        .join(removals, "doc_id", "left")
        .withColumns(
            {
                "text": when(removed_indices.isNull(), col("text")).otherwise(
                    _remove_lines_at(all_lines, removed_indices)
                ),
                "n_removed_lines": coalesce(array_size(removed_indices), lit(0)).cast(
                    "long"
                ),
                "n_lines": coalesce(array_size(all_lines), lit(0)).cast("long"),
            }
        )
    )


def line_occurrences(docs: DataFrame, site: Column | str = "source") -> DataFrame:
    """Return one row per non-blank line: ``doc_id``, the line index ``at``, and the ``line`` and ``site`` hashes."""
    exploded_lines = posexplode(split("text", "\n")).alias("at", "raw")
    lines = docs.select("doc_id", xxhash64(site).alias("site"), exploded_lines)
    content = btrim("raw", lit(_WHITESPACE))
    return lines.filter(content != "").select(
        "doc_id", "at", unhex(md5(content)).alias("line"), "site"
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, precision: int = 12
) -> DataFrame:
    """Find the lines from :func:`line_occurrences` that appear on at least ``min_sites`` distinct sites.

    Returns ``line``, ``first_doc_id``, ``n_sites`` and ``exact``. Each task builds one HyperLogLog sketch of sites per
    line and the aggregation merges them, so memory per line is bounded regardless of site cardinality. Only lines with
    an estimate near the threshold get an exact distinct count, which is cheap because those lines have few sites.
    """
    estimate = hll_sketch_estimate(hll_sketch_agg("site", precision))
    margin = 1 + min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**precision)
    approx_counts = lines.groupBy("line").agg(
        F.min("doc_id").alias("first_doc_id"), estimate.alias("n_sites")
    )
    candidates = checkpoint_and_release_shuffles(
        approx_counts.filter(col("n_sites") >= min_sites - margin)
    )
    is_borderline = col("n_sites") <= min_sites + margin
    borderline_lines = lookup_join(
        lines,
        candidates.filter(is_borderline).drop("n_sites"),
        ["line"],
        spread_by=["doc_id", "at"],
    )
    exact_counts = borderline_lines.groupBy("line", "first_doc_id").agg(
        count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.filter(col("n_sites") >= min_sites).withColumn(
        "exact", lit(True)
    )
    return (
        candidates.filter(~is_borderline)
        .withColumn("exact", lit(False))
        .union(confirmed)
    )


def _remove_lines_at(all_lines: Column, indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), indices)
        return array_join(transform(remaining_indices, lambda idx: lines[idx]), "\n")

    return bind_once(all_lines, join_remaining_lines)
