"""Detect benchmark items in documents by approximate string matching, using the pigeonhole principle.

An item with a budget of k edits is split into k + 1 pieces, so any occurrence within the budget contains one piece
unchanged. Short pieces also match by chance, so each hit is verified in two steps (Navarro and Baeza-Yates, 1999).
First, some segment of j adjacent pieces must match with fewer than j edits, which takes one machine word per hit to
check. The full item is then aligned only around the hits that pass.
"""

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    element_at,
    floor,
    size,
    split,
    struct,
    xxhash64,
)

from lotlens.llm.corpus import deduplicate_by_id, texts_by_id
from lotlens.llm.edit_distance import (
    LANE_BITS,
    min_substring_distance,
    min_substring_distances,
)
from lotlens.llm.text import (
    TEXT_SEPARATOR,
    code_points_to_string,
    normalize_texts,
    iter_row_slices,
)
from lotlens.operators.joins import lookup_join, union_by_name
from lotlens.operators.ranking import add_running_total
from lotlens.session import materialize, materialize_with_metrics

# The benchmark is broadcast in blocks of this many characters, plus at most one item. Each block costs one scan.
BLOCK_CHARACTERS = 2_000_000
_SEGMENT_PIECES = 4
_HITS_AT_ONCE = 8192
# The segment filter compares code points modulo this value. Collisions can only cause false positives.
_CHARACTER_CLASSES = 64
_LEAKS = ("doc_id", "item_id", "distance", "budget")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_characters: int = 20,
) -> DataFrame:
    """Find the benchmark items (``item_id``, ``text``) that occur in each document within their edit budget.

    Texts are first normalized: case is folded, and each run of non-alphanumeric characters becomes a space. An item's
    budget is ``error_rate`` times its normalized length, rounded down. Returns ``doc_id``, ``item_id``, the edit
    ``distance`` of the closest match and the ``budget``.

    Items that are null or shorter than ``min_characters`` after normalization are no evidence of a leak and are
    skipped. Items that share an id, including null, are reported once, using the closest match. Null and empty
    documents are clean, other columns are ignored, and an empty table yields no rows. Documents with a null id are
    dropped, and duplicate ids are resolved by keeping the text that sorts last.
    """
    if not 0 <= error_rate < 1 or min_characters < 1:
        raise ValueError(
            "error_rate must be at least 0 and below 1, and min_characters at least 1"
        )
    texts = texts_by_id(docs)
    schema = ", ".join(f"{name} bigint" for name in _LEAKS)
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .filter(F.length("text") > 0)
        .distinct()
    )
    with_running_total = add_running_total(
        items, F.length("text"), [xxhash64("text"), "item_id"]
    )
    block = floor((col("running") - F.length("text")) / BLOCK_CHARACTERS)
    items, metrics = materialize_with_metrics(
        with_running_total.select("item_id", "text", block.alias("block")),
        all=collect_set("block"),
    )
    block_matches = []
    for block_id in metrics["all"] or [0]:
        rows = (
            items.filter(col("block") == block_id).select("item_id", "text").collect()
        )
        index = docs.sparkSession.sparkContext.broadcast(
            PieceIndex(rows, error_rate, min_characters)
        )
        block_matches.append(
            materialize(texts.mapInArrow(partial(_scan_batches, index), schema))
        )
        index.destroy()
    closest = F.min(struct("distance", "budget")).alias("closest")
    return (
        union_by_name(block_matches)
        .groupBy("doc_id", "item_id")
        .agg(closest)
        .select("doc_id", "item_id", "closest.*")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1
) -> DataFrame:
    """Aggregate :func:`find_leaks` per document into ``contaminated``, ``n_items``, ``distance`` and ``item_id``.

    The last two describe the closest match, with ties broken by smallest ``item_id``. They are null for clean documents.
    """
    leaks_by_doc = find_leaks(docs, benchmark, error_rate).groupBy("doc_id")
    leak_stats = leaks_by_doc.agg(
        count("*").alias("n"), F.min(struct("distance", "item_id")).alias("closest")
    )
    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(leak_stats, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n IS NOT NULL AS contaminated",
            "coalesce(n, 0) AS n_items",
            "closest.*",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1
) -> DataFrame:
    """Return the documents with no match in :func:`find_leaks`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return lookup_join(
        docs,
        find_leaks(docs, benchmark, error_rate).select("doc_id").distinct(),
        ["doc_id"],
        "anti",
    )


def with_shortened_items(benchmark: DataFrame, min_characters: int = 50) -> DataFrame:
    """For each item of three or more lines, add a variant with only its first and last line, if long enough.

    When many sites embed an item in their own text, only its middle lines repeat as whole lines. Boilerplate removal
    strips those, and the remainder should still be detected afterwards.
    """
    lines = split("text", "\n")
    outer_lines = concat_ws("\n", lines[0], element_at(lines, -1)).alias("text")
    shortened = (
        benchmark.filter(size(lines) >= 3)
        .select("item_id", outer_lines)
        .filter(F.length("text") >= min_characters)
    )
    return benchmark.select("item_id", "text").union(shortened)


class PieceIndex:
    """Aho-Corasick index over the pieces of one block of benchmark items."""

    def __init__(
        self, items: Sequence[tuple[int, str]], error_rate: float, min_characters: int
    ):
        normalized = code_points_to_string(
            normalize_texts([text for _, text in items], _normalize_character)
        ).split("\n")[1:-1]
        self.items = [
            (item_id, pattern, math.floor(error_rate * len(pattern)))
            for (item_id, _), pattern in zip(items, map(str.strip, normalized))
            if len(pattern) >= min_characters
        ]
        segments = []
        masks = []
        postings = defaultdict(list)
        for item_idx, (_, pattern, budget) in enumerate(self.items):
            for bounds in _split_pattern(len(pattern), budget + 1):
                for start, end in zip(bounds, bounds[1:]):
                    postings[pattern[start:end]].append(
                        (len(segments), end - bounds[0])
                    )
                # Only a single-piece segment can exceed a machine word. It must match exactly, so truncation is safe.
                segment = pattern[bounds[0] : bounds[-1]][:LANE_BITS]
                segments.append((item_idx, bounds[0], len(segment), len(bounds) - 2))
                masks.append(_character_masks(segment))
        self.item, self.offset, self.length, self.slack = (
            np.array(segments, np.int64).reshape(-1, 4).T
        )
        self.masks = np.array(masks, np.uint64).ravel()
        self.pieces = ahocorasick.Automaton()
        for piece, piece_postings in postings.items():
            self.pieces.add_word(piece, piece_postings)
        self.pieces.make_automaton()

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int, int]]:
        """Yield the row index, item id, edit distance and budget for each item found in each text."""
        codes = normalize_texts(texts, _normalize_character)
        joined = code_points_to_string(codes)
        separators = np.flatnonzero(codes == TEXT_SEPARATOR)
        starts_by_pair = defaultdict(set)
        for ends, segments, segment_starts in self._promising_hits(joined, codes):
            pairs = zip(
                (np.searchsorted(separators, ends) - 1).tolist(),
                self.item[segments].tolist(),
            )
            for pair, start in zip(
                pairs, (segment_starts - self.offset[segments]).tolist()
            ):
                starts_by_pair[pair].add(start)
        for (row, item_idx), starts in starts_by_pair.items():
            item_id, pattern, budget = self.items[item_idx]
            distance = min(
                min_substring_distance(
                    pattern,
                    joined[
                        max(start, separators[row] + 1) : min(end, separators[row + 1])
                    ],
                )
                for start, end in _merge_candidate_ranges(
                    sorted(starts), len(pattern), budget
                )
            )
            if distance <= budget:
                yield row, item_id, distance, budget

    def _promising_hits(
        self, joined: str, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield piece end offsets, segment indices and expected segment starts for hits passing the segment filter."""
        piece_matches = self.pieces.iter(joined) if self.items else ()
        hits = (
            (end, segment, relative_end)
            for end, postings in piece_matches
            for segment, relative_end in postings
        )
        while len(
            hit_batch := np.fromiter(
                chain.from_iterable(islice(hits, _HITS_AT_ONCE)), np.int64
            )
        ):
            ends, segments, relative_ends = hit_batch.reshape(-1, 3).T
            segment_starts, lengths, max_edits = (
                ends + 1 - relative_ends,
                self.length[segments],
                self.slack[segments],
            )
            window_starts, mask_offsets = (
                segment_starts - max_edits,
                segments * _CHARACTER_CLASSES,
            )
            match_masks = (
                self.masks[
                    mask_offsets
                    + codes.take(window_starts + step, mode="clip") % _CHARACTER_CLASSES
                ]
                for step in range((lengths + 2 * max_edits).max())
            )
            is_candidate = min_substring_distances(match_masks, lengths) <= max_edits
            yield ends[is_candidate], segments[is_candidate], segment_starts[
                is_candidate
            ]


def _scan_batches(
    index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(dict.fromkeys(_LEAKS, pa.int64()))
    for batch in batches:
        for rows in iter_row_slices(batch["text"], 1 << 20):
            ids, leaks = batch["doc_id"][rows].to_pylist(), index.value.search(
                batch["text"][rows].to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_LEAKS, (ids[row], *rest))) for row, *rest in leaks], schema
            )


def _normalize_character(character: str) -> str:
    return character if unicodedata.category(character)[0] in "LMN" else " "


def _split_pattern(length: int, n_pieces: int) -> list[list[int]]:
    """Split a pattern evenly into pieces, group them evenly into segments and return each segment's piece bounds."""
    pieces_per_segment = min(
        max(LANE_BITS // math.ceil(length / n_pieces), 1), _SEGMENT_PIECES
    )
    groups = np.array_split(
        np.arange(n_pieces), math.ceil(n_pieces / pieces_per_segment)
    )
    return [
        [length * piece_idx // n_pieces for piece_idx in range(group[0], group[-1] + 2)]
        for group in groups
    ]


def _character_masks(segment: str) -> list[int]:
    masks = [0] * _CHARACTER_CLASSES
    for position, character in enumerate(segment):
        masks[ord(character) % _CHARACTER_CLASSES] |= 1 << position
    return masks


def _merge_candidate_ranges(
    starts: list[int], length: int, budget: int
) -> list[list[int]]:
    """Return the text ranges that matches near ``starts`` can cover, merging overlaps to avoid aligning text twice."""
    merged = []
    for start in starts:
        if merged and start - budget <= merged[-1][1]:
            merged[-1][1] = start + length + budget
        else:
            merged.append([start - budget, start + length + budget])
    return merged
