"""Myers' (1999) bit-parallel algorithm for the minimum edit distance between a pattern and any substring of a text."""

from collections.abc import Iterable, Iterator

import numpy as np

LANE_BITS = 64


def min_substring_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between a non-empty ``pattern`` and any substring of ``text``."""
    pattern_masks = {}
    for position, character in enumerate(pattern):
        pattern_masks[character] = pattern_masks.get(character, 0) | 1 << position
    match_masks = (pattern_masks.get(character, 0) for character in text)
    return min(
        _iter_last_row_distances(match_masks, len(pattern), (1 << len(pattern)) - 1)
    )


def min_substring_distances(
    match_masks: Iterable[np.ndarray], lengths: np.ndarray
) -> np.ndarray:
    """Vectorized :func:`min_substring_distance` for patterns of up to ``LANE_BITS`` characters, each with its own text.

    For each text position, ``match_masks`` has one bitmask per pattern, marking where the pattern has that character.
    """
    min_distances = lengths.astype(np.uint64)
    for distance in _iter_last_row_distances(
        match_masks, min_distances, np.uint64(2**LANE_BITS - 1)
    ):
        min_distances = np.minimum(min_distances, distance)
    return min_distances


def _iter_last_row_distances(match_masks: Iterable, length, full_mask) -> Iterator:
    """Yield the last row of the edit distance matrix. Each column is encoded as bit vectors of its +1 and -1 deltas."""
    vert_pos = full_mask
    vert_neg = 0
    distance = length
    last_bit = length - 1
    yield distance
    for match_mask in match_masks:
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = distance + (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        horiz_pos = horiz_pos << 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        yield distance
