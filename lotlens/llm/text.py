"""Column expressions for word tokenization, and helpers for processing batches of texts within a task."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size

WHITESPACE = r"\x20\x09-\x0D"
WORD = f"[^{WHITESPACE}]+"
TEXT_SEPARATOR = ord("\n")
SPACE = ord(" ")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. A null text yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    """Count the words returned by :func:`split_words`."""
    return size(split_words(text)).cast("long")


def iter_row_slices(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices with about ``n_bytes`` of text each, to bound a task's working memory."""
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // n_bytes
    return (
        slice(start, stop)
        for start, stop in pairwise([*run_starts(slice_ids).tolist(), len(texts)])
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values across parallel key arrays."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def normalize_texts(
    texts: Sequence[str], normalize_char: Callable[[str], str]
) -> np.ndarray:
    """Case-fold and normalize texts into one code point array, with ``TEXT_SEPARATOR`` before, between and after them.

    ``normalize_char`` maps a character to its replacement, or to an empty string to drop it. Repeated spaces are collapsed.
    """
    casefolded = [text.casefold() for text in texts]
    codes = np.frombuffer(
        "\n".join(["", *casefolded, ""]).encode("utf-32-le"), np.uint32
    )
    lookup_table = np.bincount(codes).astype(np.uint32)
    for code in np.flatnonzero(lookup_table).tolist():
        lookup_table[code] = ord(normalize_char(chr(code)) or "\0")
    normalized = lookup_table[codes]
    normalized[np.cumsum([0, *(len(text) + 1 for text in casefolded)])] = TEXT_SEPARATOR
    normalized = normalized[normalized != 0]
    is_space = normalized == SPACE
    return normalized[~(is_space & np.roll(is_space, 1))]


def code_points_to_string(codes: np.ndarray) -> str:
    """Decode an array of code points to a string."""
    return codes.tobytes().decode("utf-32-le")
