"""Fingerprint word windows and find the first occurrence of each fingerprint in the corpus.

A corpus has about as many windows as words, so they are shuffled in packed binary blocks (``parcels``), not as rows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from lotlens.llm.text import run_starts, iter_row_slices
from lotlens.session import core_count

# Bytes of text that a task fingerprints at once, and the corpus bytes covered by one fingerprint range partition.
CHUNK_BYTES = 4 << 20
# Maximum number of blocks that one chunk's entries are split into. More would leave only a few entries per block.
MAX_FAN_OUT = 1 << 14
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PARCELS = "settled boolean, target bigint, sender bigint, entries binary"
# Row indices of the entries array, which has one column per entry. _HOME is the partition that collects the lookup
# responses for the entry's chunk. The last two rows are present only once an entry is resolved as a duplicate.
_FINGERPRINT, _HOME, _ID, _PIECE, _SOURCE_ID, _SOURCE_PIECE = range(6)
_SHARES = ("doc_id", "piece", "source_id", "source_piece", "n_shared")

Occurrences = tuple[np.ndarray, np.ndarray, np.ndarray]


def window_fingerprints(
    texts: pa.Array, width: int, short_texts: bool = False
) -> Occurrences:
    """Return the 64-bit fingerprint, row index and starting word offset of each window of ``width`` words.

    With ``short_texts``, a text that has at least one word but fewer than ``width`` counts as one window.
    """
    hashes, rows = _hash_words(texts)
    n_words = np.bincount(rows, minlength=len(texts))
    starts = np.arange(len(rows)) - (np.cumsum(n_words) - n_words)[rows]
    # Zero-pad each text so that no window extends into the next one.
    positions = np.arange(len(rows)) + rows * width
    window_hashes = np.zeros(len(rows) + len(texts) * width, np.uint64)
    padded = np.zeros(len(window_hashes) + width, np.uint64)
    padded[positions] = hashes
    for shift in range(width):
        window_hashes += padded[shift : shift + len(window_hashes)]
        window_hashes *= _MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)
    is_valid = (starts + width <= n_words[rows]) | (short_texts & (starts == 0))
    return (
        window_hashes[positions[is_valid]].view(np.int64),
        rows[is_valid],
        starts[is_valid],
    )


def find_first_occurrences(
    texts: DataFrame,
    occurrences: Callable[[pa.Array], Occurrences],
    window_fraction: float = 1.0,
) -> DataFrame:
    """Find where the fingerprints of each document piece first occur in the corpus.

    ``texts`` must have unique ``doc_id`` and non-null ``text``. ``occurrences`` maps an array of texts to the
    fingerprints to look up, with their row indices and piece numbers. Each result row means that ``n_shared``
    occurrences in ``piece`` of ``doc_id`` are duplicates first seen in ``source_piece`` of ``source_id``, ordering by
    id and then piece. ``window_fraction`` is the fraction of all windows that ``occurrences`` returns; it only affects
    task sizing.

    Each chunk of documents sends one lookup per distinct fingerprint and applies the response to all its occurrences.
    This avoids hot keys, even for a passage shared by a third of the corpus.
    """
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    router = _Post.between(
        max(int(n_bytes * window_fraction) // CHUNK_BYTES + 1, 4 * core_count(texts))
    )
    # Sort so that a retried task produces the same chunks as its first attempt.
    requests = texts.sortWithinPartitions("doc_id").mapInArrow(
        partial(_emit_lookup_requests, occurrences, CHUNK_BYTES, router), _PARCELS
    )
    responses = router.deliver(requests).applyInArrow(
        lambda parcels: _resolve_lookup_requests(parcels, router), _PARCELS
    )
    return router.deliver(responses).applyInArrow(
        _count_duplicates, ", ".join(f"{name} bigint" for name in _SHARES)
    )


@dataclass(frozen=True)
class _Post:
    """Router that partitions unresolved entries by fingerprint range and resolved entries by home partition.

    There are ``n_places`` partitions of each kind. When that exceeds the maximum fan-out, a block is first routed to
    a group of consecutive partitions (a stride) and split further on later hops.
    """

    n_places: int
    strides: tuple[int, ...]

    @classmethod
    def between(cls, n_partitions: int) -> "_Post":
        n_hops = math.ceil(math.log(n_partitions, MAX_FAN_OUT))
        return cls(
            n_partitions,
            tuple(
                math.ceil(n_partitions ** (1 / n_hops)) ** hop
                for hop in reversed(range(n_hops))
            ),
        )

    def wrap(self, entries: np.ndarray, hop: int = 0) -> pa.Table:
        """Serialize the entries into one block per target of this hop."""
        is_resolved = len(entries) > _SOURCE_ID
        partition_ids = (
            entries[_HOME]
            if is_resolved
            else entries[_FINGERPRINT] // (2**64 // self.n_places)
        )
        targets = partition_ids // self.strides[hop]
        order = np.argsort(targets, kind="stable")
        group_starts = run_starts(targets[order])
        groups = np.split(entries.take(order, axis=1), group_starts, axis=1)[1:]
        routing_keys = {
            "settled": np.full(len(group_starts), is_resolved),
            "target": targets[order[group_starts]],
        }
        sender = np.full(
            len(group_starts), entries[_FINGERPRINT].sum() ^ entries[_ID].sum()
        )
        return pa.table(
            routing_keys
            | {
                "sender": sender,
                "entries": pa.array(map(_serialize_entries, groups), pa.binary()),
            }
        )

    def deliver(self, parcels: DataFrame) -> GroupedData:
        """Group blocks by target partition. Intermediate hops salt each stride into as many groups as it has partitions."""
        for hop, stride in enumerate(self.strides[:-1], 1):
            salted = parcels.withColumn("sender", pmod(xxhash64("sender"), lit(stride)))
            parcels = salted.groupBy("settled", "target", "sender").applyInArrow(
                self._forwarding(hop), _PARCELS
            )
        return parcels.groupBy("settled", "target")

    def _forwarding(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        return lambda parcels: self.wrap(_deserialize_entries(parcels), hop)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return (
        hashes[encoded.indices.to_numpy()[non_empty]],
        pc.list_parent_indices(word_lists).to_numpy()[non_empty],
    )


def _emit_lookup_requests(
    occurrences, chunk_bytes: int, post: _Post, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit lookups for each chunk's first occurrences. The rest are known duplicates and are passed through."""
    for batch in batches:
        for rows in iter_row_slices(batch["text"], chunk_bytes):
            ids = batch["doc_id"][rows].to_numpy()
            fingerprints, row_indices, pieces = occurrences(batch["text"][rows])
            home_partition = np.full(
                len(row_indices),
                xxhash.xxh3_64_intdigest(ids[:1].tobytes()) % post.n_places,
            )
            entries, is_first = _assign_earliest_sources(
                np.stack([fingerprints, home_partition, ids[row_indices], pieces])
            )
            for subset in (
                entries[:_SOURCE_ID].compress(is_first, axis=1),
                entries.compress(~is_first, axis=1),
            ):
                yield from post.wrap(subset).to_batches()


def _resolve_lookup_requests(parcels: pa.Table, post: _Post) -> pa.Table:
    """Return a response for each chunk-local first occurrence that has an earlier occurrence in another chunk."""
    if parcels["settled"][0].as_py():
        return post.wrap(_deserialize_entries(parcels))
    entries, is_first = _assign_earliest_sources(_deserialize_entries(parcels))
    return post.wrap(entries.compress(~is_first, axis=1))


def _count_duplicates(parcels: pa.Table) -> pa.Table:
    """Count the duplicates in a home partition, grouped by document piece and source piece."""
    (entries, _), keys = _assign_earliest_sources(_deserialize_entries(parcels)), list(
        _SHARES[:-1]
    )
    counts = (
        pa.table(list(entries[_ID:]), names=keys)
        .group_by(keys, use_threads=False)
        .aggregate([([], "count_all")])
    )
    return counts.select([*keys, "count_all"]).rename_columns(list(_SHARES))


def _assign_earliest_sources(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign each entry the earliest known source of its fingerprint. An unresolved entry starts as its own source.

    Returns the entries sorted by fingerprint and a boolean mask of the first occurrences.
    """
    entries = entries.take(np.argsort(entries[_FINGERPRINT]), axis=1)
    fingerprints, (known_id, known_piece) = entries[_FINGERPRINT], entries[-2:]
    group_starts = run_starts(fingerprints)
    group_sizes = np.diff(group_starts, append=len(fingerprints))
    source_id = np.minimum.reduceat(known_id, group_starts).repeat(group_sizes)
    pieces = np.where(known_id == source_id, known_piece, np.iinfo(np.int64).max)
    source_piece = np.minimum.reduceat(pieces, group_starts).repeat(group_sizes)
    source_indices = np.flatnonzero(
        (entries[_ID] == source_id) & (entries[_PIECE] == source_piece)
    )
    is_first = np.zeros(len(fingerprints), bool)
    is_first[source_indices[run_starts(fingerprints[source_indices])]] = True
    return np.vstack([entries[:_SOURCE_ID], source_id, source_piece]), is_first


def _serialize_entries(entries: np.ndarray) -> bytes:
    # Byte-shuffle the values (group bytes by significance) so that the mostly constant high bytes compress well.
    return zstandard.compress(entries.ravel().view(np.uint8).reshape(-1, 8).T.copy(), 1)


def _deserialize_entries(parcels: pa.Table) -> np.ndarray:
    n_rows = _SOURCE_PIECE + 1 if parcels["settled"][0].as_py() else _SOURCE_ID
    payloads = map(zstandard.decompress, parcels["entries"].to_pylist())
    byte_planes = np.concatenate(
        [
            np.frombuffer(payload, np.uint8).reshape(8, n_rows, -1)
            for payload in payloads
        ],
        axis=2,
    )
    return np.stack(byte_planes, axis=2).view(np.int64)[:, :, 0]
