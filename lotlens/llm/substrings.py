"""Exact substring deduplication: remove long repeated passages by streaming documents through suffix automata.

The reference is the corpus itself, split into overlapping pieces and partitioned into shards of bounded size. Matching
every piece against every shard would take quadratic time, so fingerprints first select the candidate shards for each
query piece (a "reader"), and pieces that are never repeated are excluded from the shards. The automata then compare
the actual words to determine the position and length of each match.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from lotlens.functions.arrays import bind_once
from lotlens.llm.automaton import PieceId, SuffixAutomaton
from lotlens.llm.corpus import checkpoint_and_release_shuffles, texts_by_id
from lotlens.llm.fingerprints import (
    Occurrences,
    find_first_occurrences,
    window_fingerprints,
)
from lotlens.llm.text import WHITESPACE, WORD, iter_row_slices, split_words
from lotlens.operators.joins import lookup_join, union_by_name
from lotlens.session import materialize

# Window start positions per piece. Each piece also includes the trailing words needed to complete its last window.
PIECE_WINDOWS = 256
SHARD_PIECES = 256
# Limits on the number and size of pieces in the broadcast shards: at most 8 MiB of text in total.
BROADCAST_PIECES = 1024
BROADCAST_PIECE_BYTES = 8192
READERS_PER_TASK = 4096

_PIECE = ["doc_id", "piece"]
_SOURCE = ["source_id", "source_piece"]
_MATCHES = "doc_id bigint, start bigint, end bigint"
_CUT = "doc_id bigint, text string, n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_WORD_AND_GAP = re.compile(f"{WORD}[{WHITESPACE}]*")


def remove_repeated_spans(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same one, so the first
    occurrence is kept. Duplicates are detected on the original input, and words are compared without normalization.

    Returns one row per document: ``doc_id``, the remaining ``text``, ``n_words`` before removal, ``n_removed``, and
    the removed ``spans`` as zero-based word offsets, end exclusive. Words are removed with their trailing whitespace.
    A null text is treated as empty, other columns are ignored, and empty input yields empty output. Rows with a null
    id are dropped, and rows that share an id are deduplicated by keeping the greatest text.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = texts_by_id(docs)
    extract_windows = partial(
        _window_occurrences, width=min_words, piece_windows=PIECE_WINDOWS
    )
    candidate_pairs = checkpoint_and_release_shuffles(
        find_first_occurrences(texts, extract_windows).drop("n_shared")
    )
    pieces = checkpoint_and_release_shuffles(
        _extract_pieces(texts, candidate_pairs, min_words)
    )
    matches = _find_maximal_matches(
        pieces,
        candidate_pairs,
        partial(_match_pieces, min_words=min_words, piece_windows=PIECE_WINDOWS),
    )
    spans = matches.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _remove_spans_from_batches, _CUT
    )


def _window_occurrences(texts: pa.Array, width: int, piece_windows: int) -> Occurrences:
    fingerprints, rows, starts = window_fingerprints(texts, width)
    return fingerprints, rows, starts // piece_windows


def _extract_pieces(
    texts: DataFrame, candidate_pairs: DataFrame, min_words: int
) -> DataFrame:
    """Return the text of each piece in a candidate pair, with ``n_readers``, the number of pieces that query it."""
    piece_refs = candidate_pairs.select(*_PIECE, lit(0).alias("n")).union(
        candidate_pairs.select(*_SOURCE, lit(1))
    )
    reader_counts = piece_refs.groupBy(*_PIECE).agg(F.sum("n").alias("n_readers"))
    pieces_by_doc = reader_counts.groupBy("doc_id").agg(
        collect_list(struct("piece", "n_readers")).alias("wanted")
    )

    def add_piece_text(all_words: Column, piece: Column) -> Column:
        start = (piece["piece"] * PIECE_WINDOWS + 1).cast("int")
        return piece.withField(
            "text",
            array_join(F.slice(all_words, start, PIECE_WINDOWS + min_words - 1), " "),
        )

    pieces = bind_once(
        split_words("text"),
        lambda all_words: transform(
            "wanted", lambda piece: add_piece_text(all_words, piece)
        ),
    )
    return texts.join(pieces_by_doc, "doc_id").select("doc_id", inline(pieces))


def _find_maximal_matches(
    pieces: DataFrame, candidate_pairs: DataFrame, match_fn
) -> DataFrame:
    """Find the maximal matches for all candidate pairs, broadcasting the most frequently queried pieces."""
    reference = pieces.filter("n_readers > 0")
    broadcastable = reference.filter(
        octet_length("text") <= BROADCAST_PIECE_BYTES
    ).drop("text")
    hot_keys = materialize(
        broadcastable.orderBy(desc("n_readers"), *_PIECE)
        .limit(BROADCAST_PIECES)
        .select(*_PIECE)
    )

    def filter_by_hot_keys(how: str) -> tuple[DataFrame, DataFrame]:
        sources = broadcast(hot_keys.toDF(*_SOURCE))
        return reference.join(broadcast(hot_keys), _PIECE, how), candidate_pairs.join(
            sources, _SOURCE, how
        )

    broadcast_matches = checkpoint_and_release_shuffles(
        _match_broadcast(pieces, *filter_by_hot_keys("semi"), match_fn)
    )
    return broadcast_matches.union(
        checkpoint_and_release_shuffles(
            _match_shuffled(pieces, *filter_by_hot_keys("anti"), match_fn)
        )
    )


def _match_broadcast(
    pieces: DataFrame, reference: DataFrame, candidate_pairs: DataFrame, match_fn
) -> DataFrame:
    """Broadcast the automata of a size-bounded reference and match the readers map-side."""
    n_shards = max(math.ceil(BROADCAST_PIECES / SHARD_PIECES), 1)
    reference_table = reference.withColumn(
        "shard", _shard_id(_PIECE, n_shards)
    ).toArrow()
    shards = [
        SuffixAutomaton(
            _iter_piece_texts(reference_table.filter(pc.field("shard") == shard))
        )
        for shard in range(n_shards)
    ]
    automata = pieces.sparkSession.sparkContext.broadcast(shards)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, automaton in enumerate(automata.value):
                yield match_fn(automaton, batch.filter(pc.equal(batch["shard"], shard)))

    return (
        _assign_reader_shards(candidate_pairs, n_shards)
        .join(pieces, _PIECE)
        .mapInArrow(match_batches, _MATCHES)
    )


def _match_shuffled(
    pieces: DataFrame, reference: DataFrame, candidate_pairs: DataFrame, match_fn
) -> DataFrame:
    """Match non-broadcast shards by shuffling them to their readers, with one replica per ``READERS_PER_TASK`` readers."""
    n_shards = math.ceil(reference.count() / SHARD_PIECES)
    if n_shards == 0:
        return pieces.sparkSession.createDataFrame([], _MATCHES).limit(0)
    readers = materialize(_assign_reader_shards(candidate_pairs, n_shards))
    replica_counts = readers.groupBy("shard").agg(
        ceil(count("*") / READERS_PER_TASK).alias("n_copies")
    )
    salted_readers = lookup_join(readers, replica_counts, ["shard"], spread_by=_PIECE)
    salted_readers = salted_readers.withColumn(
        "copy", pmod(F.hash(*_PIECE), col("n_copies"))
    ).join(pieces, _PIECE)
    shards = lookup_join(
        reference.withColumn("shard", _shard_id(_PIECE, n_shards)),
        replica_counts,
        ["shard"],
    )
    shards = shards.withColumn("copy", explode(sequence(lit(0), col("n_copies") - 1)))

    def match_group(group: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton(_iter_piece_texts(group.filter(~pc.field("reads"))))
        return pa.Table.from_batches(
            [match_fn(automaton, group.filter(pc.field("reads")))]
        )

    combined = union_by_name(
        [
            shards.withColumn("reads", lit(False)),
            salted_readers.withColumn("reads", lit(True)),
        ]
    )
    return (
        combined.drop("n_readers", "n_copies")
        .groupBy("shard", "copy")
        .applyInArrow(match_group, _MATCHES)
    )


def _shard_id(name: list[str], n_shards: int) -> Column:
    return pmod(xxhash64(*name), lit(n_shards))


def _assign_reader_shards(candidate_pairs: DataFrame, n_shards: int) -> DataFrame:
    return candidate_pairs.select(
        *_PIECE, _shard_id(_SOURCE, n_shards).alias("shard")
    ).distinct()


def _iter_piece_texts(
    pieces: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[PieceId, str]]:
    return zip(
        zip(pieces["doc_id"].to_pylist(), pieces["piece"].to_pylist()),
        pieces["text"].to_pylist(),
    )


def _match_pieces(
    automaton: SuffixAutomaton, readers, min_words: int, piece_windows: int
) -> pa.RecordBatch:
    matches = [
        {
            "doc_id": doc_id,
            "start": piece * piece_windows + start,
            "end": piece * piece_windows + end,
        }
        for (doc_id, piece), text in _iter_piece_texts(readers)
        for start, end in automaton.maximal_matches((doc_id, piece), text, min_words)
    ]
    return pa.RecordBatch.from_pylist(
        matches, pa.schema(dict.fromkeys(["doc_id", "start", "end"], pa.int64()))
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_row_slices(batch["text"], 1 << 20):
            texts = batch["text"][row_slice].to_pylist()
            spans = [
                _merge_spans(doc_spans or ())
                for doc_spans in batch["spans"][row_slice].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "text": list(map(_remove_spans, texts, spans)),
                    "n_words": [len(text.encode().split()) for text in texts],
                    "n_removed": [
                        sum(end - start for start, end in merged) for merged in spans
                    ],
                    "spans": pa.array(spans, _SPANS),
                }
            )


def _merge_spans(spans: Iterable[dict[str, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["end"])
        else:
            merged.append((span["start"], span["end"]))
    return merged


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    if not spans:
        return text
    tokens = _WORD_AND_GAP.findall(text)
    boundaries = [0, *chain.from_iterable(spans), len(tokens)]
    remaining_tokens = chain.from_iterable(
        tokens[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return text[: text.index(tokens[0])] + "".join(remaining_tokens)
