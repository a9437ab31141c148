import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lotlens.llm import fingerprints, jobs, substrings
from lotlens.llm.automaton import SuffixAutomaton
from lotlens.llm.substrings import remove_repeated_spans
from tests.llm.plain import (
    collect_by_key,
    sha256,
    with_conflicting_columns,
    split_words,
)


def compute_retained_words(texts, width):
    seen, retained = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        retained[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return retained


@given(
    st.lists(st.text("abc", min_size=1, max_size=14), min_size=1, max_size=5),
    st.sets(st.integers(0, 4)),
)
def test_matching_statistics_count_only_earlier_occurrences(texts, indexed_ids):
    automaton = SuffixAutomaton(
        ((n, 0), " ".join(text)) for n, text in enumerate(texts) if n in indexed_ids
    )
    for n, text in enumerate(texts):
        expected = []
        for end in range(1, len(text) + 1):
            earlier_texts = [texts[m] for m in indexed_ids if m < n] + [
                text[: end - 1] if n in indexed_ids else ""
            ]
            expected.append(
                max(
                    end - start
                    for start in range(end + 1)
                    if any(text[start:end] in other for other in earlier_texts)
                )
            )
        assert automaton.matching_statistics((n, 0), " ".join(text)) == expected


def test_job_matches_brute_force(spark, small, sample_texts):
    expected = {
        doc_id: (
            n_words := len(split_words(sample_texts[doc_id])),
            n_words - len(retained),
            sha256(" ".join(retained)),
        )
        for doc_id, retained in compute_retained_words(sample_texts, 20).items()
    }
    assert (
        collect_by_key(
            jobs.repeated_passages(spark, small), "n_words", "n_removed", "kept_sha256"
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_pieces", [0, 12])
def test_small_piece_shard_and_chunk_sizes_do_not_change_result(
    documents, monkeypatch, as_if_large, broadcast_pieces
):
    sizes = {
        "PIECE_WINDOWS": 7,
        "SHARD_PIECES": 5,
        "READERS_PER_TASK": 6,
        "BROADCAST_PIECES": broadcast_pieces,
    }
    for name, size in sizes.items():
        monkeypatch.setattr(substrings, name, size)
    monkeypatch.setattr(fingerprints, "MAX_FAN_OUT", 4)
    monkeypatch.setattr(fingerprints, "CHUNK_BYTES", 500)
    rng = random.Random(1)
    passage = " one passage that a third of the documents share"
    texts = {
        n
        - 40: " ".join(rng.choices("abcé", k=rng.randrange(60)))
        + passage * (n % 3 == 0)
        for n in range(120)
    }
    docs = documents(
        rng.sample(
            [(doc_id, text, "web") for doc_id, text in texts.items()], len(texts)
        )
    )
    actual = collect_by_key(remove_repeated_spans(docs, 7), "text")
    assert {
        doc_id: split_words(text) for doc_id, text in actual.items()
    } == compute_retained_words(texts, 7)


def test_handles_edge_case_rows(documents):
    rows = [
        (1, "a b c d", None),
        (1, "a b c d", None),
        (None, "x y z", "web"),
        (2, " x\ta b\nc  y z\n", "web"),
    ]
    rows += [
        (3, None, "web"),
        (4, " \n", "web"),
        (5, "A b c", "web"),
        (6, "ho " * 100_000, "web"),
        (5, "", "web"),
    ]
    deduplicated_df = remove_repeated_spans(
        with_conflicting_columns(documents(rows), "spans", "piece", "n_words"), 3
    )
    assert collect_by_key(deduplicated_df, "text", "n_words", "n_removed", "spans") == {
        1: ("a b c d", 4, 0, []),
        2: (" x\ty z\n", 5, 3, [(1, 4)]),
        3: ("", 0, 0, []),
        4: (" \n", 0, 0, []),
        5: ("A b c", 3, 0, []),
        6: ("ho ", 100_000, 99_999, [(1, 100_000)]),
    }


def test_handles_empty_input(documents):
    assert remove_repeated_spans(documents([])).collect() == []
