import random

from hypothesis import given, settings
from hypothesis import strategies as st

from lotlens.llm import decontamination, jobs
from lotlens.llm.corpus import SCHEMAS
from lotlens.llm.decontamination import (
    PieceIndex,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from lotlens.llm.edit_distance import min_substring_distance
from tests.llm.plain import collect_by_key, with_conflicting_columns

# Synthetic benchmark items.
QUESTION = "Which of the four depots ships the most pears in November?"
RIDDLE = "What weighs more, a tonne of apples or a tonne of figs?"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert min_substring_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@settings(deadline=None, max_examples=60)
@given(st.integers(), st.sampled_from([0, 0.01, 0.05, 0.1, 0.3]))
def test_finds_all_matches_within_max_edit_distance(seed, error_rate):
    rng = random.Random(seed)
    items = [
        (item_id, "".join(rng.choices("abcá", k=rng.randrange(5, 130))))
        for item_id in range(2)
    ]
    texts = []
    for _, item in items * 3:
        edited = list(item)
        for _ in range(rng.randrange(int(error_rate * len(item)) + 3)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randrange(2)] = rng.choices(
                "abx", k=rng.randrange(2)
            )
        texts.append("b" * rng.randrange(3) + "".join(edited) + "c" * rng.randrange(3))
    expected = {
        (text_index, item_id, distance, max_distance)
        for text_index, text in enumerate(texts)
        for item_id, item in items
        if (distance := reference_edit_distance(item, text))
        <= (max_distance := int(error_rate * len(item)))
    }
    assert set(PieceIndex(items, error_rate, 1).search(texts)) == expected


def test_job_flags_exact_matches_without_false_positives(
    spark, small, sample, sample_texts
):
    items = {row["item_id"]: row["text"] for row in sample("benchmark")}
    actual = collect_by_key(
        jobs.benchmark_leaks(spark, small), "contaminated", "item_id", "distance"
    )
    exact_match_ids = {
        doc_id
        for doc_id, text in sample_texts.items()
        if any(item in text for item in items.values())
    }
    assert exact_match_ids and all(
        actual[doc_id][::2] == (True, 0) for doc_id in exact_match_ids
    )
    for doc_id in sample_texts.keys() - exact_match_ids:
        contaminated, item_id, _ = actual[doc_id]
        assert not contaminated or reference_edit_distance(
            items[item_id], sample_texts[doc_id]
        ) < 0.15 * len(items[item_id])


def test_handles_edge_cases_across_multiple_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", 40)
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, QUESTION),
        (None, RIDDLE),
        (3, None),
        (4, "pears"),
        (5, "?" * 30),
    ]
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame(items, SCHEMAS["benchmark"]), "doc_id", "block"
    )
    texts = [
        "WHICH of the four\n depots ships the most pears -- in November",
        QUESTION.replace("pears", "plums"),
    ]
    texts += [None, "", "pears " * 50_000 + RIDDLE, QUESTION[:30], QUESTION[30:]]
    docs_df = with_conflicting_columns(
        documents([*texts, (None, RIDDLE, None), (3, "", None)]), "item_id", "distance"
    )
    leaks = {
        (row.doc_id, row.item_id, row.distance)
        for row in find_leaks(docs_df, benchmark_df).collect()
    }
    assert leaks == {(0, 1, 0), (0, 2, 0), (1, 1, 3), (1, 2, 3), (4, None, 0)}
    assert collect_by_key(
        drop_contaminated(docs_df, benchmark_df), "item_id"
    ) == dict.fromkeys([2, 3, 5, 6], "extra")


def test_shortened_items_match_when_middle_lines_are_removed(spark, documents):
    items = [
        (1, f"{QUESTION}\nThink it through step by step.\n{RIDDLE}"),
        (2, f"Two words\n{RIDDLE}\nand three more"),
    ]
    benchmark_df = spark.createDataFrame(items, SCHEMAS["benchmark"])
    docs_df = documents([f"Quiz: {QUESTION}\n{RIDDLE} Two words and three more"])
    assert find_leaks(docs_df, benchmark_df).collect() == []
    assert [
        row.item_id
        for row in find_leaks(
            docs_df, decontamination.with_shortened_items(benchmark_df)
        ).collect()
    ] == [1]


def test_handles_empty_input(spark, documents):
    benchmark_df = spark.createDataFrame([(1, QUESTION)], SCHEMAS["benchmark"])
    assert flag_contaminated(documents([]), benchmark_df).collect() == []
    assert collect_by_key(
        flag_contaminated(documents([QUESTION]), benchmark_df.limit(0)), "contaminated"
    ) == {0: False}
