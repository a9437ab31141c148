import random
import re
from collections import Counter

import pytest

from lotlens.llm import jobs
from lotlens.llm.quality import COUNTS, apply_rules
from tests.llm.plain import (
    collect_by_key,
    get_executed_plan,
    with_conflicting_columns,
    split_words,
)

PROSE = [f"The crate{n} of ripe{n} pears{n} arrived{n}." for n in range(12)]


def counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_job_matches_brute_force_and_labels(spark, small, sample, sample_texts):
    actual = collect_by_key(
        jobs.quality_verdicts(spark, small), *COUNTS, "base_failed", "kept"
    )
    for doc_id, text in sample_texts.items():
        *metrics, base_failed, is_kept = actual[doc_id]
        assert tuple(metrics) == counts(text)
        assert base_failed == (metrics[0] < 50 or 100 * metrics[4] > 50 * metrics[0])
        assert not (base_failed and is_kept)
    label_matches = [
        actual[row["doc_id"]][-1] == row["quality"]
        for row in sample("labels")
        if not actual[row["doc_id"]][-2]
    ]
    assert sum(label_matches) >= 0.9 * len(label_matches)


def test_each_rule_flags_its_violation(documents):
    violations = {
        "n_words": PROSE[:3],
        "repeat_word_ratio": [" ".join(PROSE * 2)],
        "mean_word_length": [*PROSE, "x" * 900],
        "symbols_per_word": [line + "#" for line in PROSE],
        "stop_word_ratio": [
            line.replace("The", "One").replace(" of ", " ov ") for line in PROSE
        ],
        "capital_ratio": [line.upper() for line in PROSE],
        "dup_line_ratio": [line + "\nMenu" for line in PROSE],
        "bullet_line_ratio": [" - " + line for line in PROSE],
        "ellipsis_line_ratio": [line + ".. " for line in PROSE],
    }
    rows = apply_rules(
        documents(["\n".join(lines) for lines in (PROSE, *violations.values())])
    ).collect()
    assert [(row.failed, row.kept) for row in rows] == [
        ([], True),
        *(([name], False) for name in violations),
    ]


def test_custom_rules_compile_without_shuffle_or_python_udfs(documents):
    result_df = apply_rules(documents(["a b", "a b c", "a b c d"]), [("n_words", 3, 3)])
    assert collect_by_key(result_df, "kept") == {0: False, 1: True, 2: False}
    assert not re.search("Exchange|Python|Generate", get_executed_plan(result_df))
    assert apply_rules(documents([None]), []).first().kept
    with pytest.raises(ValueError, match="unknown measure"):
        apply_rules(documents([]), [("charm", 1, None)])


def test_handles_edge_case_rows(documents):
    rng = random.Random(5)
    texts = [
        None,
        "",
        " \n\x0b",
        "a",
        "a a a",
        "a a a a",
        "🍐 é\n \n \n🍐 é",
        "x y z\r\n" * 40_000,
    ]
    texts += ["".join(rng.choices("ab \n\t#", k=rng.randrange(80))) for _ in range(150)]
    docs = with_conflicting_columns(
        documents([(None, text, None) for text in texts]), "failed", "kept", "n_words"
    )
    assert list(map(tuple, apply_rules(docs).select(*COUNTS).collect())) == list(
        map(counts, texts)
    )


def test_handles_empty_input(documents):
    assert apply_rules(documents([])).collect() == []
