import zlib
from itertools import product

import pytest
from pyspark.sql.functions import col, when

from lotlens.llm import jobs
from lotlens.llm.corpus import read_corpus
from lotlens.llm.toxicity import (
    LENGTH_PRIOR,
    Lexicon,
    LexiconMatcher,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.plain import collect_by_key, get_executed_plan, with_conflicting_columns

# The insults and their obfuscated variants in this file are made up for the tests.
LEXICON = Lexicon(
    {
        "idiot": 2.0,
        "loser": 1.0,
        "scum": 1.0,
        "trash": 1.0,
        "get lost": 3.0,
        "ass": 1.0,
        "moron*": 1.0,
    }
)


@pytest.mark.parametrize(
    ("text", "n_matches"),
    [
        ("IDIOT!!", 1),
        ("1d10t, l0s3r and 1oser", 3),
        ("$cum! scum$$$ a$$", 3),
        ("іdіоt ｉdiot íd​íot", 3),
        ("get \n lost", 1),
        ("moron, m0ronic but no oxymoron", 2),
        ("idiotic closer class 455", 0),
        ("the trash can and the soap-scum", 0),
        ("trash cannot, trash can, trash", 2),
    ],
)
def test_matcher_handles_obfuscation_word_boundaries_and_allowlist(text, n_matches):
    assert LexiconMatcher(LEXICON).measure(["trash", text, "can"]).field(
        "n_matches"
    ).to_pylist() == [1, n_matches, 0]


def test_weights_are_normalised_by_length():
    densities = (
        LexiconMatcher(LEXICON)
        .measure(["you idiot, get lost", "idiot" + " fine" * 999])
        .field("density")
    )
    assert densities.to_pylist() == pytest.approx(
        [5 / (4 + LENGTH_PRIOR), 2 / (1000 + LENGTH_PRIOR)]
    )


def test_held_out_accuracy(spark, small, sample):
    actual = collect_by_key(
        jobs.toxicity_scores(spark, small), "held_out", "score", "predicted"
    )
    assert len(actual) == len(sample("documents"))
    for doc_id, (held_out, score, predicted) in actual.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    pairs = [
        (row["toxic"], actual[row["doc_id"]][2])
        for row in sample("labels")
        if actual[row["doc_id"]][0]
    ]
    assert sum(label == predicted for label, predicted in pairs) >= 0.92 * len(pairs)
    assert pairs.count((1, 1)) > pairs.count((1, 0)) + pairs.count((0, 1))


def test_held_out_labels_do_not_leak_into_lexicon(spark, small):
    docs, labels = (read_corpus(spark, small, name) for name in ("documents", "labels"))
    flipped_labels = labels.withColumn(
        "toxic", when(jobs.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    assert learn_lexicon(
        docs, jobs.filter_training_labels(flipped_labels)
    ) == learn_lexicon(docs, jobs.filter_training_labels(labels))


def test_training_deduplicates_documents_and_ignores_invalid_labels(spark, documents):
    texts = [f"the zorgle w{'x' * n}" for n in range(12)] + [
        "the zorgle bystander"
    ] * 12
    texts += [f"the pear w{'x' * n}" for n in range(60)] + [None]
    rows = [(n, int(n < 24)) for n in range(len(texts))] + [
        (0, 0),
        (30, None),
        (None, 1),
        (999, 1),
    ]
    labels = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int"), "text"
    )
    docs = with_conflicting_columns(
        documents([*texts, (1, texts[1], None)]), "toxic", "digest", "count"
    )
    lexicon = learn_lexicon(docs, labels)
    assert {term[:4] for term in lexicon.weights} == {"zorg"}
    assert collect_by_key(
        drop_toxic(documents(["a Z0RGL3!", "the bystander"]), lexicon), "text"
    ) == {1: "the bystander"}


def test_learns_toxic_prefix_also_present_in_long_clean_documents(spark, documents):
    fillers = ["".join(letters) for letters in product("bcdfgh", repeat=3)]
    texts = [
        " ".join(
            [
                *fillers[n : n + 6],
                *(f"zorg{suffix}" for suffix in fillers[3 * n : 3 * n + 3]),
            ]
        )
        for n in range(15)
    ]
    texts += [" ".join([*fillers, f"zorg{fillers[-n]}"]) for n in range(1, 31)]
    texts += ["quibble " * 500]
    labels = spark.createDataFrame(
        [(n, int(not 15 <= n < 45)) for n in range(len(texts))],
        "doc_id long, toxic int",
    )
    lexicon = learn_lexicon(documents(texts), labels)
    unseen_docs = documents(
        [
            "zorgish zorgy zorgers, zorged bcd",
            " ".join([*fillers, "zorgish"]),
            "quibble",
        ]
    )
    assert sorted(collect_by_key(drop_toxic(unseen_docs, lexicon), "text")) == [1, 2]


def test_lexicon_is_empty_when_one_class_has_no_words(spark, documents):
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, toxic int")
    assert (
        learn_lexicon(documents(["zorgle", None]), labels, min_significance=0).weights
        == {}
    )


def test_handles_edge_case_rows(documents):
    rows = [
        None,
        "",
        "fine " * 200_000 + "idiot",
        (None, "idiot", None),
        (None, "idiot", None),
    ]
    docs = with_conflicting_columns(documents(rows), "score", "density")
    scored_df = score_toxicity(docs, LEXICON)
    actual = [(row.n_matches, row.score >= 0.5) for row in scored_df.collect()]
    assert actual == [(0, False), (0, False), (1, False), (1, True), (1, True)]
    assert "Exchange" not in get_executed_plan(scored_df)
    assert drop_toxic(docs, LEXICON).collect() == docs.collect()[:3]


def test_handles_empty_input(spark, documents):
    lexicon = learn_lexicon(
        documents([]), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert drop_toxic(documents(["idiot"]), lexicon).count() == 1
    assert score_toxicity(documents([]), LEXICON).collect() == []
