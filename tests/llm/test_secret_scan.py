import math
import random
import re
import string

import pytest
from pyspark.sql.functions import col, lit

from lotlens.llm import jobs
from lotlens.llm.corpus import read_corpus
from lotlens.llm.secret_scan import (
    ALPHABET,
    bootstrap_samples,
    find_secrets,
    train_randomness_model,
)
from tests.llm.plain import (
    collect_by_key,
    get_executed_plan,
    sha256,
    with_conflicting_columns,
)

# All keys and passwords in this file are made up for the tests.
SAMPLE_SECRET = "q7ZxK2mVb9TfLw4RjN8cYd3HsP6uGa1E"
SECRET_TYPES = ("assign", "access", "hex")
REPORT_COLUMNS = (*(f"n_{kind}" for kind in SECRET_TYPES), "base_sha256")


@pytest.fixture(scope="module")
def model(spark, small):
    return train_randomness_model(
        bootstrap_samples(
            read_corpus(spark, small, "documents").filter("doc_id % 2 = 0")
        )
    )


def base_report(text):
    rules = [
        (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    ]
    spans = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(
        f"{SECRET_TYPES[rule_index]}:{start}:{end}" for start, rule_index, end in spans
    )
    return *(
        sum(span[1] == rule_index for span in spans) for rule_index in range(3)
    ), sha256(serialized)


def test_job_matches_brute_force_without_python_udfs(spark, small, sample_texts):
    result_df = jobs.secret_spans(spark, small)
    assert collect_by_key(result_df, *REPORT_COLUMNS) == {
        doc_id: base_report(text) for doc_id, text in sample_texts.items()
    }
    assert not re.search("Python|Arrow", get_executed_plan(result_df))


def test_score_is_mean_log_likelihood_ratio(spark):
    rows = [("abab", True), ("aab", False), (None, True), ("ab", None), ("", False)]
    fitted_model = train_randomness_model(
        spark.createDataFrame(rows, "token string, is_random boolean")
    )
    n = len(ALPHABET) + 1
    expected = (
        math.log(3 / (n + 2))
        + math.log(2 / (n + 1))
        - math.log(2 / (n + 2))
        - math.log(1 / n)
    ) / 2
    assert spark.range(1).select(fitted_model.score(lit("aba"))).first()[
        0
    ] == pytest.approx(expected)


def test_held_out_accuracy(spark, model, sample_texts):
    rng = random.Random(6)
    words = [
        word
        for doc_id, text in sample_texts.items()
        if doc_id % 2
        for word in text.split()
        if re.fullmatch("[a-z]+", word)
    ]
    rows = [
        ("".join(rng.choices(string.ascii_letters + string.digits, k=32)), True)
        for _ in range(300)
    ]
    rows += [
        (rng.choice(["_", "-", ""]).join(rng.choices(words, k=5)), False)
        for _ in range(200)
    ]
    rows += [
        ("".join(map(str.capitalize, rng.choices(words, k=5))), False)
        for _ in range(100)
    ]
    samples = spark.createDataFrame(rows, "token string, is_random boolean")
    assert samples.filter(
        (model.score(col("token")) >= 0.5) == col("is_random")
    ).count() >= 0.98 * len(rows)


def test_model_only_adds_spans_not_matched_by_patterns(documents, model):
    text = f"🍐 {SAMPLE_SECRET} the_thing_and_the_other_thing Token: '{SAMPLE_SECRET}'"
    spans = find_secrets(documents([text]), model).first().spans
    assert [span[:4] for span in spans] == [
        ("random", 2, 34, 2),
        ("assign", 65, 105, 73),
    ]


def test_handles_edge_case_rows(documents, model):
    rng = random.Random(7)
    parts = [
        "token",
        "API_KEY",
        "paſſword",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "x",
        "🍐",
        "\n",
    ]
    texts = [
        None,
        "",
        "secret=token=abc",
        "0123456789abcdef " * 5_000,
        "é" * 200_000 + "f" * 100_000,
    ]
    texts += ["".join(rng.choices(parts, k=60)) for _ in range(200)]
    docs = with_conflicting_columns(
        documents([(None, text, None) for text in texts]), "spans", "words"
    )
    result_df = jobs.build_span_report(find_secrets(docs, model), SECRET_TYPES).select(
        *REPORT_COLUMNS
    )
    assert list(map(tuple, result_df.collect())) == list(map(base_report, texts))


def test_handles_empty_input_and_empty_training_set(documents):
    untrained_model = train_randomness_model(
        bootstrap_samples(documents([None, "", "42"]))
    )
    assert find_secrets(documents([]), untrained_model).collect() == []
    assert find_secrets(documents([SAMPLE_SECRET]), untrained_model).first().spans == []
