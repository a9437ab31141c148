import re
from collections import defaultdict

from pyspark.sql.functions import lit, parse_url

from lotlens.llm import jobs
from lotlens.llm.lines import (
    line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.plain import collect_by_key, get_executed_plan, with_conflicting_columns


def test_job_matches_brute_force_without_python_udfs(spark, small, sample):
    sites_by_line, expected = defaultdict(set), {}
    for doc in sample("documents"):
        for line in doc["text"].split("\n"):
            sites_by_line[line.strip()].add(doc["source"])
    for doc in sample("documents"):
        lines = doc["text"].split("\n")
        retained_lines = [
            line
            for line in lines
            if not line.strip() or len(sites_by_line[line.strip()]) < 10
        ]
        expected[doc["doc_id"]] = (
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        )
    result_df = jobs.boilerplate_free_texts(spark, small)
    assert collect_by_key(result_df, "n_lines", "n_removed_lines", "text") == expected
    assert not re.search("Python|Arrow", get_executed_plan(result_df))


def test_low_precision_sketches_fall_back_to_exact_counts_near_threshold(
    documents, as_if_large
):
    site_counts = (3, 199, 200, 201, 900)
    docs = documents(
        [
            (n, "\n".join(f"on {k}" for k in site_counts if n < k), f"site{n}")
            for n in range(900)
        ]
    )
    actual = sorted(
        (row.n_sites, row.exact)
        for row in find_boilerplate_lines(line_occurrences(docs), 200, 6).collect()
    )
    assert actual[:2] == [(200, True), (201, True)]
    assert [exact for _, exact in actual[2:]] == [False]
    assert (
        collect_by_key(remove_boilerplate(docs, 200, precision=6), "text")[0]
        == "on 3\non 199"
    )


def test_handles_edge_case_rows(documents):
    rows = [
        (0, "Menu\n\nown\n Menu\r", "a"),
        (1, "Menu", None),
        (2, "local\n\nlocal", None),
        (3, "local", None),
    ]
    rows += [
        (4, None, "b"),
        (5, "", "b"),
        (6, "Menu\n" * 50_000 + "end", "a"),
        (1, "Menu", None),
        (None, "own", "c"),
    ]
    docs = with_conflicting_columns(
        documents(rows), "n_lines", "n_removed_lines", "line", "at", "site"
    )
    assert collect_by_key(
        remove_boilerplate(docs, 2), "text", "n_lines", "n_removed_lines", "line"
    ) == {
        0: ("\nown", 4, 2, "extra"),
        1: ("", 1, 1, "extra"),
        2: ("local\n\nlocal", 3, 0, "extra"),
        3: ("local", 1, 0, "extra"),
        4: (None, 0, 0, "extra"),
        5: ("", 1, 0, "extra"),
        6: ("end", 50_001, 50_000, "extra"),
    }


def test_supports_keep_first_and_custom_site_expression(documents):
    urls = ["http://a.example/1", "http://a.example/2", "http://b.example/"]
    docs = documents(
        [(n, "story" + "\nfooter" * (n < 2), url) for n, url in enumerate(urls)]
    )
    result_df = remove_boilerplate(
        docs, 2, parse_url("source", lit("HOST")), keep_first=True
    )
    assert collect_by_key(result_df, "text") == {0: "story\nfooter", 1: "footer", 2: ""}


def test_handles_empty_input(documents):
    assert remove_boilerplate(documents([])).collect() == []
