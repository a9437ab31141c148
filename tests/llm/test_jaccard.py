import random
from fractions import Fraction
from itertools import combinations

import pytest

from lotlens.llm import cliques, components, fingerprints, jaccard, jobs, rtree
from lotlens.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tests.llm.plain import (
    collect_by_key,
    find_connected_components,
    with_conflicting_columns,
    split_words,
)

RESULT_COLUMNS = ("n_shingles", "component_id", "n_links")


def compute_expected_components(texts, width, threshold_pct):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").encode().lower().decode())
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if x
        and 100 * min(len(x), len(y)) >= threshold_pct * max(len(x), len(y))
        and 100 * len(x & y) >= threshold_pct * len(x | y)
    ]
    roots = find_connected_components(shingles, edges)
    return {
        doc_id: (
            len(shingles[doc_id]),
            roots[doc_id],
            sum(doc_id in edge for edge in edges),
        )
        for doc_id in shingles
    }


def test_job_matches_brute_force(spark, small, sample_texts):
    assert collect_by_key(
        jobs.near_duplicates(spark, small), *RESULT_COLUMNS
    ) == compute_expected_components(sample_texts, 4, 85)


@pytest.mark.parametrize("use_families", [True, False])
def test_deep_rtree_with_chains_and_large_cluster_matches_brute_force(
    documents, monkeypatch, as_if_large, use_families
):
    for name, size in {"LEAF_POINTS": 8, "LEAF_TOKENS": 256, "FANOUT": 4}.items():
        monkeypatch.setattr(rtree, name, size)
    monkeypatch.setattr(cliques, "CROWD", 5)
    monkeypatch.setattr(fingerprints, "MAX_FAN_OUT", 4)
    monkeypatch.setattr(fingerprints, "CHUNK_BYTES", 1000)
    rng, texts = random.Random(2), []
    for n in range(240):
        new_words = [
            f"w{rng.randrange(30)}" for _ in range(rng.randrange(1, 50) if n else 40)
        ]
        words = (
            new_words
            if n % 6 == 0
            else (texts[0] if n % 3 == 1 else rng.choice(texts[-3:])).split()
        )
        pos = rng.randrange(len(words))
        texts.append(
            " ".join(
                words[:pos] + new_words[: rng.randrange(3)] + words[pos + (pos > 0) :]
            )
        )
    result_df = cluster_near_duplicates(
        documents(texts), width=2, threshold=0.75, n_groups=8, use_families=use_families
    )
    assert collect_by_key(result_df, *RESULT_COLUMNS) == compute_expected_components(
        dict(enumerate(texts)), 2, 75
    )


def test_links_near_identical_documents_without_pairwise_verification(
    documents, monkeypatch
):
    def fail_if_called(leaf_pair, threshold):
        raise AssertionError("a pair of leaves was verified")

    monkeypatch.setattr(jaccard, "_verify", fail_if_called)
    base_texts = [
        " ".join(f"{prefix}{n}" for n in range(60)) for prefix in ("pear", "fig")
    ]
    texts = [
        f"{base_text} visitor{n % 70}" for base_text in base_texts for n in range(80)
    ]
    actual = collect_by_key(
        cluster_near_duplicates(documents(texts)), "component_id", "n_links"
    )
    assert actual == {doc_id: (doc_id // 80 * 80, 79) for doc_id in range(160)}


def test_rtree_prunes_leaf_pairs_using_only_counts(spark, monkeypatch):
    monkeypatch.setattr(rtree, "LEAF_POINTS", 2)
    counts = [[0, 20], [1, 19], [2, 18], [10, 10], [19, 1], [20, 0]]
    rows = [(doc_id, 0, 20, point, False) for doc_id, point in enumerate(counts)]
    points_df = spark.createDataFrame(
        rows, "doc_id long, family long, size long, counts array<long>, core boolean"
    )
    result_df = rtree.find_candidate_leaf_pairs(points_df, 2, Fraction(9, 10)).filter(
        "left != right"
    )
    assert sorted(map(tuple, result_df.collect())) == [(0, 1, 1, 0), (0, 1, 2, 1)]


def test_handles_edge_cases_and_threshold_boundary(documents):
    long_text = " ".join(map(str, range(100_000)))
    texts = [
        "a b c d e",
        "A B c d e f",
        "a b c d x",
        None,
        "",
        " \n",
        "Hi",
        "hi\n",
        "É",
        "é",
        long_text,
        long_text + " more",
    ]
    rows = [*texts, (0, "a b c d e", None), (None, "hi", "web")]
    result_df = cluster_near_duplicates(
        with_conflicting_columns(documents(rows), "size", "digest", "root"), width=2
    )
    assert collect_by_key(result_df, *RESULT_COLUMNS) == compute_expected_components(
        dict(enumerate(texts)), 2, 80
    )
    assert collect_by_key(result_df, "component_id")[1] == 0


def test_keeps_one_document_per_cluster_and_preserves_columns(documents):
    docs_df = with_conflicting_columns(
        documents(["same text", "other", "Same text", None, None]), "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_key(deduplicated_df, "component_id") == dict.fromkeys(
        [0, 1, 3, 4], "extra"
    )


def test_handles_empty_input(documents):
    assert cluster_near_duplicates(documents([])).collect() == []


@pytest.mark.parametrize("edges_per_task", [25, 1_000_000])
def test_connected_components_of_chain_star_and_clique(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    chain = random.Random(3).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(100, 160)),
        *combinations(range(200, 208), 2),
        (7, 7),
    ]
    random.Random(4).shuffle(edges)
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    result_df = components.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert collect_by_key(result_df, "root", key="node") == {
        node: root for node, root in roots.items() if node != root
    }


def test_spurious_matches_do_not_merge_unrelated_families(documents):
    base_texts = [
        " ".join(f"s{doc_id}w{n}" for n in range(100)) for doc_id in range(12)
    ]
    edited_texts = [f"{base_text} s{n + 1}w7" for n, base_text in enumerate(base_texts)]
    texts_df = documents(base_texts + edited_texts).select("doc_id", "text")
    set_sizes_df = texts_df.selectExpr(
        "doc_id", "bigint(size(split(text, ' '))) AS size"
    )
    families_df = jaccard._find_candidate_families(
        texts_df, set_sizes_df, 1, Fraction(85, 100)
    )
    assert collect_by_key(families_df, "family") == {
        doc_id: doc_id % 12 for doc_id in range(24)
    }


def test_multiple_passes_and_batches_match_brute_force(documents, monkeypatch):
    monkeypatch.setattr(rtree, "LEAF_POINTS", 8)
    monkeypatch.setattr(jaccard, "SWEEPS", 3)
    monkeypatch.setattr(jaccard, "WAVE_SHINGLES", 1)
    rng = random.Random(5)
    texts = [
        " ".join(f"w{n}" for n in range(40) if rng.random() < 0.87) for _ in range(30)
    ]
    result_df = cluster_near_duplicates(documents(texts), width=1, threshold=0.85)
    assert collect_by_key(result_df, *RESULT_COLUMNS) == compute_expected_components(
        dict(enumerate(texts)), 1, 85
    )
