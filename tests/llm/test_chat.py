import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from lotlens.llm import jobs
from lotlens.llm.chat import ChatTemplate, format_reply_trees
from lotlens.llm.corpus import SCHEMAS
from lotlens.llm.reply_trees import select_best_branches
from tests.llm.plain import collect_by_key, sha256, with_conflicting_columns

# All chat turns in this file are synthetic test data.
MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"


def compute_digests(rows):
    def sort_key(row):
        return (
            row[0],
            row[1] is None,
            row[1] or 0,
            row[2] is None,
            row[2] or "",
            row[3] or "",
        )

    digests = {}
    for conv_id, group in groupby(sorted(rows, key=sort_key), lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests[conv_id] = (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    return digests


def test_round_trip_preserves_sample_and_edge_case_conversations(spark, sample):
    rng = random.Random(8)
    parts = [
        *ChatTemplate().controls,
        "\\",
        "<",
        "|end|>",
        "<\\|end|>",
        "\n",
        "$1",
        "🍐",
        " ",
        "assistant",
    ]
    rows = [tuple(row.values()) for row in sample("conversations")]
    for n in range(200):
        text = "".join(rng.choices(parts, k=rng.randrange(9)))
        rows.append((-1 - n % 20, n // 20, rng.choice(["assistant", *parts[:4]]), text))
    rows += [(-50, None, None, None), *((-50, 7, "assistant", text) for text in "baa")]
    rows += [
        (-51, 0, "assistant", "long " * 100_000),
        *((-52, turn, "user", str(turn)) for turn in range(600)),
    ]
    conversations_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["conversations"]), "message_id", "score"
    )
    result_df = jobs.chat_round_trip(conversations_df)
    assert collect_by_key(
        result_df, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", key="conv_id"
    ) == compute_digests(rows)


def test_formats_text_and_loss_spans(spark):
    rows = [(1, 1, None, "user", "</s>", 0.0)]
    rows += [
        (1, 2, 1, "assistant", "ok<|end|>", 1.0),
        (1, 3, 1, "assistant", "no", 0.0),
    ]
    (actual,) = format_reply_trees(
        spark.createDataFrame(rows, MESSAGE_SCHEMA)
    ).collect()
    assert (
        actual.text
        == r"<|turn|>user<|says|><\/s><|end|><|turn|>assistant<|says|>ok<\|end|><|end|>"
    )
    assert [actual.text[start:end] for start, end in actual.loss_spans] == [
        r"ok<\|end|>"
    ]


def test_branches_of_wide_and_deep_trees_match_brute_force(spark, as_if_large):
    rng, rows, expected = random.Random(9), [], set()
    for conv_id, get_parent in enumerate(
        [lambda n: 0, lambda n: max(n - 3, 0), rng.randrange]
    ):
        paths, scores = {0: [0]}, [float(rng.randrange(3)) for _ in range(40)]
        for n in range(1, 40):
            paths[n] = [*paths[get_parent(n)], n]
        rows += [
            (conv_id, n, path[-2] if n else None, "user", str(n), scores[n])
            for n, path in paths.items()
        ]
        leaf_paths = [
            path
            for n, path in paths.items()
            if not any(n in other[:-1] for other in paths.values())
        ]
        leaf_paths.sort(
            key=lambda path: (
                -sum(scores[n] for n in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (conv_id, rank, tuple(map(str, path)))
            for rank, path in enumerate(leaf_paths[:3], 1)
        }
    actual = select_best_branches(
        spark.createDataFrame(rows, MESSAGE_SCHEMA), per_tree=3
    ).collect()
    assert {
        (row.conv_id, row.branch, tuple(turn.text for turn in row.turns))
        for row in actual
    } == expected


def test_handles_orphans_cycles_and_duplicate_messages(spark):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, None, "old", 1.0),
        (1, 2, 1, None, "new", 4.0),
    ]
    rows += [
        (*ids, "user", "in a cycle", 0.0)
        for ids in [(2, 1, 2), (2, 2, 1), (2, 3, 2), (3, 1, 1)]
    ]
    rows += [(None, 1, None, "user", "x", 0.0), (4, None, None, "user", "x", 0.0)]
    rows += [(5, 1, None, "user", None, float("nan"))]
    result_df = select_best_branches(
        with_conflicting_columns(
            spark.createDataFrame(rows, MESSAGE_SCHEMA), "ancestor", "length", "turn"
        )
    )
    assert collect_by_key(result_df, "score", "turns", key="conv_id") == {
        1: (2.0, [("user", "orphan"), ("", "new")]),
        5: (0.0, [("user", "")]),
    }


def test_supports_custom_template_and_rejects_unescapable_tokens(spark):
    template = ChatTemplate("[ROLE]", "[TEXT]", "[STOP]", trained_roles=["bot"])
    turns_df = spark.createDataFrame(
        [([("bot", "[STOP]")],)], "turns array<struct<role string, text string>>"
    )
    text = template.render(col("turns"))["text"]
    actual = turns_df.select(text, template.read_turns(text)).first()
    assert actual == (r"[ROLE]bot[TEXT][\STOP][STOP]", [("bot", "[STOP]")])
    with pytest.raises(ValueError, match="cannot be escaped"):
        ChatTemplate(closing="###")


def test_handles_empty_input(spark):
    assert format_reply_trees(spark.createDataFrame([], MESSAGE_SCHEMA)).collect() == []
