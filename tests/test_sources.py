"""Tests for readers, writers and session helpers."""

import os
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from lotlens.plans import catalog, imaging, ingestion, warehouse
from lotlens.session import collect_bounded, get_shared_folder
from lotlens.sources.csv_files import read_csv, write_csv
from lotlens.sources.folders import load_content, scan_files
from lotlens.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.datasets import read_output_table


def write_tree(root, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def test_csv_round_trip_preserves_values(spark, output):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"q"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        'a\\"',
        "#x",
        '""',
        "\\N",
        "null",
        "ñ😀",
    ]
    numbers = [None, 0.1 + 0.2, float("nan"), float("inf"), -float("inf"), -1e-300]
    rows = [
        (text, number, Decimal("-1.50"), date(2024, 2, 29))
        for text in texts
        for number in numbers
    ] + [(None,) * 4]
    schema = "`descripción` string, weight double, price decimal(18,2), day date"
    write_csv(spark.createDataFrame(rows, schema), output)
    assert_same_rows(read_csv(spark, output, schema).collect(), rows, 0)


def test_directory_readers_handle_special_names_and_missing_files(spark, tmp_path):
    files = {
        "a.png": b"1",
        "_DSC1.jpg": b"2",
        "b c/.hidden": b"3",
        "b c/ñ, 50%+x:y/[z]%20.png": b"4",
        "_d/empty.png": b"",
    }
    root = write_tree(tmp_path / "tree", files)
    assert dict(scan_files(spark, root).select("path", "content").collect()) == files
    assert scan_files(spark, f"file://{root}/").count() == len(files)
    manifest_df = spark.createDataFrame(
        [("a.png", 3), ("gone.png", 4)], "path string, label int"
    )
    assert_same_rows(
        load_content(manifest_df, root).collect(),
        [("a.png", 3, b"1"), ("gone.png", 4, None)],
    )


@pytest.mark.parametrize("job", [catalog.build_photo_manifest, imaging.decode_photos])
def test_directory_and_table_sources_give_same_result(spark, tiny, tmp_path, job):
    files = {
        row.path: row.content or b""
        for row in read_table(spark, tiny, "photo_files").collect()
    }
    assert_same_rows(
        job(spark, write_tree(tmp_path / "tree", files)).collect(),
        job(spark, tiny).collect(),
    )


def test_manifest_and_training_extract_write_label_tables(spark, tiny, output):
    for job, column in (
        (catalog.build_photo_manifest, "class_name"),
        (ingestion.training_extract, "fruit_type"),
    ):
        labels = job(spark, tiny, output).select("label", column).distinct().collect()
        assert_same_rows(read_output_table(spark, output, "labels").collect(), labels)


def test_ingests_json_lines_directories(spark, tmp_path):
    files = {
        "north/a.json": b'{"item_id": "x", "weight": 1}\n{"item_id": "x", "weight": -2}\nnot JSON\n',
        "sur ñ+%/b.jsonl": b'{"item_id": "x", "weight": 3}\r\n{"item_id": "y"}',
        "north/notes.txt": b"{}",
    }
    root = write_tree(tmp_path / "the depots", files)
    os.utime(f"{root}/sur ñ+%/b.jsonl", (1000, 1000))
    source_files = [*["north/a.json"] * 3, *["sur ñ+%/b.jsonl"] * 2]
    expected = zip(range(1, 6), source_files, ["ok", "ok", "malformed", "ok", "ok"])
    assert_same_rows(
        [row[:3] for row in ingestion.ingest_json_sources(spark, root).collect()],
        expected,
    )
    assert dict(
        warehouse.etl_json_to_star(spark, root).select("item_id", "weight").collect()
    ) == {"x": 2.0, "y": None}


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    def make_mock_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert (
        get_shared_folder(make_mock_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session({}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")
