"""Readers for raw input files: directory trees of photos or JSON Lines files."""

import os
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    url_decode,
)

from lotlens.operators.ranking import add_row_numbers
from lotlens.session import core_count, materialize_with_metrics
from lotlens.sources.storage import is_file, qualify_path
from lotlens.sources.tables import has_table, read_table

_BYTES_PER_TASK = 128 << 20
_FILE_OPEN_COST = 64 << 10
_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = "path string, is_folder boolean, size bigint, modified_at timestamp_ntz"


def read_photo_files(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``photo_files`` table from ``source``, falling back to scanning the directory tree."""
    if has_table(spark, source, "photo_files"):
        return read_table(spark, source, "photo_files")
    return scan_files(spark, source)


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``trade_docs`` table from ``source``, falling back to scanning its JSON Lines files."""
    if has_table(spark, source, "trade_docs"):
        return read_table(spark, source, "trade_docs")
    return scan_json_lines(spark, source)


def scan_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read each line of the ``.json`` and ``.jsonl`` files under ``root`` as a row with the ``trade_docs`` schema.

    ``received_at`` is the file's modification time. ``doc_id`` is assigned in file name and line order, so a later
    line in a file supersedes an earlier one.
    """
    lines = spark.read.text(
        root, recursiveFileLookup=True, pathGlobFilter="*.{json,jsonl}"
    )
    # Spark reports percent-encoded URIs in which "+" is literal, so escape it before decoding.
    file_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    lines_with_metadata = lines.select(
        substr(file_path, lit(len(qualify_path(spark, root).rstrip("/")) + 2)).alias(
            "source_file"
        ),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("body"),
    )
    numbered = add_row_numbers(
        lines_with_metadata, ["source_file", "split_start", "line"], name="doc_id"
    )
    return numbered.select("doc_id", "source_file", "received_at", "body")


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per file under ``root``, with the ``photo_files`` schema and paths relative to ``root``.

    If ``root`` is a file, the result is a single row whose path is the file name.

    Executors list the tree breadth-first. Spark's ``binaryFile`` source is not used because it keeps the whole
    listing on the driver and skips empty files and names such as ``_DSC0001.jpg``. Files are opened only if
    ``content`` is selected, and only for rows that pass the filters on ``path``.
    """
    root = root if ":/" in root else os.path.abspath(root)
    if is_file(spark, root):
        folder, _, name = root.rpartition("/")
        unresolved_entry = spark.createDataFrame(
            [(name, None, None, None)], _ENTRY_SCHEMA
        )
        entry = unresolved_entry.mapInArrow(
            partial(_stat_entries, folder), _ENTRY_SCHEMA
        )
        return load_content(entry.select("path", "modified_at"), folder)
    folders = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    files, cost_bytes = None, 0
    while True:
        listing = folders.mapInArrow(
            partial(_list_entries, root, _ENTRIES_PER_BATCH), _ENTRY_SCHEMA
        )
        level_entries, metrics = materialize_with_metrics(
            listing.repartition(core_count(listing), "path").mapInArrow(
                partial(_stat_entries, root), _ENTRY_SCHEMA
            ),
            folders=count_if("is_folder"),
            cost=F.sum(col("size") + _FILE_OPEN_COST),
        )
        level_files = level_entries.filter(~col("is_folder")).select(
            "path", "modified_at"
        )
        files = level_files if files is None else files.union(level_files)
        cost_bytes = cost_bytes + (metrics["cost"] or 0)
        if not metrics["folders"]:
            return load_content(
                files.repartition(
                    max(core_count(files), cost_bytes // _BYTES_PER_TASK), "path"
                ),
                root,
            )
        folders = level_entries.filter("is_folder").select(
            concat("path", lit("/")).alias("path")
        )
        folders = folders.repartition(
            min(metrics["folders"], core_count(folders)), "path"
        )


def load_content(manifest: DataFrame, root: str) -> DataFrame:
    """Read each ``path`` under ``root`` into a binary ``content`` column; null if missing or permission is denied."""

    @arrow_udf("binary")
    def content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, base_path = _resolve_filesystem(root)
        for paths in batches:
            yield pa.array(
                [
                    _read(file_system, f"{base_path}/{path}")
                    for path in paths.to_pylist()
                ],
                pa.binary(),
            )

    return manifest.withColumn("content", content("path"))


def _list_entries(
    root: str, batch_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the entries of the given directories in batches of at most ``batch_rows``.

    Local directories are streamed as names only, and :func:`_stat_entries` fetches their metadata in parallel tasks.
    Object store listings already include metadata, but PyArrow loads each listing fully into memory.
    """
    file_system, base_path = _resolve_filesystem(root)
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        if isinstance(file_system, fs.LocalFileSystem):
            listing = (
                fs.FileInfo(entry.name) for entry in os.scandir(f"{base_path}/{folder}")
            )
        else:
            listing = iter(
                file_system.get_file_info(fs.FileSelector(f"{base_path}/{folder}"))
            )
        while entries := list(islice(listing, batch_rows)):
            yield _build_entry_batch(
                [folder + entry.base_name for entry in entries], entries
            )


def _stat_entries(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = _resolve_filesystem(root)
    for batch in batches:
        yield batch.filter(batch["is_folder"].is_valid())
        paths_to_stat = batch["path"].filter(batch["is_folder"].is_null()).to_pylist()
        yield _build_entry_batch(
            paths_to_stat,
            file_system.get_file_info(
                [f"{base_path}/{path}" for path in paths_to_stat]
            ),
        )


def _build_entry_batch(paths: list[str], entries: list[fs.FileInfo]) -> pa.RecordBatch:
    is_folder = [
        (
            None
            if entry.type == fs.FileType.Unknown
            else entry.type == fs.FileType.Directory
        )
        for entry in entries
    ]
    return pa.record_batch(
        {
            "path": pa.array(paths, pa.string()),
            "is_folder": pa.array(is_folder, pa.bool_()),
            "size": pa.array([entry.size for entry in entries], pa.int64()),
            "modified_at": pa.array(
                [entry.mtime for entry in entries], pa.timestamp("us")
            ),
        }
    )


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    file_system, base_path = (
        fs.FileSystem.from_uri(root) if ":/" in root else (fs.LocalFileSystem(), root)
    )
    return file_system, base_path.rstrip("/")


def _read(file_system: fs.FileSystem, path: str) -> bytes | None:
    try:
        with file_system.open_input_file(path) as file:
            return file.read()
    except (FileNotFoundError, PermissionError):
        return None
