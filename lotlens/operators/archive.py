"""Operators on the photo archive's file table: photo filtering, folder hierarchy and exemplar selection."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    concat_ws,
    count_distinct,
    count_if,
    get,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    unhex,
    when,
)

from lotlens.functions import paths
from lotlens.operators.joins import lookup_join, bloom_prefilter, union_by_name
from lotlens.operators.ranking import top_k_per_group, add_row_numbers
from lotlens.session import materialize

# Subfolders with one of these in their name hold copies of their sibling folders.
COPY_FOLDER_WORDS = ("total", "Total")
FOLDER = ("class_name", "subclass")
_MAX_FILTER_PATHS = 1000
_MAX_FILTER_RANGES = 100


@dataclass(frozen=True)
class ExemplarRules:
    """Rules for selecting a folder's well-shot photos: those ``listed`` for its class, else the last or first few."""

    listed: Mapping[str, Sequence[str]] = field(default_factory=dict)
    take_last: Sequence[str] = ()
    count: int = 10


def filter_photos(files: DataFrame) -> DataFrame:
    """Keep files with a photo extension, without inspecting their content."""
    return files.filter(paths.has_extension("path"))


def with_class(files: DataFrame) -> DataFrame:
    """Add ``class_name``, derived from the path."""
    return files.withColumn("class_name", paths.class_from_path("path"))


def filter_photos_in_class_folders(files: DataFrame) -> DataFrame:
    """Keep photos inside a class folder and add their ``class_name``."""
    return with_class(filter_photos(files).filter(paths.is_in_class_folder("path")))


def folder_hierarchy(
    files: DataFrame, excluded_words: Sequence[str] = COPY_FOLDER_WORDS
) -> DataFrame:
    """Return each photo's class and subclass. A class without subfolders uses its class name as the subclass.

    For a class with subfolders, only photos directly inside a non-excluded, first-level subfolder are kept.
    """
    parts = col("parts")
    class_files = files.filter(paths.is_in_class_folder("path")).select(
        "path", split(paths.path_after_anchor("path"), "/").alias("parts")
    )
    class_files = class_files.withColumn("class_name", parts[0])
    nested_classes = (
        class_files.filter(size(parts) > 2)
        .select("class_name", lit(True).alias("nested"))
        .distinct()
    )
    photos = lookup_join(
        filter_photos(class_files),
        nested_classes,
        ["class_name"],
        "left",
        spread_by=["path"],
    )
    is_flat = col("nested").isNull()
    subfolder = get(parts, 1)
    return photos.filter(
        is_flat | ((size(parts) == 3) & ~_contains_any(subfolder, excluded_words))
    ).select(
        "path",
        "class_name",
        when(is_flat, col("class_name")).otherwise(subfolder).alias("subclass"),
        paths.file_name("path").alias("file_name"),
    )


def _contains_any(text: Column, words: Sequence[str]) -> Column:
    return reduce(or_, (text.contains(word) for word in words), lit(False))


def filter_listed_photos(
    hierarchy: DataFrame, listed: Mapping[str, Sequence[str]]
) -> DataFrame:
    """For classes with an allowlist, keep only the listed photos. Names that match no photo are ignored."""
    allowed_keys = [
        f"{class_name}/{name}" for class_name, names in listed.items() for name in names
    ]
    has_allowlist = col("class_name").isin(list(listed))
    return hierarchy.filter(
        ~has_allowlist | concat_ws("/", "class_name", "file_name").isin(allowed_keys)
    )


def choose_exemplars(hierarchy: DataFrame, rules: ExemplarRules) -> DataFrame:
    """Select each folder's exemplars and record the rule in ``chosen_by``. File names sort lexicographically."""
    rule = (
        when(col("class_name").isin(list(rules.listed)), "list")
        .when(col("subclass").isin(list(rules.take_last)), "last")
        .otherwise("first")
    )
    candidates = filter_listed_photos(hierarchy, rules.listed).withColumn(
        "chosen_by", rule
    )
    sort_key = struct("file_name", "path")
    # Put each listed photo in its own group so that the top-k limit does not drop it.
    group_keys = [*FOLDER, when(col("chosen_by") == "list", col("path"))]
    order_by = [when(col("chosen_by") == "last", sort_key).desc(), sort_key]
    return top_k_per_group(candidates, group_keys, order_by, rules.count).select(
        "path", *FOLDER, "chosen_by"
    )


def with_content(selected: DataFrame, photos: DataFrame) -> DataFrame:
    """Add ``content`` to the selected photos, reading as little of the archive as possible.

    A join alone would scan every photo to keep a few, so a path predicate is also pushed down to prune files, row
    groups and pages. It lists the exact paths when there are few, and otherwise uses one range per folder.
    """
    selected = materialize(selected)
    photo_paths = sorted(
        row.path for row in selected.select("path").take(_MAX_FILTER_PATHS + 1)
    )
    if len(photo_paths) <= _MAX_FILTER_PATHS:
        # Parquet pushdown reduces an IN list of more than ten values to a min/max range, so batch the paths in tens.
        predicates = [
            col("path").isin(photo_paths[start : start + 10])
            for start in range(0, len(photo_paths), 10)
        ]
    else:
        predicates = [
            col("path").between(min_path, max_path)
            for min_path, max_path in _path_ranges(selected)
        ]
        photos = bloom_prefilter(photos, selected, "path")
    return lookup_join(
        photos.filter(reduce(or_, predicates, lit(False))), selected, ["path"]
    )


def _path_ranges(selected: DataFrame) -> list[Row]:
    """Return the min and max selected path per folder, merging adjacent ranges if there are too many."""
    bounds = F.min("first").alias("first"), F.max("last").alias("last")
    folder_paths = selected.select(
        regexp_replace("path", "[^/]*$", "").alias("folder"), "path", "path"
    )
    folders = add_row_numbers(
        folder_paths.toDF("folder", "first", "last").groupBy("folder").agg(*bounds),
        ["first"],
    )
    bucket = ceil(col("place") * _MAX_FILTER_RANGES / folders.count())
    return folders.groupBy(bucket).agg(*bounds).select("first", "last").collect()


def prefilter_referenced_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Keep files referenced by a ``photo_path``, plus a few Bloom filter false positives. Content is not shuffled."""
    return bloom_prefilter(
        files, records.select(col("photo_path").alias("path")), "path"
    )


def find_duplicate_photos(files: DataFrame) -> DataFrame:
    """Return byte-identical photos, with the smallest path in each duplicate group as ``survivor``.

    Contents are read once and compared by SHA-256, so that only digests are shuffled.
    """
    digests = materialize(
        filter_photos(files)
        .filter(octet_length("content") > 0)
        .select(
            "path",
            when(paths.is_in_class_folder("path"), paths.class_from_path("path")).alias(
                "class_name"
            ),
            unhex(sha2("content", 256)).alias("digest"),
        )
    )
    groups = digests.groupBy("digest").agg(
        F.min("path").alias("survivor"),
        F.count("*").alias("n_copies"),
        count_distinct("class_name").cast("int").alias("n_classes"),
    )
    duplicates = lookup_join(
        digests, groups.filter(col("n_copies") > 1), ["digest"], spread_by=["path"]
    )
    return duplicates.select("path", "survivor", "n_copies", "n_classes")


def reconcile(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count, per class, the photos that are stored but unreferenced, and those referenced by a record but missing."""
    all_paths = union_by_name(
        [
            files.select("path", lit(True).alias("stored")),
            records.select(col("photo_path").alias("path"), lit(False).alias("stored")),
        ]
    )
    is_stored = col("stored")
    is_referenced = col("named")
    photos = (
        filter_photos(all_paths)
        .groupBy("path")
        .agg(bool_or(is_stored).alias("stored"), bool_or(~is_stored).alias("named"))
    )
    return (
        with_class(photos)
        .groupBy("class_name")
        .agg(
            count_if(is_stored).alias("n_stored"),
            count_if(is_referenced).alias("n_named"),
            count_if(~is_referenced).alias("n_surplus"),
            count_if(~is_stored).alias("n_missing"),
        )
    )
