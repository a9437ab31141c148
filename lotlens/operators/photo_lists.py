"""Validation of training photo lists, and a train/test split that prevents leakage from duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lotlens.operators.joins import lookup_join
from lotlens.operators.sampling import split_by_class
from lotlens.session import materialize


def select_labeled_paths(photo_list: DataFrame) -> DataFrame:
    """Select ``path`` and ``class_name`` from a manifest or training extract, dropping rows where either is null."""
    renamed = photo_list.withColumnsRenamed(
        {"photo_path": "path", "fruit_type": "class_name"}
    )
    return renamed.select("path", "class_name").dropna()


def validate_listed_photos(photo_list: DataFrame, photos: DataFrame) -> DataFrame:
    """Return one row per listed path with the ``photos`` columns (``path``, ``digest``, ``error``...) and ``status``.

    The status is the first that applies: ``missing``, ``unreadable``, ``conflict`` (identical content is listed under
    several classes), ``copy`` (identical content is listed under a path that sorts earlier) or ``used``.
    """
    unique_paths = photo_list.groupBy("path").agg(
        F.min("class_name").alias("class_name"), F.max("class_name").alias("last_class")
    )
    listed_photos = materialize(
        unique_paths.join(photos.withColumn("found", lit(True)), "path", "left")
    )
    by_digest = listed_photos.filter("found AND error IS NULL").groupBy("digest")
    digest_stats = by_digest.agg(
        F.min("path").alias("first_path"),
        (F.min("class_name") != F.max("last_class")).alias("torn"),
    )
    status = (
        when(col("found").isNull(), "missing")
        .when(col("error").isNotNull(), "unreadable")
        .when(col("torn"), "conflict")
        .when(col("path") != col("first_path"), "copy")
        .otherwise("used")
    )
    with_digest_stats = lookup_join(
        listed_photos, digest_stats, ["digest"], "left", spread_by=["path"]
    )
    return with_digest_stats.select(
        "class_name", *photos.columns, status.alias("status")
    )


def split_used_photos(validated_photos: DataFrame) -> DataFrame:
    """Assign a ``split`` to each ``used`` photo. Raises ``ValueError`` if identical content appears in both splits."""
    used_photos = materialize(
        split_by_class(
            validated_photos.filter("status = 'used'").drop("status", "error"),
            "class_name",
            "path",
        )
    )
    if (
        not used_photos.groupBy("digest")
        .agg((F.min("split") != F.max("split")).alias("leaks"))
        .filter("leaks")
        .isEmpty()
    ):
        raise ValueError("the same photo is among the training and the test rows")
    return used_photos
