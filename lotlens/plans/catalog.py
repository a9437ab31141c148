"""Jobs that catalog and sample the photo archive. Only :func:`duplicate_photos` reads file contents."""

from pyspark.sql import DataFrame, SparkSession

from lotlens.operators import archive, sampling
from lotlens.operators.labels import encode_labels, build_label_table, rank_classes
from lotlens.sources.folders import read_photo_files
from lotlens.sources.output import Output
from lotlens.sources.tables import read_table

# Locates the high-quality photos: a curated list for one class, and the folders in which they sort last.
EXEMPLAR_RULES = archive.ExemplarRules(
    listed={"Cardela": [f"Cardela {number}.png" for number in range(2, 12)]},
    take_last=("Lote B", "Marvela", "Pelusco"),
)


def _read_photo_paths(spark: SparkSession, source: str) -> DataFrame:
    return read_photo_files(spark, source).select("path")


def _read_labeled_paths(spark: SparkSession, source: str) -> DataFrame:
    return archive.filter_photos_in_class_folders(_read_photo_paths(spark, source))


def build_photo_manifest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List every photo with the class derived from its folder and the encoded class label.

    Writes ``manifest.csv`` and ``labels``.
    """
    writer = Output(spark, output)
    photos = archive.with_class(archive.filter_photos(_read_photo_paths(spark, source)))
    labels = writer.table("labels", build_label_table(photos, "class_name"))
    return writer.csv("manifest", encode_labels(photos, labels, "class_name", "path"))


def class_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count photos per class to check for class imbalance and unexpected classes."""
    return rank_classes(
        archive.with_class(archive.filter_photos(_read_photo_paths(spark, source))),
        "class_name",
        "n_photos",
    )


def class_hierarchy(spark: SparkSession, source: str) -> DataFrame:
    """Map photos to class and subclass folders, excluding files outside them, deeper levels and folders of copies."""
    return archive.folder_hierarchy(_read_photo_paths(spark, source))


def select_exemplars(
    spark: SparkSession, source: str, *, rules: archive.ExemplarRules = EXEMPLAR_RULES
) -> DataFrame:
    """Select the high-quality photos that represent each folder when learning palettes."""
    return archive.choose_exemplars(class_hierarchy(spark, source), rules)


def duplicate_photos(spark: SparkSession, source: str) -> DataFrame:
    """Find byte-identical photos, which inflate the counts or have conflicting classes."""
    return archive.find_duplicate_photos(read_photo_files(spark, source))


def photo_record_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile photos with trade records, counting the unreferenced and missing photos per class."""
    return archive.reconcile(
        _read_photo_paths(spark, source), read_table(spark, source, "trade_records")
    )


def stratified_split(
    spark: SparkSession, source: str, *, seed: int = sampling.SEED
) -> DataFrame:
    """Split the labeled photos 80/20 into training and test sets, stratified by class."""
    return sampling.split_by_class(
        _read_labeled_paths(spark, source), "class_name", "path", seed=seed
    )


def stratified_folds(
    spark: SparkSession, source: str, *, folds: int = 3, seed: int = sampling.SEED
) -> DataFrame:
    """Assign the labeled photos to stratified folds for cross-validation."""
    labeled_photos = _read_labeled_paths(spark, source)
    with_folds = sampling.assign_stratified_folds(
        labeled_photos, "class_name", "path", folds, seed
    )
    return sampling.with_class_rows(
        with_folds, labeled_photos, "class_name", "path"
    ).select("path", "class_name", "class_rows", "fold")


def sample_per_class(
    spark: SparkSession, source: str, *, cap: int = 100, seed: int = sampling.SEED
) -> DataFrame:
    """Draw a class-balanced random sample of the labeled photos."""
    labeled_photos = _read_labeled_paths(spark, source)
    sampled_photos = sampling.draw_per_class(
        labeled_photos, "class_name", "path", cap, seed
    )
    return sampling.with_class_rows(
        sampled_photos, labeled_photos, "class_name", "path"
    ).select("class_name", "draw", "class_rows", "path")


def sample_photos(
    spark: SparkSession, source: str, *, n: int = 1000, seed: int = sampling.SEED
) -> DataFrame:
    """Draw a random sample of labeled photos from the whole archive for a spot check."""
    labeled_photos = _read_labeled_paths(spark, source)
    population_size = labeled_photos.groupBy().count().scalar().alias("population")
    return sampling.sample_n(labeled_photos, "path", n, seed).select(
        "draw", population_size, "path", "class_name"
    )


def shuffled_batches(
    spark: SparkSession, source: str, *, size: int = 32, seed: int = sampling.SEED
) -> DataFrame:
    """Randomly order all labeled photos and split them into training batches."""
    return sampling.shuffle_batches(
        _read_labeled_paths(spark, source), "path", size, seed
    )
