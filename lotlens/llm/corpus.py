"""Corpus table schemas and shared helpers for reading documents and checkpointing results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct, to_json, xxhash64

from lotlens.llm.text import null_to_empty
from lotlens.operators.ranking import top_k_per_group
from lotlens.session import (
    core_count,
    estimate_size_bytes,
    with_shuffle_cleanup,
    materialize,
)
from lotlens.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# Spark's default minimum split size for a file scan.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a corpus table from the source directory. It has at least the columns listed in ``SCHEMAS``."""
    return spark.read.parquet(table_path(source, name))


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to give every core a split."""
    docs = read_corpus(spark, source, "documents")
    n_cores = core_count(docs)
    return (
        docs.repartition(n_cores, "doc_id")
        if estimate_size_bytes(docs) < n_cores * _MIN_SPLIT_BYTES
        else docs
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a unique key.

    Rows with a null id cannot be referenced and are dropped. Among duplicates, the row whose text sorts last is kept,
    with ties broken by the full row content. Texts are shuffled only if there are duplicate ids.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs_with_id
    order = [desc("text"), to_json(struct("*")).desc()]
    rank_col = "_" * (max(map(len, docs.columns)) + 1)
    return top_k_per_group(docs_with_id, ["doc_id"], order, 1, rank_col).drop(rank_col)


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` after :func:`deduplicate_by_id`, with null texts replaced by empty strings."""
    return deduplicate_by_id(
        docs.select("doc_id", null_to_empty("text").alias("text"))
    ).withColumn("doc_id", col("doc_id").cast("long"))


def bounded_sample(df: DataFrame, n: int) -> DataFrame:
    """Sample at most ``n`` rows by a hash of ``doc_id``, which must be unique.

    Each task first filters down to its share of about ``2 * n`` rows, so the final sort does not grow with the table.
    """
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        df.filter(sample_key <= 2 * n / max(df.count(), 1))
        .orderBy(sample_key, "doc_id")
        .limit(n)
    )


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and free its shuffle files without waiting for garbage collection.

    An operator's peak disk usage is then that of its largest step rather than the sum of its steps.
    """
    return materialize(with_shuffle_cleanup(df))


def reset_size_estimate(df: DataFrame) -> DataFrame:
    """Drop the size estimate that a checkpointed DataFrame inherits from its plan, for iterative self-joins.

    Spark estimates the size of a join as the product of its inputs, and a checkpoint preserves that estimate. In a
    loop, the number of digits in the estimate would double on every iteration.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )
