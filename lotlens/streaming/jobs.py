"""Streaming jobs. Each job processes the new files of a source table and returns its current result.

Rerunning a job with the same output directory resumes from its checkpoint. With ``follow``, it keeps polling for files.
There is no watermark because late data must never be dropped. Each micro-batch writes only what it changes.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    floor,
    greatest,
    inline,
    lit,
    log,
    to_date,
    unix_millis,
    when,
    year,
)

from lotlens.functions import softmax
from lotlens.functions.values import total
from lotlens.operators import archive, documents, records
from lotlens.operators.confidence import DEFAULT_THRESHOLD
from lotlens.operators.joins import union_by_name
from lotlens.plans.recognition import classify, load_network, load_threshold
from lotlens.session import materialize, preferring, ensure_parallelism
from lotlens.sources.output import Output
from lotlens.sources.tables import stream_table
from lotlens.streaming.state import track_latest_changes
from lotlens.streaming.tables import BatchLog, PartitionedTable

FILES_PER_BATCH = 1000
_BAND_GRAMS = 1e12
# State grows with the number of keys, so keep it on disk in RocksDB and checkpoint only each batch's changes.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _run_stream(
    stream_df: DataFrame,
    out: Output,
    batch_fn: Callable[[DataFrame, int], None],
    follow: bool,
) -> None:
    writer = stream_df.writeStream.foreachBatch(batch_fn).option(
        "checkpointLocation", out.path("checkpoint")
    )
    with preferring(out.spark, _STATE_STORE):
        query = (writer if follow else writer.trigger(availableNow=True)).start()
    query.awaitTermination()


def stream_json_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Upsert JSON documents into a table of current items, handling duplicate and late-arriving documents.

    Maintains ``rejected_documents`` and ``current_items``. The latter is merge-on-read: each batch appends its latest
    document per item, and :func:`lotlens.operators.documents.get_latest_items` deduplicates across batches.
    """
    out = Output(spark, output)
    stream_df = stream_table(spark, source, "trade_docs", files_per_batch)
    schema_df = documents.parse_documents(stream_df)
    items_log = BatchLog(
        spark, out.path("current_items"), documents.accepted_documents(schema_df).schema
    )
    rejected_log = BatchLog(
        spark,
        out.path("rejected_documents"),
        documents.rejected_documents(schema_df).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = documents.parse_documents(
            ensure_parallelism(batch_df, "doc_id")
        ).persist()
        try:
            rejected_log.append(batch_id, documents.rejected_documents(parsed_df))
            items_log.append(
                batch_id,
                documents.get_latest_items(documents.accepted_documents(parsed_df)),
            )
        finally:
            parsed_df.unpersist()

    _run_stream(stream_df, out, process_batch, follow)
    return documents.get_latest_items(items_log.read()).select(
        "item_id", "doc_id", *records.TRADE_COLUMNS
    )


def _compute_sales_deltas(items_df: DataFrame, sign: Column | int) -> DataFrame:
    """Return each sold item's contribution to the totals, or its retraction if ``sign`` is negative.

    Amounts are decimals so that retractions cancel exactly. To avoid decimal overflow, very large weights are
    assigned to a separate ``band`` with a larger unit.
    """
    band = floor(log(_BAND_GRAMS, greatest("weight", lit(1.0)))).cast("int")
    amount = (sign * col("weight") / F.pow(_BAND_GRAMS, band)).cast("decimal(38,12)")
    return items_df.dropna(subset="sale_date").select(
        "sale_date",
        "store",
        band.alias("band"),
        lit(sign).cast("long").alias("n_items"),
        amount.alias("amount"),
    )


def _aggregate_deltas(deltas_df: DataFrame) -> DataFrame:
    """Sum deltas exactly by date, store and band, adding ``tonnes`` and the ``month`` partition column."""
    sums = (F.sum(name).alias(name) for name in ("n_items", "amount"))
    tonnes = (
        col("amount").cast("double")
        * F.pow(_BAND_GRAMS, "band")
        / records.GRAMS_PER_TONNE
    )
    month = 100 * year("sale_date") + F.month("sale_date")
    return (
        deltas_df.groupBy("sale_date", "store", "band")
        .agg(*sums)
        .withColumns({"tonnes": tonnes, "month": month})
    )


def stream_store_tonnage(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Incrementally aggregate the tonnes delivered per day and store, handling replayed and corrected records.

    A correction retracts its item's previous contribution. Maintains ``totals``, rewriting only the affected months.
    """
    out = Output(spark, output)
    raw_df = stream_table(spark, source, "trade_records", files_per_batch)
    identified_df = records.get_identified_records(
        raw_df, ["sale_date", "store", "weight"]
    )
    stream_df = records.fix_negative_values(identified_df, "weight").drop("sign_fixed")
    totals = PartitionedTable(
        spark,
        out.path("totals"),
        _aggregate_deltas(_compute_sales_deltas(stream_df, 1)).schema,
        "month",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        signed_rows = array(
            col("old").withField("sign", lit(-1)), col("new").withField("sign", lit(1))
        )
        deltas_df = materialize(
            _aggregate_deltas(
                _compute_sales_deltas(batch_df.select(inline(signed_rows)), col("sign"))
            )
        )
        totals.update(
            batch_id,
            deltas_df,
            lambda existing_df: _aggregate_deltas(
                union_by_name([existing_df, deltas_df])
            ).filter("n_items > 0"),
        )

    _run_stream(
        track_latest_changes(stream_df, ["item_id"], *records.RECORD_ORDER),
        out,
        process_batch,
        follow,
    )
    return (
        totals.read()
        .groupBy("sale_date", "store")
        .agg(*(total(name).alias(name) for name in ("n_items", "tonnes")))
    )


def stream_review_queue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Maintain the queue of photos that need review as model scores arrive and photos are rescored.

    The ``review_queue`` table holds exactly the queued rows. It is partitioned by ``queued_at``, the timestamp of the
    batch that inserted them, so a batch rewrites only the partitions it deletes from. Each photo's latest score is
    tracked separately in the state store, so a late-arriving older score cannot requeue it.
    """
    out = Output(spark, output)
    confidence = when(
        softmax.has_valid_probabilities("probs"), softmax.confidence("probs")
    )
    reason = when(confidence.isNull(), "no_score").when(
        confidence < threshold, "low_confidence"
    )
    stream_df = stream_table(spark, source, "photo_scores", files_per_batch).select(
        "model_tag",
        "path",
        "scored_at",
        "score_id",
        confidence.alias("confidence"),
        reason.alias("reason"),
    )
    stream_df = stream_df.withColumn("queued_at", unix_millis(current_timestamp()))
    key_cols = ["model_tag", "path"]
    queue = PartitionedTable(
        spark, out.path("review_queue"), stream_df.schema, "queued_at"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = materialize(
            batch_df.filter("old.reason IS NOT NULL OR new.reason IS NOT NULL")
        )
        deletes_df, inserts_df = (
            changes_df.select(f"{side}.*").dropna(subset="reason")
            for side in ("old", "new")
        )
        affected_df = deletes_df.union(inserts_df)
        queue.update(
            batch_id,
            affected_df,
            lambda existing_df: union_by_name(
                [existing_df.join(deletes_df, key_cols, "anti"), inserts_df]
            ),
        )

    _run_stream(
        track_latest_changes(stream_df, key_cols, "scored_at", "score_id"),
        out,
        process_batch,
        follow,
    )
    return queue.read().drop("scored_at", "queued_at")


def stream_photo_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
    threshold: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Classify photos as they arrive and maintain daily counts of those accepted and those routed to review.

    Appends one row per photo to ``predictions``, and each batch's counts to ``daily_counts``.
    """
    out = Output(spark, output)
    network = load_network(spark, model or source)
    threshold = (
        load_threshold(spark, model or source) if threshold is None else threshold
    )
    predictions_schema = (
        "path string, photo_date date, prediction int, confidence double, route string"
    )
    predictions_log = BatchLog(spark, out.path("predictions"), predictions_schema)
    counts_log = BatchLog(
        spark,
        out.path("daily_counts"),
        "photo_date date, prediction int, route string, count bigint",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        classified_df = classify(
            ensure_parallelism(batch_df, "path"), network, threshold
        ).drop("probs", "error")
        written_df = predictions_log.append(batch_id, classified_df)
        counts_log.append(
            batch_id, written_df.groupBy("photo_date", "prediction", "route").count()
        )

    photos_df = archive.filter_photos(
        stream_table(spark, source, "photo_files", files_per_batch)
    )
    _run_stream(
        photos_df.select("path", to_date("modified_at").alias("photo_date"), "content"),
        out,
        process_batch,
        follow,
    )
    route_counts = (
        total(when(col("route") == route, col("count"))).alias(f"n_{route}")
        for route in ("automatic", "review")
    )
    return counts_log.read().groupBy("photo_date", "prediction").agg(*route_counts)
