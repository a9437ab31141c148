"""Streams give the batch answer for any order and batching, and survive being stopped in the middle of a batch."""

import os
from datetime import date, datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from lotlens.plans import ingestion
from lotlens.streaming import jobs, jobs_sql, tables
from lotlens.streaming.tables import BatchLog, PartitionedTable
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.datasets import append_rows


@pytest.mark.parametrize(
    "job",
    [jobs.stream_json_upsert, jobs.stream_store_tonnage, jobs.stream_review_queue],
)
def test_a_stopped_stream_resumes(spark, rough, output, monkeypatch, job):
    writes = count(1)

    def then_fail_once(write):
        def failing(*arguments):
            written = write(*arguments)
            if next(writes) == 2:
                raise OSError("stopped on purpose")
            return written

        return failing

    monkeypatch.setattr(BatchLog, "append", then_fail_once(BatchLog.append))
    monkeypatch.setattr(
        PartitionedTable, "_publish", then_fail_once(PartitionedTable._publish)
    )
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job(spark, rough, output, files_per_batch=1)
    assert_matches_sql(
        job(spark, rough, output, files_per_batch=1),
        getattr(jobs_sql, job.__name__.upper()),
        rough,
    )
    if job is jobs.stream_json_upsert:
        rejected = ingestion.ingest_json_sources(spark, rough).filter("status <> 'ok'")
        quarantined = spark.read.parquet(f"{output}/rejected_documents")
        assert_same_rows(
            *(
                rows.select("doc_id", "status").collect()
                for rows in (quarantined, rejected)
            )
        )


def test_a_correction_withdraws_exactly_what_was_added(spark, tmp_path, output):
    def deliver(record_id, hour, item, store, weight):
        record = {
            "record_id": record_id,
            "received_at": datetime(2024, 7, 1, hour),
            "sale_date": date(2024, 7, 1),
        }
        source = append_rows(
            spark,
            tmp_path,
            "trade_records",
            [record | {"item_id": item, "store": store, "weight": weight}],
        )
        return {
            row.store: (row.n_items, row.tonnes)
            for row in jobs.stream_store_tonnage(spark, source, output).collect()
        }

    deliver(1, 5, "a", "s", 0.25)
    assert deliver(2, 5, "b", "s", -1e300)["s"] == (2, pytest.approx(1e294))
    assert deliver(3, 6, " b ", "", float("nan")) == {"s": (1, 0.25e-6), None: (1, 0.0)}
    assert deliver(4, 4, "b", "late and older", 1.0) == {
        "s": (1, 0.25e-6),
        None: (1, 0.0),
    }


def test_a_late_old_score_does_not_requeue_a_photo(spark, tmp_path, output):
    def deliver(score_id, hour, probs):
        score = {
            "score_id": score_id,
            "model_tag": "m",
            "path": "p",
            "scored_at": datetime(2024, 7, 1, hour),
            "probs": probs,
        }
        source = append_rows(spark, tmp_path, "photo_scores", [score])
        returned = (
            jobs.stream_review_queue(spark, source, output)
            .select("score_id", "reason")
            .collect()
        )
        assert (
            spark.read.parquet(f"{output}/review_queue")
            .select("score_id", "reason")
            .collect()
            == returned
        )
        return returned

    assert deliver(1, 5, None) == [(1, "no_score")]
    assert deliver(2, 5, [0.5, 0.5]) == [(2, "low_confidence")]
    assert deliver(3, 7, [1.0, 0.0]) == []
    assert deliver(4, 6, [0.5, 0.5]) == []


def test_a_log_ignores_replays_and_partial_writes(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 1, 1):
        log.append(batch_id, spark.range(batch_id, batch_id + 1))
    (tmp_path / "batch=2").mkdir()
    assert sorted(row.id for row in log.read().collect()) == [0, 1]


@pytest.mark.parametrize("n_batches", [5, pytest.param(40, marks=pytest.mark.thorough)])
@pytest.mark.parametrize(
    ("job", "table", "most"),
    [
        (jobs.stream_json_upsert, "trade_docs", 25),
        (jobs.stream_store_tonnage, "trade_records", 2),
        (jobs.stream_review_queue, "photo_scores", 45),
    ],
)
def test_the_work_of_a_batch_does_not_grow(
    spark, tiny, tmp_path, output, monkeypatch, job, table, most, n_batches
):
    """Every delivery brings twenty new keys for a new month, and corrects five of the delivery before it."""
    (folder := tmp_path / f"{table}.parquet").mkdir()
    for batch in range(n_batches):
        time = datetime(2020, 1, 1) + timedelta(31 * batch)
        rows = []
        for key in range(20 * batch, 20 * batch + 25):
            ids = dict.fromkeys(["doc_id", "record_id", "score_id"], 1000 * batch + key)
            names = dict.fromkeys(["item_id", "path", "source_file"], f"k{key}") | {
                "model_tag": "m"
            }
            times = {"received_at": time, "scored_at": time, "sale_date": time.date()}
            rows.append(ids | names | times | {"body": f'{{"item_id": "k{key}"}}'})
        pq.write_table(
            pa.Table.from_pylist(rows, pq.read_schema(f"{tiny}/{table}.parquet")),
            folder / f"{batch}",
        )
        os.utime(folder / f"{batch}", (batch + 1, batch + 1))

    rows_read = []
    state_written = []
    read = tables._read
    wait = StreamingQuery.awaitTermination

    def counting_read(*arguments, **options):
        rows_read.append((stored := read(*arguments, **options)).count())
        return stored

    def recording_wait(query):
        wait(query)
        state_written.extend(
            state.numRowsUpdated
            for batch in query.recentProgress
            for state in batch.stateOperators
        )

    monkeypatch.setattr(tables, "_read", counting_read)
    monkeypatch.setattr(StreamingQuery, "awaitTermination", recording_wait)
    job(spark, str(tmp_path), output, files_per_batch=1)
    *in_batches, in_the_end = rows_read
    assert max(in_batches) == most < in_the_end / 2 and len(in_batches) >= n_batches
    assert max(state_written, default=0) <= 2
