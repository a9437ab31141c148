"""Track the latest row per key of a stream in Spark's state store."""

import json
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    from_json,
    lit,
    lpad,
    regexp_replace,
    struct,
    substr,
    to_json,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# A version is a JSON-encoded row prefixed with a sort key of this length, built from its timestamp and sequence number.
_RANK_LENGTH = 36


def track_latest_changes(
    stream_df: DataFrame, key_cols: Sequence[str], time_col: str, sequence_col: str
) -> DataFrame:
    """Emit the ``new`` row and the ``old`` row, if any, for each key whose latest row changes in a micro-batch.

    Rows are ordered by ``time_col`` and then ``sequence_col``, regardless of arrival order. A batch reads and writes
    only the state for its own keys. Keys that differ only in their last three digits (at most about a thousand) share
    a state store entry, because sequential IDs arrive together and each entry costs a call into Python.
    """
    unsigned_sequence = col(sequence_col).cast("long").bitwiseXOR(lit(-(2**63)))
    sort_key = concat(
        date_format(time_col, "yyyyMMddHHmmssSSSSSS"),
        lpad(F.hex(unsigned_sequence), 16, "0"),
    )
    key = to_json(struct(*key_cols))
    version = concat(sort_key, to_json(struct("*")))
    versions_df = stream_df.select(key.alias("key"), version.alias("version"))
    reduced_df = versions_df.mapInArrow(_keep_latest_in_batch, versions_df.schema)
    state_groups = reduced_df.withColumn(
        "entry", regexp_replace("key", r"\d{1,3}(?=\D*+$)", "0")
    ).groupBy("entry")
    changes_df = state_groups.applyInPandasWithState(
        _update_latest_state,
        "old string, new string",
        "versions string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    parsed_cols = (
        from_json(substr(side, lit(_RANK_LENGTH + 1)), stream_df.schema).alias(side)
        for side in changes_df.columns
    )
    return changes_df.select(*parsed_cols)


def _keep_latest_in_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the latest version per key in each Arrow batch to reduce shuffle volume for hot keys."""
    for batch in batches:
        latest = (
            pa.table(batch)
            .group_by("key", use_threads=False)
            .aggregate([("version", "max")])
        )
        yield from latest.select(["key", "version_max"]).rename_columns(
            batch.column_names
        ).to_batches()


def _update_latest_state(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    stored_versions = json.loads(state.get[0]) if state.exists else {}
    updates = {}
    for frame in frames:
        for key, version in zip(frame["key"], frame["version"]):
            if (
                version[:_RANK_LENGTH]
                > updates.get(key, stored_versions.get(key, ""))[:_RANK_LENGTH]
            ):
                updates[key] = version
    if updates:
        state.update((json.dumps(stored_versions | updates),))
        yield pd.DataFrame(
            {
                "old": list(map(stored_versions.get, updates)),
                "new": list(updates.values()),
            }
        )
