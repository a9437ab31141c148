"""Join utilities that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lotlens.functions.values import total
from lotlens.session import estimate_size_bytes, materialize, materialize_with_metrics

BROADCAST_BYTES = 32 << 20
# Spark's estimates are based on compressed file sizes, which understate the in-memory size.
_ESTIMATE_MARGIN = 8
_SALTS = 1024
# Maximum number of 64-bit words in the Bloom filter table. Each key sets a few bits in a single word.
_FILTER_WORDS = 1 << 20
_FILTER_BITS = 3


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    costly: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with few rows per key, choosing the join strategy by the table's size.

    Unless Spark's estimate already shows the lookup table to be tiny, it is materialised and measured first. A small
    table is broadcast, which avoids shuffling ``df``. Otherwise both sides are shuffled, and the join is salted on
    ``spread_by`` to distribute hot or null keys across tasks. These columns should vary within a join key. Without
    them, skew handling is left to adaptive query execution. Salting reads ``df`` twice, so set ``costly`` to
    materialise it first if it is expensive to compute.
    """
    size_bytes = _ESTIMATE_MARGIN * estimate_size_bytes(lookup)
    if size_bytes > BROADCAST_BYTES:
        lookup, metrics = materialize_with_metrics(
            lookup, bytes=total(_estimate_value_bytes(struct("*"), lookup.schema))
        )
        size_bytes = metrics["bytes"]
    if size_bytes <= BROADCAST_BYTES:
        return df.join(broadcast(lookup), list(on), how)
    if not spread_by:
        return df.join(lookup.hint("merge"), list(on), how)
    salted = df.withColumn("_salt", pmod(xxhash64(*spread_by), lit(_SALTS)))
    salted = materialize(salted) if costly else salted
    # Replicate each lookup row only for the salts that occur with its key, so rare keys need just one copy.
    salted_lookup = (
        salted.select(*on, "_salt").distinct().join(lookup.hint("merge"), list(on))
    )
    return salted.join(salted_lookup.hint("merge"), [*on, "_salt"], how).drop("_salt")


def join_group_stats(
    df: DataFrame, stats: DataFrame, by: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join per-group ``stats`` to each row. The join is null-safe: as in ``groupBy``, nulls form a group."""
    key = struct(*by)
    keyed_stats = stats.withColumn("_group", key).drop(*by)
    return lookup_join(
        df.withColumn("_group", key), keyed_stats, ["_group"], "left", spread_by
    ).drop("_group")


def bloom_prefilter(df: DataFrame, target_keys: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``target_keys``, without shuffling ``df``. Matching rows are always kept.

    The Bloom filter has a fixed size, so it can be broadcast for any number of keys. Its false positive rate is
    about 5% at ten million keys.
    """
    word_index = pmod(xxhash64(key), lit(_FILTER_WORDS))
    bits = (
        call_function("shiftleft", lit(1).cast("long"), F.hash(lit(seed), key))
        for seed in range(_FILTER_BITS)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = (
        target_keys.dropna(subset=key)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    return df.join(
        broadcast(bloom_filter),
        (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask),
        "semi",
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows_and_bytes(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the estimated uncompressed size in bytes."""
    return tuple(
        df.agg(count("*"), total(_estimate_value_bytes(struct("*"), df.schema))).first()
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
    else:
        return lit(8)
    return coalesce(payload_bytes.cast("long"), lit(0)) + 16
