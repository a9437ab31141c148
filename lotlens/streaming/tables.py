"""Parquet sinks for ``foreachBatch``.

Writes are idempotent, so replaying a batch after a restart creates no duplicates. Updates list and read only the data
they change, so their cost does not grow with the table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotlens.session import collect_bounded
from lotlens.sources.storage import list_child_names, exists, is_complete

_MAX_TOUCHED_PARTITIONS = 1_000_000


class BatchLog:
    """An append-only table with one ``batch=<id>`` directory per micro-batch. Readers never see a partial batch."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType | str):
        self.spark = spark
        self.location = location
        self.schema = schema

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the batch unless an earlier attempt committed it, then read it back from storage."""
        if not is_complete(self.spark, self._folder(batch_id)):
            df.write.parquet(self._folder(batch_id), mode="overwrite")
        return _read(self.spark, self.schema, [self._folder(batch_id)])

    def read(self) -> DataFrame:
        """Read all committed batches. Batches are written sequentially, so only the last can be partial."""
        names = (
            name.removeprefix("batch=")
            for name in list_child_names(self.spark, self.location)
        )
        folders = list(
            map(self._folder, sorted(int(name) for name in names if name.isdigit()))
        )
        committed_folders = (
            folders
            if folders and is_complete(self.spark, folders[-1])
            else folders[:-1]
        )
        return _read(self.spark, self.schema, committed_folders)

    def _folder(self, batch_id: int) -> str:
        return f"{self.location}/batch={batch_id}"


class PartitionedTable:
    """A Parquet table partitioned on the integer column ``by``. A micro-batch overwrites only the affected partitions.

    New data is first written to a staging directory next to the table. If a batch is interrupted while overwriting
    partitions, its replay finishes from the staged data, so the batch is never applied twice.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType | str, by: str
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.by = by

    def update(
        self,
        batch_id: int,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions present in ``changes_df`` with ``merge_fn`` applied to their existing rows."""
        if not (affected_partitions := self._partitions(changes_df)):
            return
        staging_path = f"{self.location}_staged/rows"
        marker_path = f"{self.location}_staged/batch"
        if (
            not is_complete(self.spark, marker_path)
            or _read(self.spark, "id bigint", [marker_path]).first().id != batch_id
        ):
            folders = [
                folder
                for folder in map(self._folder, affected_partitions)
                if exists(self.spark, folder)
            ]
            merge_fn(
                _read(self.spark, self.schema, folders, basePath=self.location)
            ).write.parquet(staging_path, "overwrite")
            self.spark.range(batch_id, batch_id + 1, numPartitions=1).write.parquet(
                marker_path, "overwrite"
            )
        self._publish(
            _read(self.spark, self.schema, [staging_path]), affected_partitions
        )

    def read(self) -> DataFrame:
        """Read the full table, or return an empty DataFrame if it does not exist yet."""
        return _read(
            self.spark, self.schema, [self.location] * exists(self.spark, self.location)
        )

    def _publish(self, df: DataFrame, affected_partitions: set[int]) -> None:
        writer = df.hint("rebalance", self.by).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.location, "overwrite", self.by)
        for empty_partition in affected_partitions - self._partitions(df):
            df.drop(self.by).limit(0).write.parquet(
                self._folder(empty_partition), "overwrite"
            )

    def _partitions(self, df: DataFrame) -> set[int]:
        rows = collect_bounded(
            df.select(self.by).distinct(), _MAX_TOUCHED_PARTITIONS, "partitions"
        )
        return {partition for (partition,) in rows}

    def _folder(self, partition: int) -> str:
        return f"{self.location}/{self.by}={partition}"


def _read(
    spark: SparkSession, schema: StructType | str, folders: list[str], **options: str
) -> DataFrame:
    if not folders:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).options(**options).parquet(*folders)
