"""Fault tolerance tests: task retries do not change results, and checkpoints do not depend on executors."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, desc

from lotlens.operators import sampling
from lotlens.operators.ranking import add_row_numbers
from lotlens.session import materialize, get_shared_folder
from lotlens.sources.storage import qualify_path


def fail_first_attempt(df):
    """Return the same rows, making each task fail on its first attempt after emitting partial output."""

    def inject_failure(batches):
        for batch in batches:
            yield batch[:5]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("failing on purpose")
            yield batch[5:]

    return df.mapInArrow(inject_failure, df.schema)


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(
            lambda df: add_row_numbers(df, [desc("id")], ["kind"]), id="ranks"
        ),
        pytest.param(lambda df: sampling.split_by_class(df, "kind", "id"), id="split"),
    ],
)
def test_task_retries_do_not_change_results(spark, as_if_large, operator):
    input_df = spark.range(500, numPartitions=3).withColumn("kind", col("id") % 7)
    assert sorted(operator(fail_first_attempt(input_df)).collect()) == sorted(
        operator(input_df).collect()
    )


def test_materialize_checkpoints_to_shared_folder(spark):
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(5)).rdd.toDebugString().decode()
    )
    assert spark.sparkContext.getCheckpointDir().startswith(
        qualify_path(spark, get_shared_folder(spark))
    )
