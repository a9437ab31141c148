"""Data profiling: table shape, value ranges, identifier patterns and date gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    inline,
    lag,
    length,
    lit,
    regexp_replace,
    struct,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from lotlens.functions.values import finite_or_null


def get_table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return df.agg(count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns"))


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``. Each task emits only its local top ``n``."""
    return df.orderBy(*order_by).limit(n)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count and min/max number, date or string length, in a single scan."""

    def build_column_stats(field: StructField) -> Column:
        column = col(field.name)
        data_type = field.dataType
        metrics = {
            "number": lit(None).cast("double"),
            "date": lit(None).cast("date"),
            "length": lit(None).cast("int"),
        }
        if isinstance(data_type, NumericType):
            metrics["number"] = finite_or_null(column.cast("double"))
        elif isinstance(data_type, DateType | TimestampType | TimestampNTZType):
            metrics["date"] = column.cast("date")
        elif isinstance(data_type, StringType):
            metrics["length"] = length(column)
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("n_rows"),
            (count("*") - count(column)).alias("n_null"),
            *(
                agg_func(metric).alias(f"{prefix}_{name}")
                for name, metric in metrics.items()
                for prefix, agg_func in (("min", F.min), ("max", F.max))
            ),
        )

    return df.agg(array(*map(build_column_stats, df.schema)).alias("columns")).select(
        inline("columns")
    )


def count_identifier_patterns(df: DataFrame, column: str) -> DataFrame:
    """Count identifiers by pattern, masking letters as ``A`` and digits as ``9`` and keeping other characters."""
    pattern = regexp_replace(regexp_replace(column, r"\p{L}", "A"), "[0-9]", "9")
    id_counts = df.groupBy(column).agg(count("*").alias("n_rows"))
    return id_counts.groupBy(pattern.alias("pattern")).agg(
        F.sum("n_rows").alias("n_rows"),
        count(column).alias("n_ids"),
        F.min(column).alias("example"),
    )


def find_date_gaps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find the ranges of missing dates between each column's min and max date. Only distinct dates are sorted."""
    dates = df.unpivot([], list(columns), "date_column", "day").dropna().distinct()
    previous_date = lag("day").over(Window.partitionBy("date_column").orderBy("day"))
    date_pairs = dates.select("date_column", "day", previous_date.alias("previous"))
    return date_pairs.filter(datediff("day", "previous") > 1).select(
        "date_column",
        date_add("previous", 1).alias("gap_start"),
        date_sub("day", 1).alias("gap_end"),
        (datediff("day", "previous") - 1).alias("n_days"),
    )
