"""Label encoding and frequency ranking for class names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from lotlens.operators.joins import lookup_join
from lotlens.operators.ranking import add_row_numbers


def distinct_classes(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null class names."""
    return df.select(column).dropna().distinct()


def build_label_table(df: DataFrame, column: str) -> DataFrame:
    """Assign zero-based labels to class names in code point order. Labels are independent of dimension ids."""
    numbered = add_row_numbers(distinct_classes(df, column), [column])
    return numbered.select((col("place") - 1).cast("int").alias("label"), column)


def encode_labels(
    df: DataFrame, labels: DataFrame, column: str, salt_col: str
) -> DataFrame:
    """Add ``label`` from a :func:`build_label_table` result. ``salt_col`` should distinguish rows within a class."""
    return lookup_join(df, labels, [column], "left", spread_by=[salt_col]).select(
        *df.columns, "label"
    )


def rank_classes(df: DataFrame, column: str, count_col: str = "n") -> DataFrame:
    """Return each class's row count, share of the total and rank by descending count."""
    class_counts = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias(count_col))
    )
    ranked = add_row_numbers(class_counts, [desc(count_col), column])
    total_count = ranked.agg(F.sum(count_col)).scalar()
    return ranked.select(
        column,
        count_col,
        (col(count_col) / total_count).alias("share"),
        col("place").cast("int"),
    )
