"""Read and write UTF-8 CSV with a header, using options that round-trip values losslessly.

Lines end with LF, and quotes are escaped by doubling. Nulls are written as empty fields and empty strings as ``""``.
Leading and trailing whitespace and embedded newlines are preserved.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}

# With Spark's default nullValue (the empty string), a quoted "" would also be read as null.
_NULL_MARKER = "\x00null\x00"
# Multiline CSV files are not splittable, so cap the rows per file to bound the size of read tasks.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of CSV files with at most ``ROWS_PER_FILE`` rows each."""
    writer = df.write.option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.csv(
        path,
        mode=mode,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV file or directory. Columns are matched by position, and a type mismatch fails the job.

    Without a schema, all columns are read as strings and named from the header.
    """
    return spark.read.csv(
        path,
        schema=schema,
        multiLine=True,
        nullValue=_NULL_MARKER,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
