"""Jobs that ingest raw depot data into clean, typed tables."""

from pyspark.sql import DataFrame, SparkSession

from lotlens.operators import documents, records
from lotlens.operators.labels import encode_labels, build_label_table
from lotlens.session import materialize, ensure_parallelism
from lotlens.sources.folders import read_documents
from lotlens.sources.output import Output
from lotlens.sources.tables import read_table


def parse_and_materialize(raw: DataFrame) -> DataFrame:
    """Parse the documents and materialise the result so that downstream tables do not re-parse them."""
    return materialize(documents.parse_documents(ensure_parallelism(raw, "doc_id")))


def json_field_census(spark: SparkSession, source: str) -> DataFrame:
    """Profile each depot's top-level fields and their JSON types before the sources are merged."""
    return documents.profile_fields(
        ensure_parallelism(read_documents(spark, source), "doc_id")
    )


def ingest_json_sources(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the depots' JSON into one typed table, quarantining invalid documents.

    Writes ``wide_documents`` and ``rejected_documents``, and returns every document with its status.
    """
    parsed = parse_and_materialize(read_documents(spark, source))
    Output(spark, output).tables(
        {
            "wide_documents": documents.accepted_documents(parsed),
            "rejected_documents": documents.rejected_documents(parsed),
        }
    )
    return parsed.select("doc_id", "source_file", "status", *documents.FIELDS)


def clean_trade_records(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the trade records to the latest record per item, trimming names and making weights positive.

    Writes ``clean_records``, ``rejected_records`` and a ``cleaning_report`` that accounts for every input row.
    """
    out = Output(spark, output)
    raw = read_table(spark, source, "trade_records")
    cleaned, rejected = out.tables(
        {
            "clean_records": records.clean_records(raw),
            "rejected_records": records.get_unidentified_records(raw),
        }
    ).values()
    out.table("cleaning_report", records.cleaning_report(raw, cleaned, rejected))
    return cleaned


def training_extract(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Extract classifier training data from the cleaned records that have a photo, a fruit type and a weight.

    Writes ``training_extract.csv`` and its ``labels``.
    """
    out = Output(spark, output)
    raw = read_table(spark, source, "trade_records")
    items = materialize(
        records.get_complete_records(raw, ["photo_path", "fruit_type", "weight"])
    )
    labels = out.table("labels", build_label_table(items, "fruit_type"))
    return out.csv(
        "training_extract", encode_labels(items, labels, "fruit_type", "item_id")
    )
