"""Parse, validate and profile the depots' raw JSON documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exists,
    from_json,
    is_variant_null,
    lit,
    posexplode_outer,
    regexp_extract,
    schema_of_variant,
    struct,
    substring_index,
    when,
)

from lotlens.functions.json_values import (
    json_type,
    parse_with_sentinel,
    extract_parsed_value,
)
from lotlens.functions.values import finite_or_null, trim_to_null
from lotlens.operators.joins import lookup_join
from lotlens.operators.ranking import get_latest_per_key
from lotlens.session import materialize

# Expected schema: maps each known JSON key to the SQL type of its column.
FIELDS = {
    "item_id": "string",
    "fruit_type": "string",
    "brand": "string",
    "supplier": "string",
    "store": "string",
    "weight": "double",
    "purchase_date": "date",
    "cost": "decimal(18,2)",
    "sale_date": "date",
    "price": "decimal(18,2)",
}
DOCUMENT_ORDER = ("received_at", "doc_id")


def parse_documents(documents: DataFrame) -> DataFrame:
    """Add ``status`` and the typed fields, which are null unless the status is ``ok``. Supports streaming input.

    The status is ``malformed`` if ``body`` is not exactly one JSON object with distinct keys, ``bad_field`` if a
    known key has the wrong type or a value that cannot be cast, and ``no_id`` if the item id is missing. Only rejected
    documents keep their body.
    """
    parsed = documents.withColumn("_sealed", parse_with_sentinel("body"))
    fields_expr = extract_parsed_value(
        "_sealed", "body", f"struct<{', '.join(f'{key}: variant' for key in FIELDS)}>"
    )
    fields = col("_members")
    typed_df = parsed.withColumn("_members", fields_expr).select(
        *documents.columns,
        fields,
        *(
            _cast_field(fields[key], key, dtype).alias(key)
            for key, dtype in FIELDS.items()
        ),
    )
    checks = (
        struct(
            fields[key].alias("given"),
            lit("string" if dtype in ("string", "date") else "number").alias(
                "expected"
            ),
            col(key).isNull().alias("lost"),
        )
        for key, dtype in FIELDS.items()
    )
    status = (
        when(fields.isNull(), "malformed")
        .when(exists(array(*checks), _is_invalid_field), "bad_field")
        .when(trim_to_null("item_id").isNull(), "no_id")
        .otherwise("ok")
    )
    is_ok = col("status") == "ok"
    return typed_df.withColumn("status", status).select(
        *(
            when(~is_ok, col(name)).alias(name) if name == "body" else name
            for name in documents.columns
        ),
        "status",
        *(
            when(is_ok, trim_to_null(key) if dtype == "string" else col(key)).alias(key)
            for key, dtype in FIELDS.items()
        ),
    )


def _cast_field(value: Column, key: str, dtype: str) -> Column:
    """Cast a variant value to ``dtype``, returning null if it is not valid for that type."""
    if dtype == "date":
        return regexp_extract(
            value.try_cast("string"), r"\A(?!0000)\d{4}-\d{2}-\d{2}\z", 0
        ).try_cast(dtype)
    if dtype.startswith("decimal"):
        # Variants store numbers with an exponent or very many digits as doubles, so reparse the JSON to keep precision.
        is_inexact = (schema_of_variant(value) == "DOUBLE") & F.abs(
            value.try_cast("double")
        ).between(1e-3, 1e17)
        return when(is_inexact, from_json("body", f"{key} {dtype}")[key]).otherwise(
            value.try_cast(dtype)
        )
    return (
        finite_or_null(value.try_cast(dtype))
        if dtype == "double"
        else value.try_cast(dtype)
    )


def _is_invalid_field(check: Column) -> Column:
    is_present = check["given"].isNotNull() & ~is_variant_null(check["given"])
    return is_present & (
        check["lost"] | (json_type(check["given"]) != check["expected"])
    )


def accepted_documents(parsed: DataFrame) -> DataFrame:
    """Return the ``ok`` documents as a wide table, including their source metadata."""
    return parsed.filter(col("status") == "ok").drop("status", "body")


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """Return the documents that failed validation, with their body and status."""
    return parsed.filter(col("status") != "ok").drop(*FIELDS)


def get_latest_items(accepted: DataFrame) -> DataFrame:
    """Return each item's latest accepted document in full, replacing ``weight`` with its absolute value."""
    return get_latest_per_key(accepted, ["item_id"], DOCUMENT_ORDER).withColumn(
        "weight", F.abs("weight")
    )


def profile_fields(documents: DataFrame) -> DataFrame:
    """Count the well-formed documents containing each top-level field, by depot and JSON type."""
    parsed = documents.withColumn("sealed", parse_with_sentinel("body")).select(
        substring_index("source_file", "/", 1).alias("depot"),
        extract_parsed_value("sealed", "body", "map<string, variant>").alias("members"),
    )
    exploded = parsed.withColumn("used", col("members").isNotNull()).select(
        "depot", "used", posexplode_outer("members").alias("position", "field", "value")
    )
    # Every document, even an empty one, has exactly one first row, so the same pass also counts the documents.
    is_first_row = col("used") & (coalesce("position", lit(0)) == 0)
    counts = materialize(
        exploded.groupBy("depot", "field", json_type("value").alias("json_type")).agg(
            count("*").alias("n_docs"), count_if(is_first_row).alias("opened")
        )
    )
    depot_totals = counts.groupBy("depot").agg(F.sum("opened").alias("n_used"))
    fields = lookup_join(
        counts.filter(col("field").isNotNull()),
        depot_totals,
        ["depot"],
        spread_by=["field"],
    )
    return fields.select(
        "depot",
        "field",
        "json_type",
        "n_docs",
        (col("n_docs") / col("n_used")).alias("share"),
    )
