"""Column expressions for strict JSON parsing, built on Spark's ``variant`` type.

Spark's parsers stop after the first value and ignore trailing content. Parsing ``[text, sentinel]`` instead, with a
sentinel that the text cannot contain, verifies that the text is exactly one value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    create_map,
    format_string,
    lit,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

from lotlens.functions.arrays import bind_once, cumulative_sums

# Matches a string (possibly unterminated), a brace, or a run of any other characters.
_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[{}]|[^"{}]++'


def parse_with_sentinel(text: Column | str) -> Column:
    """Parse ``[text, sentinel]`` as a variant. Return null for invalid JSON or duplicate keys in the outermost object.

    A variant cannot hold duplicate keys at any depth. If only nested objects have them, the strings in nested objects
    are prefixed with their token index to make the keys unique.
    """
    wrapped = concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    return coalesce(
        try_parse_json(wrapped), try_parse_json(_make_nested_keys_unique(wrapped))
    )


def _make_nested_keys_unique(text: Column) -> Column:
    def prefix_nested_strings(tokens: Column) -> Column:
        depths = cumulative_sums(
            transform(tokens, lambda x: (x == "{").cast("int") - (x == "}").cast("int"))
        )
        quotes = transform(
            depths,
            lambda depth, i: when(depth > 1, format_string('"%d ', i)).otherwise('"'),
        )
        return array_join(
            zip_with(
                tokens, quotes, lambda token, quote: regexp_replace(token, '^"', quote)
            ),
            "",
        )

    return bind_once(regexp_extract_all(text, lit(_TOKEN), 0), prefix_nested_strings)


def extract_parsed_value(
    parsed: Column | str, text: Column | str, sql_type: str
) -> Column:
    """Extract a :func:`parse_with_sentinel` value as ``sql_type``; null unless the text is exactly one such value."""
    sentinel_matches = try_variant_get(parsed, "$[1]", "bigint") == xxhash64(text)
    return when(sentinel_matches, try_variant_get(parsed, "$[0]", sql_type))


def json_type(value: Column | str) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``; SQL null for a missing value."""
    # Keyed by the first three letters of the SQL type that Spark infers for each JSON type.
    json_types = {
        "STR": "string",
        "BIG": "number",
        "DEC": "number",
        "DOU": "number",
        "BOO": "boolean",
        "VOI": "null",
        "ARR": "array",
        "OBJ": "object",
    }
    type_by_prefix = create_map(
        *(lit(item) for pair in json_types.items() for item in pair)
    )
    return type_by_prefix[substring(schema_of_variant(value), 1, 3)]
