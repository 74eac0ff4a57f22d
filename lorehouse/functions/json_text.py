"""Standards-compliant JSON parsing and serialization, stricter than Spark's defaults."""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.columns import ColumnOrName, as_column, with_computed_column

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
# Randomly generated per process so it cannot collide with document content. It never appears in results.
_NUMBER_MARKER = f"_{secrets.token_hex(8)}"
# Captures the text from the end of the previous match to the next number that is not a plain integer, then that number.
_UP_TO_LOSSY_NUMBER_PATTERN = (
    rf'\G((?:[^"0-9-]++|"{_STRING_CONTENT}"|(?:0|-?[1-9][0-9]*+)(?![.eE0-9]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,\]}])"
)
_LOSSY_NUMBER_END_PATTERN = r"[.eE+-][0-9]++\s*+[,\]}]"
_SURROGATE_PAIR_PATTERN = r"\\uD[89AB][0-9A-F]{2}\\uD[C-F][0-9A-F]{2}"


def string_schema(keys: Iterable[str]) -> str:
    """Build a DDL schema that reads every key as a string. Non-string values are read as their JSON text."""
    return ", ".join(f"{key} string" for key in keys)


def with_parsed_json(
    df: DataFrame, name: str, text: ColumnOrName, schema: str
) -> DataFrame:
    """Parse the top-level values of a JSON object into the struct column ``name``, once per row.

    ``schema`` declares each key as ``string``, ``array<string>`` or ``variant``. Numbers read as strings keep their
    original formatting. The struct is null unless the entire text is exactly one well-formed object. Spark stops
    parsing after the first value and would ignore trailing content, so the text is wrapped as the first element of an
    array whose second element must be a sentinel.
    """
    envelope = F.concat(
        F.lit(f'{{"{_NUMBER_MARKER}":['),
        _escape_numbers(text),
        F.lit(f',{{"{_NUMBER_MARKER}":true}}]}}'),
    )
    parsed = F.from_json(
        envelope,
        f"{_NUMBER_MARKER} array<struct<{schema}, {_NUMBER_MARKER} boolean>>, corrupt string",
        _STRICT,
    )
    payload, sentinel = (f"get({name}.{_NUMBER_MARKER}, {index})" for index in (0, 1))
    fields = (field.split() for field in schema.split(","))
    values = ", ".join(
        f"{_unescape_numbers_sql(f'{payload}.{key}', type_)} AS {key}"
        for key, type_ in fields
    )
    is_valid = f"{sentinel}.{_NUMBER_MARKER} AND {name}.corrupt IS NULL AND {payload} IS NOT NULL"
    return with_computed_column(df, name, parsed).withColumn(
        name, F.expr(f"if({is_valid}, struct({values}), NULL)")
    )


def encode_object(*columns: ColumnOrName) -> Column:
    """Serialize ``columns`` as a single-line JSON object. Nulls are included, and non-ASCII text is not escaped."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def decode_object(text: ColumnOrName, schema: str) -> Column:
    """Deserialize the output of :func:`encode_object`. Malformed JSON fails the job."""
    return F.from_json(text, schema, {**_STRICT, "mode": "FAILFAST"})


def array_elements_as_json(document: Column, key: str, elements: Column) -> Column:
    """Return the JSON text of each element of the array under ``key``, given that array parsed as ``array<string>``.

    Parsing that way strips the quotes from string elements and turns JSON ``null`` into SQL null. Both cases are rare,
    so the document is reparsed only if the array may contain something other than objects.
    """
    string_may_look_like_object = document.contains('"{') | document.contains(r'"\u007')
    only_objects = (
        F.forall(elements, lambda text: text.startswith("{"))
        & ~string_may_look_like_object
    )
    blanked_elements = F.from_json(_blank_strings(document), f"{key} array<string>")[
        key
    ]

    def restore_json(text: Column, blanked: Column) -> Column:
        return F.when(blanked == "", _quote(text)).otherwise(
            F.coalesce(text, F.lit("null"))
        )

    return F.when(only_objects, elements).otherwise(
        F.zip_with(elements, blanked_elements, restore_json)
    )


def string_elements(document: Column, key: str, elements: Column) -> Column:
    """Null out the non-string elements of the array under ``key``, given that array parsed as ``array<string>``."""
    blanked_elements = F.from_json(_blank_strings(document), f"{key} array<string>")[
        key
    ]
    may_have_non_strings = F.exists(
        elements, lambda text: text.rlike(r"^([-0-9\[{]|true|false)")
    )
    strings = F.zip_with(
        elements, blanked_elements, lambda text, blanked: F.when(blanked == "", text)
    )
    return F.when(may_have_non_strings, strings).otherwise(elements)


def unescape_supplementary(text: Column) -> Column:
    """Unescape characters above U+FFFF, such as emoji, which Spark escapes when it copies nested JSON."""
    tokens = F.regexp_extract_all(
        text, F.lit(rf"{_SURROGATE_PAIR_PATTERN}|\\.|[^\\]+"), 0
    )

    def unescape(token: Column) -> Column:
        character = F.get_json_object(F.concat(F.lit('"'), token, F.lit('"')), "$")
        return F.when(token.rlike(_SURROGATE_PAIR_PATTERN), character).otherwise(token)

    return F.when(
        text.contains(r"\uD"), F.array_join(F.transform(tokens, unescape), "")
    ).otherwise(text)


def infer_key_types(text: ColumnOrName) -> Column:
    """Map each top-level key of a valid JSON object to a variant of its value's type. Return null for other JSON.

    Duplicate keys resolve to their last value. The fast parser rejects documents with duplicate keys, so these use a
    slower fallback.
    """
    blanked_entries = F.map_entries(
        F.from_json(_blank_strings(text), "map<string,string>")
    )

    def deduplicate_keys(entries: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~F.array_contains(
                F.slice(entries.key, index + 2, F.size(entries)), entry.key
            )

        return F.map_from_entries(F.filter(entries, is_last_occurrence))

    def to_placeholder(_: Column, value: Column) -> Column:
        return F.parse_json(
            F.when(value == "", '""')
            .when(value.isNull(), "null")
            .when(value.startswith("["), "[]")
            .when(value.startswith("{"), "{}")
            .when(value.isin("true", "false"), value)
            .otherwise("0")
        )

    deduplicated = F.transform_values(
        F.get(F.transform(F.array(blanked_entries), deduplicate_keys), 0),
        to_placeholder,
    )
    return F.coalesce(
        F.try_parse_json(text), F.to_variant_object(deduplicated)
    ).try_cast("map<string,variant>")


def type_name(value: ColumnOrName) -> Column:
    """Return the JSON type of a variant: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    type_by_prefix = F.expr(
        "map('STR', 'string', 'ARR', 'array', 'BOO', 'boolean', 'VOI', 'null', 'OBJ', 'object')"
    )
    spark_type = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return F.coalesce(
        F.try_element_at(type_by_prefix, F.substring(spark_type, 1, 3)), F.lit("number")
    )


def _escape_numbers(text: ColumnOrName) -> Column:
    """Rewrite numbers that Spark would parse as doubles to marker-prefixed strings. Malformed JSON stays malformed."""
    escaped = F.regexp_replace(
        text, _UP_TO_LOSSY_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'
    )
    return F.when(as_column(text).rlike(_LOSSY_NUMBER_END_PATTERN), escaped).otherwise(
        as_column(text)
    )


def _unescape_numbers_sql(value: str, type_: str) -> str:
    """Build SQL that restores the escaped numbers in a parsed value, whether standalone or nested in JSON text."""
    if type_ == "array<string>":
        return f"transform({value}, element -> {_unescape_numbers_sql('element', 'string')})"
    restored = f"""regexp_replace({value}, '"?{_NUMBER_MARKER}([^"]*)"?', '$1')"""
    return (
        f"if(contains({value}, '{_NUMBER_MARKER}'), {restored}, {value})"
        if type_ == "string"
        else value
    )


def _blank_strings(text: ColumnOrName) -> Column:
    """Empty every string value in valid JSON, keeping the keys, so a value's type can be inferred from its text."""
    return F.regexp_replace(
        text, rf'("{_STRING_CONTENT}"\s*:)|("){_STRING_CONTENT}(")', "$1$2$3"
    )


def _quote(text: Column) -> Column:
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))
