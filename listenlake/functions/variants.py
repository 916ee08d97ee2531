"""Helpers for reading semi-structured JSON with Spark's variant type.

JSON is cast to a schema given as a SQL type. Values that do not match become null instead of
raising. Declare a field as ``variant`` where that is too lossy: it is then SQL null only when
missing, and still distinguishes JSON null from other values, and numbers from numeric strings.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from listenlake.functions.binding import let

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse(spark: SparkSession, body: Column, schema: str = "variant") -> Column:
    """Parse a document, returning null unless it is one UTF-8 JSON value matching ``schema``."""
    _allow_duplicate_keys(spark)

    def unwrap_if_valid(parsed: Column) -> Column:
        digest = F.try_variant_get(parsed, "$[1][0]", "string")
        return F.when(digest == F.md5(body), F.try_variant_get(parsed, "$[0]", schema))

    return let(F.try_parse_json(_wrap_with_digest(body)), unwrap_if_valid)


def parse_elements(spark: SparkSession, body: Column) -> Column:
    """Parse a document into an array of variants, returning null unless it is one JSON array.

    Spark's variant size limit applies to each element rather than to the whole array.
    """
    _allow_duplicate_keys(spark)

    def unwrap_if_valid(parsed: Column) -> Column:
        return F.when(text(F.get(F.get(parsed, 1), 0)) == F.md5(body), parsed[0])

    return let(
        F.from_json(_wrap_with_digest(body), "array<array<variant>>", _STRICT_JSON),
        unwrap_if_valid,
    )


def _wrap_with_digest(body: Column) -> Column:
    """Wrap the body in a JSON array, appending its digest as a sentinel.

    Parsers stop after the first value and ignore trailing text. A body cannot contain its own
    digest, so the sentinel is the second element only if the body is exactly one JSON value.
    """
    return F.concat(
        F.lit("["), F.try_validate_utf8(body), F.lit(',["'), F.md5(body), F.lit('"]]')
    )


def _allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value for duplicate keys. Spark exposes this only as a session setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def has_key(json_text: Column, key: str) -> Column:
    """Return whether a JSON object string has ``key``, to tell missing fields from invalid ones."""
    return F.array_contains(F.json_object_keys(json_text), key)


def read(value: Column, schema: str) -> Column:
    """Cast a variant to ``schema``. One struct cast is much cheaper than per-field lookups."""
    return F.try_variant_get(value, "$", schema)


def is_object(value: Column) -> Column:
    """Return whether a variant is a JSON object."""
    return read(value, "struct<>").isNotNull()


def text(value: Column) -> Column:
    """Cast a variant to a string, returning null if it is missing or JSON null."""
    return read(value, "string")


def quotable(value: Column) -> Column:
    """Return a JSON string or integer as a string, or null for any other type."""
    variant_type = F.schema_of_variant(value)
    return F.when(
        variant_type.rlike(r"^(STRING|BIGINT|DECIMAL\((19|[23]\d),0\))$"), text(value)
    )


def as_array(value: Column, element_type: str) -> Column:
    """Cast a variant to a typed array, wrapping single values and treating missing as empty."""
    singleton = F.when(value.isNotNull(), F.array(read(value, element_type)))
    return F.coalesce(read(value, f"array<{element_type}>"), singleton, F.array())


def integer(value: Column, sql_type: str) -> Column:
    """Cast a JSON integer or integer string to ``sql_type``, or null if invalid or out of range."""
    digits = F.regexp_extract(text(value), r"\A-?\d+\z", 0)
    return F.when(
        F.schema_of_variant(value).isin("BIGINT", "STRING"), digits.try_cast(sql_type)
    )


def parse_boolean(json_text: Column) -> Column:
    """Parse the JSON literal ``true`` or ``false`` as a boolean."""
    return F.when(json_text == "true", True).when(json_text == "false", False)
