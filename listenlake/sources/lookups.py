"""Parse tag service responses, each containing the genre tags for one requested artist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.functions import variants
from listenlake.functions.text import casefold, strip
from listenlake.operators.ranking import last_per_key

RESPONSE_SCHEMA = (
    "struct<error: variant, artist: struct<name: string, tags: struct<tag: variant>>>"
)
TAG_SCHEMA = "struct<name: variant>"

# The error code the tag service returns for an unknown artist.
NOT_FOUND_CODE = 6

# Deduplication keeps each artist's last valid lookup when sorted by these columns.
PRECEDENCE = ("artist_name", "fetched_at", "lookup_id")


def inspect_lookups(lookups: DataFrame) -> DataFrame:
    """Parse and validate lookup responses, adding ``outcome``, ``error_code`` and ``genres``.

    ``matched`` lookups have cleaned tags. ``not_found`` and ``mismatch`` are valid, cacheable
    results with no tags, since a different returned name may refer to a different artist. Failed
    lookups (``malformed``, ``api_error``) have null genres and their outcome as ``reject_reason``.
    """
    response = F.col("_response")
    outcome = F.col("outcome")
    error_type = F.schema_of_variant(response.error)
    error_code = F.when(
        error_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        variants.read(response.error, "double"),
    )
    returned_name = F.coalesce(response.artist["name"], F.lit(""))
    outcome_expr = (
        F.when(response.isNull(), "malformed")
        .when(error_code == NOT_FOUND_CODE, "not_found")
        .when(response.error.isNotNull(), "api_error")
        .when(casefold(returned_name) != casefold(F.col("artist_name")), "mismatch")
        .otherwise("matched")
    )
    is_failure = outcome.isin("malformed", "api_error")
    tags = _clean_tags(variants.as_array(response.artist.tags.tag, TAG_SCHEMA)["name"])
    parsed = variants.parse(lookups.sparkSession, F.col("body"), RESPONSE_SCHEMA)
    return (
        lookups.withColumn("_response", parsed)
        .withColumn("outcome", outcome_expr)
        .withColumns(
            {
                "error_code": F.when(
                    error_type == "BIGINT", error_code.try_cast("int")
                ),
                "genres": F.when(outcome == "matched", tags).when(
                    ~is_failure, F.array()
                ),
                "reject_reason": F.when(is_failure, outcome),
            }
        )
        .drop("_response")
    )


def deduplicate_lookups(inspected: DataFrame) -> DataFrame:
    """Keep the highest-precedence valid lookup per artist, regardless of arrival order."""
    genres = F.sort_array("genres").alias("genres")
    candidates = inspected.select(
        "artist_id", "lookup_id", "artist_name", "fetched_at", genres
    )
    # Rank failures below valid results instead of filtering first, so each body is parsed once.
    order_by = [F.col("genres").isNotNull(), *PRECEDENCE]
    return last_per_key(candidates, ["artist_id"], order_by).where(
        F.col("genres").isNotNull()
    )


def _clean_tags(raw_tags: Column) -> Column:
    """Return distinct, trimmed, non-empty tag names, sorted case-insensitively."""
    string_tags = F.filter(raw_tags, lambda name: F.schema_of_variant(name) == "STRING")
    trimmed_tags = F.transform(string_tags, lambda name: strip(variants.text(name)))
    distinct_tags = F.array_distinct(F.array_remove(trimmed_tags, ""))
    keyed_tags = F.transform(
        distinct_tags, lambda name: F.struct(casefold(name), name.alias("name"))
    )
    return F.sort_array(keyed_tags)["name"]
