"""Shared event source helpers for exploding valid documents and reporting rejection details."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.functions import variants


def explode_items(inspected: DataFrame, document_cols: Sequence[str]) -> DataFrame:
    """Explode ``items`` into one row per item, with ``document_cols`` and a 1-based ``position``."""
    # A non-outer explode would make the optimizer infer a filter that parses every body again.
    return (
        inspected.select(*document_cols, F.posexplode_outer("items"))
        .where(F.col("pos").isNotNull())
        .select(*document_cols, (F.col("pos") + 1).alias("position"), "col.*")
    )


def error_columns(
    invalid_timestamps: Column,
    code: Column | None = None,
    message: Column | None = None,
) -> dict[str, Column]:
    """Build ``error_code`` and ``error_detail`` from the API error or first invalid timestamp."""
    reason = F.col("reject_reason")
    first_invalid_timestamp = variants.quotable(F.get(invalid_timestamps, 0))
    detail = F.when(reason == "api_error", message).when(
        reason == "bad_time", first_invalid_timestamp
    )
    code = F.when(reason == "api_error", code).cast("string")
    return {"error_code": code, "error_detail": detail}
