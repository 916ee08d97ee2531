"""Handle invalid input by quarantining it or, in strict mode, failing the job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.storage.warehouse import Warehouse
from listenlake.tables import REJECTED_DOCUMENTS, Table


class RejectedInputError(ValueError):
    """Raised in strict mode, before any write, when the input contains invalid records."""


def rejected_documents(inspected: DataFrame, landed: Table) -> DataFrame:
    """Return the inspected documents that have a ``reject_reason``, in the quarantine schema."""
    (id_column,) = landed.key
    time_column = "uploaded_at" if "uploaded_at" in landed.fields else "fetched_at"
    columns = inspected.columns
    return inspected.where(F.col("reject_reason").isNotNull()).selectExpr(
        f"'{landed.name}' AS source",
        f"{id_column} AS document_id",
        "member" if "member" in columns else "'' AS member",
        "listener_id" if "listener_id" in columns else "bigint(NULL) AS listener_id",
        f"{time_column} AS received_at",
        "reject_reason",
        "body",
    )


def quarantine(warehouse: Warehouse, inspected: DataFrame, landed: Table) -> None:
    """Append rejected documents and their reasons to the quarantine table, skipping duplicates."""
    table = REJECTED_DOCUMENTS.of(landed.name)
    rejects = rejected_documents(inspected, landed)
    warehouse.append(
        table, warehouse.unseen(table, rejects, first_by=["reject_reason"])
    )


def require_valid(rejects: DataFrame, *id_columns: str) -> None:
    """Raise ``RejectedInputError`` if there are any rejected rows, identifying one of them."""
    sample = rejects.select("reject_reason", *id_columns).first()
    if sample:
        location = ", ".join(
            f"{name}={sample[name]}" for name in id_columns if sample[name] != ""
        )
        raise RejectedInputError(
            f"Invalid input ({sample.reject_reason}) at {location}"
        )
