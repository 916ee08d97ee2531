"""Listener settings."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.operators.joins import upsert
from listenlake.operators.periods import invalid_zones
from listenlake.plans.quarantine import require_valid
from listenlake.storage.warehouse import Warehouse
from listenlake.tables import LISTENERS


def set_timezones(
    warehouse: Warehouse, settings: DataFrame, run_time: datetime | None = None
) -> None:
    """Upsert ``timezone_name`` by ``listener_id``; raise if any is not an IANA time zone name.

    Events are stored in UTC, so local-time reports reflect the change without a backfill.
    """
    rejects = invalid_zones(settings).withColumn("reject_reason", F.lit("bad_timezone"))
    require_valid(rejects, "listener_id", "timezone_name")
    updates = settings.select(
        "listener_id",
        "timezone_name",
        F.lit(run_time or datetime.now(UTC)).alias("updated_at"),
    )
    warehouse.replace(
        LISTENERS, upsert(warehouse.read(LISTENERS), updates, LISTENERS.key)
    )
