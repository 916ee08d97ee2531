"""Run logging: a start and a finish event for every request in a load."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.storage.warehouse import Warehouse
from listenlake.tables import RUN_EVENTS

logger = logging.getLogger(__name__)

# Identifies a run (a listener's poll, paginated fetch or upload) within one load.
REQUEST_KEY = ["listener_id", "input_id"]


class RunLog:
    """Logs the runs of one load. If the process is killed, its runs stay ``running``."""

    def __init__(self, warehouse: Warehouse, job_name: str, requests: DataFrame):
        self._warehouse = warehouse
        self._job_name = job_name
        self._requests = requests.select(*REQUEST_KEY).distinct()
        self._load_id = uuid.uuid4().hex

    def start(self) -> None:
        """Log the start of every run."""
        self._write(self._requests, status=F.lit("running"))

    @contextmanager
    def recording_failure(self) -> Iterator[None]:
        """Log every run as failed if the block raises."""
        try:
            yield
        except Exception as error:
            self._record_failure(error)
            raise

    def finish(self, outcomes: DataFrame) -> None:
        """Log a failure with error details if ``reason`` is set, else a success with row counts."""
        succeeded = F.col("reason").isNull()
        message = F.concat_ws(": ", "reason", "error_code", "error_detail")
        self._write(
            outcomes,
            status=F.when(succeeded, "succeeded").otherwise("failed"),
            extracted_count=F.when(succeeded, F.col("extracted").try_cast("int")),
            inserted_count=F.when(succeeded, F.col("inserted").try_cast("int")),
            error_message=F.when(~succeeded, message),
        )

    def _record_failure(self, error: Exception) -> None:
        message = f"{type(error).__name__}: {error}".splitlines()[0]
        try:
            self._write(
                self._requests, status=F.lit("failed"), error_message=F.lit(message)
            )
        except Exception:
            logger.exception("The failure of %s could not be logged", self._job_name)

    def _write(self, runs: DataFrame, **values: Column) -> None:
        run_hash = F.xxhash64(F.lit(self._load_id), *REQUEST_KEY)
        null_defaults = {
            name: F.lit(None).cast(sql_type)
            for name, sql_type in RUN_EVENTS.fields.items()
            if name not in runs.columns
        }
        audit_columns = {
            "run_id": F.shiftrightunsigned(run_hash, 1),
            "job_name": F.lit(self._job_name),
            "logged_at": F.current_timestamp(),
        }
        events = runs.withColumns(null_defaults | audit_columns | values)
        self._warehouse.append(RUN_EVENTS.of(self._job_name), events)
