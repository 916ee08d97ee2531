"""Running batch functions over texts in Spark tasks, with bounded memory."""

import gc
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listenlake.llm.arrays import lengths_to_offsets, run_bounds

BATCH_BYTES = 2**23
SLICE_BYTES = 2**19
SLICE_ROWS = 2**12

Columns = Sequence[pa.Array | np.ndarray | Sequence]


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a column into runs of rows of bounded size. A longer text is a run of its own."""
    bounds = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        fitting = int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1
        end = min(max(fitting, start + 1), start + SLICE_ROWS)
        yield slice(start, end)
        start = end


def make_text_udf(
    compute: Callable[..., Columns], schema: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Make a column function that returns a struct.

    ``compute`` gets slices of the arguments, texts first, and returns one column for each field.
    """
    _limit_arrow_batch_size(SparkSession.active())
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    def on_batch(*arguments: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(
                compute(*(argument[rows] for argument in arguments)), layout
            )
            for rows in iter_slices(arguments[0], max_bytes)
        ]
        return pa.concat_batches(results).to_struct_array()

    on_batch.__name__ = compute.__name__
    # The mark keeps the optimizer from running the function again in a filter, or below a join.
    return F.arrow_udf(on_batch, fields).asNondeterministic()


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, but ``compute`` yields plain columns in the order of the schema."""
    _limit_arrow_batch_size(rows.sparkSession)
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    def on_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, layout) for columns in compute(batches))

    on_partition.__name__ = compute.__name__
    return rows.mapInArrow(on_partition, fields)


def map_slices(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Turn each slice of rows, bounded by the size of its ``text``, into any number of rows."""

    def on_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            compute(batch[part])
            for batch in batches
            for part in iter_slices(batch["text"])
        )

    on_batches.__name__ = compute.__name__
    return map_batches(rows, on_batches, schema)


def iter_groups(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """The rows of one key at a time, from a partition that is sorted by its integer keys."""

    def runs() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(reduce(np.union1d, map(run_bounds, columns))):
                yield [column[start] for column in columns], batch[start:end]

    for _, parts in groupby(runs(), key=lambda run: run[0]):
        yield pa.concat_batches([rows for _, rows in parts])


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark send small batches, unless the user chose a size. Both sides buffer several."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, BATCH_BYTES)


def _to_record_batch(columns: Columns, layout: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, layout, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=layout)


class PerWorker:
    """An object that each Python worker builds once, from broadcast arguments.

    It lives as long as the worker holds the broadcast, so its caches serve later tasks too.
    """

    def __init__(self, spark: SparkSession, build: Callable, *arguments: Any):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """The object of this worker."""
        state = self._shared.value
        if "built" not in state:
            # What an earlier job built may be cyclic, and would otherwise stay beside this.
            gc.collect()
            state["built"] = self._build(*state["arguments"])
        return state["built"]
