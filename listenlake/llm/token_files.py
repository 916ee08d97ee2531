"""Store token ids as Arrow IPC stream files for random access by training jobs.

Each file (*shard*) contains whole documents, concatenated and split into fixed-length sequences:

* ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids for a larger vocabulary;
* ``mask``: a fixed-size list of booleans, false only on the padding of a shard's last row;
* ``doc_ids`` and ``doc_offsets``: the ids and offsets of the documents that start in the row.

The Parquet table ``manifest`` lists the shards in order, with the byte offset of every record
batch, since the stream format has no index. Readers only use files listed in the manifest. Each
task attempt writes unique file names, so a lost executor leaves at worst an orphaned file.
"""

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm.arrays import Ragged
from listenlake.llm.chunk_cache import TOKEN_ID
from listenlake.llm.documents import sanitized_text, with_offsets
from listenlake.llm.tasks import Columns, map_batches, iter_slices
from listenlake.llm.tokens import broadcast_encoder, token_pools
from listenlake.storage import files
from listenlake.storage.scratch import materialize

ROWS_PER_BATCH = 128

_SHARD_SCHEMA = "task int, part int, file string, n_tokens long, n_sequences long, batch_offsets array<long>"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    shard_tokens: int = 2**23,
) -> None:
    """Tokenize documents, append ``end_id`` to each, and write them in ascending ``doc_id`` order.

    Null ids sort last, and ties are broken by a hash of the text. An empty text produces only
    ``end_id``. ``output_dir`` must be new and accessible to both Spark and Arrow.
    Each task buffers one shard of about ``shard_tokens`` tokens at a time.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{output_dir}/manifest"):
        raise FileExistsError(f"{output_dir} already holds token files")
    output_dir = files.qualify_path(spark, output_dir)
    shared_encoder = broadcast_encoder(spark, tokenizer_file)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        encoder = shared_encoder.get()
        dtype = np.uint16 if max(encoder.largest_id, end_id) < 2**16 else np.uint32
        for part, (doc_ids, ids) in enumerate(
            token_pools(batches, encoder, end_id, shard_tokens)
        ):
            sequences = _build_sequence_batch(doc_ids, ids, sequence_length, dtype)
            filename = f"shard-{partition_id:06d}-{part:04d}-{uuid.uuid4().hex}.arrows"
            offsets = _write_stream(sequences, output_dir, filename)
            yield [partition_id], [part], [filename], [len(ids.values)], [
                len(sequences)
            ], [offsets]

    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    texts = docs.select("doc_id", sanitized_text())
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = materialize(map_batches(sorted_texts, write_shards, _SHARD_SCHEMA))
    sizes = {"first_token": F.col("n_tokens"), "first_sequence": F.col("n_sequences")}
    with_offsets(shards, ["task", "part"], sizes).write.parquet(
        f"{output_dir}/manifest"
    )


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, excluding padding. ``ids`` is a binary column
    of little-endian unsigned 32-bit integers.
    """
    input_dir = files.qualify_path(spark, input_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            doc_ids, ids = _read_shard(f"{input_dir}/{shard['file']}")
            columns = (
                doc_ids,
                shard["first_token"] + ids.bounds[:-1],
                ids.lengths,
                ids.to_binary(),
            )
            yield from (
                [column[rows] for column in columns]
                for rows in iter_slices(columns[-1])
            )

    manifest = spark.read.parquet(f"{input_dir}/manifest").select("file", "first_token")
    num_partitions = max(manifest.count() // 4, spark.sparkContext.defaultParallelism)
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(manifest.repartition(num_partitions), read_shards, schema)


class TokenSequences:
    """Random-access training dataset over the sequences of all shards. Does not require Spark."""

    def __init__(self, input_dir: str):
        fs, path = _resolve_filesystem(f"{input_dir}/manifest")
        self._folder = input_dir
        self._shards = pq.read_table(path, filesystem=fs).sort_by("first_sequence")
        self._firsts = self._shards["first_sequence"].to_numpy()
        self._length = pc.sum(self._shards["n_sequences"], min_count=0).as_py()

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return a sequence's token ids and mask. Both are zero-copy views for local files."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        shard_idx = int(np.searchsorted(self._firsts, index, "right")) - 1
        batch_idx, row_idx = divmod(
            index - int(self._firsts[shard_idx]), ROWS_PER_BATCH
        )
        with _open(f"{self._folder}/{self._shards['file'][shard_idx]}") as source:
            schema = pa.ipc.open_stream(source).schema
            source.seek(self._shards["batch_offsets"][shard_idx][batch_idx].as_py())
            batch = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)
        return batch["input_ids"][row_idx].values, batch["mask"][row_idx].values


def _build_sequence_batch(
    doc_ids: pa.Array, ids: Ragged, seq_len: int, dtype: type
) -> pa.RecordBatch:
    padding = (0, -len(ids.values) % seq_len)
    padded = np.pad(ids.values.astype(dtype), padding)
    mask = np.pad(np.ones(len(ids.values), bool), padding)
    starts = ids.bounds[:-1]
    offsets = np.searchsorted(starts, np.arange(0, len(padded) + 1, seq_len)).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, seq_len),
            "mask": pa.FixedSizeListArray.from_arrays(mask, seq_len),
            "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
            "doc_offsets": pa.ListArray.from_arrays(
                offsets, (starts % seq_len).astype(np.int32)
            ),
        }
    )


def _write_stream(
    sequences: pa.RecordBatch, output_dir: str, filename: str
) -> list[int]:
    """Write one shard and return the byte offset of each of its record batches."""
    fs, path = _resolve_filesystem(output_dir)
    fs.create_dir(path)
    offsets = [sequences.schema.serialize().size]
    with fs.open_output_stream(f"{path}/{filename}") as sink:
        with pa.ipc.new_stream(sink, sequences.schema) as writer:
            for start in range(0, len(sequences), ROWS_PER_BATCH):
                writer.write_batch(sequences.slice(start, ROWS_PER_BATCH))
                offsets.append(sink.tell())
    return offsets[:-1]


def _read_shard(uri: str) -> tuple[pa.Array, Ragged]:
    doc_ids, starts, ids, n_tokens = [], [], [], 0
    with _open(uri) as source:
        for batch in pa.ipc.open_stream(source):
            seq_len = batch["input_ids"].type.list_size
            row_starts = (
                n_tokens
                + seq_len * batch["doc_offsets"].value_parent_indices().to_numpy()
            )
            starts.append(row_starts + batch["doc_offsets"].flatten().to_numpy())
            doc_ids.append(batch["doc_ids"].flatten())
            ids.append(
                batch["input_ids"].flatten().filter(batch["mask"].flatten()).to_numpy()
            )
            n_tokens += len(ids[-1])
    bounds = np.concatenate([*starts, [n_tokens]])
    return pa.concat_arrays(doc_ids), Ragged(
        np.concatenate(ids, dtype=TOKEN_ID), bounds
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:") or "://" not in uri:
        return LocalFileSystem(), os.path.abspath(uri.removeprefix("file:"))
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    is_local = isinstance(fs, LocalFileSystem)
    return pa.memory_map(path) if is_local else fs.open_input_file(path)
