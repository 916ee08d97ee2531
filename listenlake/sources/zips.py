"""Extract JSON arrays from ZIP archives on executors, in size-bounded chunks of records."""

import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from typing import IO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.execution import task_code

CHUNK_BYTES = 4 * 1024 * 1024

# Exceptions the standard library raises for corruption, encryption or unsupported compression.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_CHUNK_FIELDS = {
    "member": pa.string(),
    "entry": pa.int32(),
    "run": pa.int32(),
    "content": pa.binary(),
    "problem": pa.string(),
}


def unpack_members(
    archives: DataFrame,
    prefixes: tuple[str, ...],
    suffix: str,
    run_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace ``zip_bytes`` with each matching member's ``content``, or a ``problem`` code.

    A member matches if its base name has one of the prefixes and the suffix, ignoring case. It is
    identified by its path, ``member``, and by an ``entry`` index, since paths need not be unique.
    Each chunk of about ``run_bytes`` becomes a row, indexed by ``run``, so members can be any size.
    An archive that is unreadable or has no matching member yields one row with an empty ``member``.
    """
    metadata = F.struct(*(name for name in archives.columns if name != "zip_bytes"))
    input_df = archives.select(metadata.alias("archive"), "zip_bytes")
    metadata_type = input_df.schema["archive"].dataType.simpleString()
    members = input_df.mapInArrow(
        partial(_unpack_batches, prefixes=prefixes, suffix=suffix, run_bytes=run_bytes),
        f"member string, entry int, run int, content binary, problem string, zip {metadata_type}",
    )
    return members.select("zip.*", *_CHUNK_FIELDS)


def split_json_array(stream: IO[bytes], run_bytes: int) -> Iterator[bytes]:
    """Split a JSON array at object boundaries. The chunks are all valid only if the input is."""
    buffer = stream.read(run_bytes)
    while block := stream.read(max(run_bytes, len(buffer) // 2)):
        if split_offset := _find_last_split_point(buffer):
            yield buffer[:split_offset] + b"]"
            buffer = b"[" + buffer[split_offset + 1 :]
        buffer += block
    yield buffer


def _find_last_split_point(buffer: bytes) -> int | None:
    """Return the offset of the last comma between two top-level objects, if any."""
    data = np.frombuffer(re.sub(rb"(?s)\\.", b"..", buffer), np.uint8)
    outside_strings = ~np.logical_xor.accumulate(data == ord('"'))
    depth_deltas = np.isin(data, list(b"[{")).astype(np.int8) - np.isin(
        data, list(b"]}")
    )
    is_top_level = outside_strings & (
        np.cumsum(depth_deltas * outside_strings, dtype=np.int32) == 1
    )
    comma_offsets = (match.start(1) for match in re.finditer(rb"}\s*(,)\s*{", buffer))
    return max(
        (offset for offset in comma_offsets if is_top_level[offset]), default=None
    )


@task_code
def _unpack_batches(batches, prefixes, suffix, run_bytes) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per chunk, so only one decompressed chunk is in memory at a time."""
    for batch in batches:
        for row_index, zip_bytes in enumerate(batch["zip_bytes"]):
            for chunk in _iter_member_chunks(
                zip_bytes.as_py() or b"", prefixes, suffix, run_bytes
            ):
                chunk_batch = pa.record_batch(
                    [[value] for value in chunk], pa.schema(_CHUNK_FIELDS)
                )
                yield chunk_batch.append_column(
                    "zip", batch["archive"].take([row_index])
                )


def _iter_member_chunks(
    zip_bytes: bytes, prefixes, suffix, run_bytes
) -> Iterator[tuple]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
    except _CORRUPT_ARCHIVE_ERRORS:
        yield "", 0, 0, None, "bad_archive"
        return

    def has_matching_name(entry: zipfile.ZipInfo) -> bool:
        base_name = entry.filename.rpartition("/")[2].casefold()
        return base_name.startswith(prefixes) and base_name.endswith(suffix)

    with archive:
        matching_entries = list(filter(has_matching_name, archive.infolist()))
        if not matching_entries:
            yield "", 0, 0, None, "no_history"
        for entry_index, entry in enumerate(matching_entries):
            try:
                with archive.open(entry) as stream:
                    for chunk_index, content in enumerate(
                        split_json_array(stream, run_bytes)
                    ):
                        yield entry.filename, entry_index, chunk_index, content, None
            except _CORRUPT_ARCHIVE_ERRORS:
                yield entry.filename, entry_index, -1, None, "unreadable_member"
