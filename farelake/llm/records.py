"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset has three subdirectories:

    records/   Shard files with one record per document, sorted by doc_id when read in name order.
    index/     Parquet: doc_id, shard, offset and size in bytes, and n_tokens of each record.
    shards/    Parquet: shard, n_records, n_tokens and first_token. It is written last, so a
               dataset without it is incomplete.

Records use TFRecord framing. All numbers are little-endian:

    uint64 length | uint32 masked CRC-32C of length | payload | uint32 masked CRC-32C of payload
    payload: int64 doc_id | uint8 doc_id non-null flag | uint8 bytes per token (2 or 4) | token ids

Tasks write and read the shards through Arrow's file systems: shared mounts, HDFS, S3 and GCS.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.arrays import lengths_to_offsets, slice_by_size
from farelake.llm.checksums import masked_crc32c
from farelake.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    select_ids_and_texts,
    map_partitions,
    iter_text_chunks,
)
from farelake.llm.tokenizing import ENCODING_CHUNK_BYTES, TOKEN_DTYPE, DocumentEncoder
from farelake.sources.filesystem import Folder, arrow_uri, escape_glob

SHARD_BYTES = 256 * 2**20

_FRAME_HEADER = struct.Struct("<QI")
_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_DOCUMENT_HEADER = struct.Struct("<q?B")

_INDEX_SCHEMA = "doc_id long, shard string, offset long, size long, n_tokens long"
_SHARD_SCHEMA = "shard string, n_records long, n_tokens long, first_token long"
_RECORD_SCHEMA = "doc_id long, n_tokens long, token_ids binary"


class CorruptRecordError(ValueError):
    """Raised when a shard is truncated or fails checksum validation."""


def write_token_records(
    docs: DataFrame, path: str, encoder: DocumentEncoder, shard_bytes: int = SHARD_BYTES
) -> None:
    """Encode all documents and write a new dataset. Raises FileExistsError if one already exists.

    Documents are sorted with a single range shuffle. Each task then streams its partition into
    shards of about `shard_bytes`. Shards are written to a temporary file and renamed when complete.
    Task retries are idempotent: they write the same bytes to the same file names.

    Each row produces one record. Null or empty text produces only the end-of-document token. Rows
    with the same id are ordered by text hash, and null ids sort last. Empty input produces a
    dataset with no shards.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.list_names(""):
        raise FileExistsError(folder.path)
    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    sorted_docs = (
        select_ids_and_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(_write_shards, folder.path, encoder, shard_bytes)
    map_partitions(sorted_docs, write_partition, _INDEX_SCHEMA).write.parquet(
        folder.path_of("index")
    )

    # An unpartitioned window is safe here because there is only one row per shard.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    (
        read_index(docs.sparkSession, path)
        .groupBy("shard")
        .agg(F.count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens"))
        .withColumn("first_token", cumulative_tokens - F.col("n_tokens"))
        .write.parquet(folder.path_of("shards"))
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset's index, which maps each record to its shard and byte offset."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(escape_glob(f"{path}/index"))


def read_token_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each shard sequentially, validating all checksums.

    Returns doc_id, n_tokens, token_ids as little-endian unsigned 32-bit integers, and start, the
    record's global token offset. Tasks raise CorruptRecordError on corrupt shards.
    """
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(escape_glob(f"{path}/shards"))
    partitioned_shards = shards.repartitionByRange(max(shards.count(), 1), "shard")
    read_partition = partial(_read_shards, Folder(spark, path).path)
    return map_partitions(
        partitioned_shards, read_partition, f"{_RECORD_SCHEMA}, start long"
    )


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Read all records in a random order determined by `seed`. Only the index is shuffled."""
    index = read_index(spark, path).orderBy(
        F.xxhash64("shard", "offset", F.lit(seed)), "offset"
    )
    return fetch_records(index, path)


def fetch_records(index: DataFrame, path: str) -> DataFrame:
    """Fetch doc_id, n_tokens and token_ids for the given index rows, preserving their order."""
    fetch_partition = partial(
        _fetch_record_batches, Folder(index.sparkSession, path).path
    )
    return map_partitions(
        index.select("shard", "offset", "size"), fetch_partition, _RECORD_SCHEMA
    )


def _write_shards(
    path: str,
    encoder: DocumentEncoder,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    fs, folder = _resolve_shard_folder(path)
    fs.create_dir(folder)
    chunks = iter_text_chunks(batches, min(ENCODING_CHUNK_BYTES, shard_bytes))
    for shard_number, first_chunk in enumerate(chunks):
        shard = (
            f"shard-{TaskContext.get().partitionId():07d}-{shard_number:05d}.tfrecord"
        )
        temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            for chunk in chain([first_chunk], chunks):
                ids, token_offsets = encoder.encode(chunk["text"])
                sequences = (ids[start:end] for start, end in pairwise(token_offsets))
                frames = _frame_payloads(
                    list(map(_serialize_record, chunk["doc_id"].to_pylist(), sequences))
                )
                byte_offsets = stream.tell() + lengths_to_offsets(
                    list(map(len, frames))
                )
                stream.write(b"".join(frames))
                yield {
                    "doc_id": chunk["doc_id"],
                    "shard": [shard] * len(frames),
                    "offset": byte_offsets[:-1],
                    "size": np.diff(byte_offsets),
                    "n_tokens": np.diff(token_offsets),
                }
                if byte_offsets[-1] >= shard_bytes:
                    break
        fs.move(temp_path, f"{folder}/{shard}")


def _read_shards(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    fs, folder = _resolve_shard_folder(path)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        token_offset = shard["first_token"]
        with fs.open_input_stream(f"{folder}/{shard['shard']}") as stream:
            for frames in _read_frames(stream):
                records = _parse_frames(frames)
                starts = token_offset + lengths_to_offsets(records["n_tokens"])
                token_offset = starts[-1]
                yield records | {"start": starts[:-1]}
        if token_offset != shard["first_token"] + shard["n_tokens"]:
            raise CorruptRecordError(f"{shard['shard']} does not hold all its records")


def _fetch_record_batches(
    path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    fs, folder = _resolve_shard_folder(path)
    for batch in batches:
        for row_slice in slice_by_size(batch["size"].to_numpy(), CHUNK_BYTES):
            locations = list(zip(*batch[row_slice].to_pydict().values()))
            frames = {}
            for shard, shard_locations in groupby(
                sorted(locations), key=lambda location: location[0]
            ):
                with fs.open_input_file(f"{folder}/{shard}") as file:
                    frames |= {
                        (shard, offset, size): file.read_at(size, offset)
                        for _, offset, size in shard_locations
                    }
            yield _parse_frames([frames[location] for location in locations])


def _resolve_shard_folder(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(arrow_uri(f"{path}/records"))


def _serialize_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    bytes_per_token = 2 if ids.max() < 2**16 else 4
    header = _DOCUMENT_HEADER.pack(doc_id or 0, doc_id is not None, bytes_per_token)
    return header + ids.astype(f"<u{bytes_per_token}").tobytes()


def _frame_payloads(payloads: list[bytes]) -> list[bytes]:
    length_crcs = masked_crc32c([_LENGTH.pack(len(payload)) for payload in payloads])
    return [
        _FRAME_HEADER.pack(len(payload), length_crc)
        + payload
        + _CHECKSUM.pack(payload_crc)
        for payload, length_crc, payload_crc in zip(
            payloads, length_crcs, masked_crc32c(payloads)
        )
    ]


def _read_frames(stream: pa.NativeFile) -> Iterable[list[bytes]]:
    """Yield the complete frames available after each read, buffering any partial frame."""
    buffer = b""
    while data := stream.read(max(CHUNK_BYTES, len(buffer))):
        buffer, frames, start = buffer + data, [], 0
        while start + _FRAME_HEADER.size <= len(buffer):
            length, checksum = _FRAME_HEADER.unpack_from(buffer, start)
            end = start + _FRAME_HEADER.size + length + _CHECKSUM.size
            if end > len(buffer):
                if masked_crc32c([_LENGTH.pack(length)])[0] != checksum:
                    raise CorruptRecordError(
                        "a record's length does not match its checksum"
                    )
                break
            frames.append(buffer[start:end])
            start = end
        buffer = buffer[start:]
        if frames:
            yield frames
    if buffer:
        raise CorruptRecordError("a shard ends inside a record")


def _parse_frames(frames: list[bytes]) -> dict[str, list]:
    payloads = [frame[_FRAME_HEADER.size : -_CHECKSUM.size] for frame in frames]
    if _frame_payloads(payloads) != frames:
        raise CorruptRecordError("a record does not match its checksums")
    records = {"doc_id": [], "n_tokens": [], "token_ids": []}
    for payload in payloads:
        doc_id, has_id, bytes_per_token = _DOCUMENT_HEADER.unpack_from(payload)
        ids = np.frombuffer(
            payload, f"<u{bytes_per_token}", offset=_DOCUMENT_HEADER.size
        )
        records["doc_id"].append(doc_id if has_id else None)
        records["n_tokens"].append(len(ids))
        records["token_ids"].append(ids.astype(TOKEN_DTYPE).tobytes())
    return records
