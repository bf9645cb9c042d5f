"""Read and write memory-mappable token files for training, with Elias-Fano encoded document boundaries.

A file contains its documents' concatenated token ids, then the boundaries, the document ids (both Elias-Fano), and a
``FOOTER``. A boundary takes about 2 + log2(mean document length) bits instead of 64. A Parquet ``manifest`` in the same
folder lists each file's name and first token offset. Each task attempt writes to unique file names and only successful
attempts reach the manifest, so executor loss and speculative execution are safe.
"""

import struct
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.elias_fano import EliasFano
from tallyloom.llm.rows import doc_id, text
from tallyloom.llm.tokenizing import (
    PORTION_BYTES,
    TOKEN_ID,
    get_encoder,
    narrowest_id_type,
    broadcast_tokenizer,
)
from tallyloom.llm.workers import to_binary_array, map_batches, split_batches
from tallyloom.operators.ordered import add_preceding_aggregates
from tallyloom.sources.folders import Location
from tallyloom.sources.scratch import materialize, scratch_scope

MANIFEST = "manifest"
MANIFEST_SCHEMA = "file string, documents long, tokens long, first_token long"
MAGIC = b"TLEF0001"
# Byte sizes of the token id, boundary and document id sections; first document id; bytes per token id; MAGIC.
FOOTER = struct.Struct("<QQQqQ8s")
TOKENS_PER_FILE = 2**28
DOCUMENTS_PER_FILE = 2**18
TOKENS_PER_READ = 2**21


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    file_tokens: int = TOKENS_PER_FILE,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a shared ``folder`` in ascending ``doc_id`` order.

    ``tokenizer`` is the path to a ``tokenizers`` JSON file. The writer rolls over to a new file after reaching
    ``file_tokens``; documents never span files. Null or empty text is written as just ``end_id``. Null ids sort last,
    ties are broken by text hash, and duplicate rows are all written. Other columns are ignored, and empty input gives
    an empty manifest. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    target = Location(docs.sparkSession, folder)
    if (target / MANIFEST).exists():
        raise FileExistsError(f"{target.uri} already holds token files")
    target.make_folder()
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    files = map_batches(
        docs.select(doc_id(), text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys),
        _write_files,
        "task long, place long, file string, documents long, tokens long",
        folder=target.uri,
        tokenizer=broadcast_tokenizer(docs.sparkSession, tokenizer),
        end_id=end_id,
        file_tokens=file_tokens,
    )
    with scratch_scope():
        manifest = add_preceding_aggregates(
            materialize(files),
            [],
            ["task", "place"],
            sums={"first_token": F.col("tokens")},
        )
        manifest.drop("task", "place").hint("rebalance").write.parquet(
            (target / MANIFEST).uri
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens``, and ``ids`` as little-endian uint32."""
    source = Location(spark, folder)
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet((source / MANIFEST).uri)
    files = manifest.repartitionByRange(max(manifest.count(), 1), "first_token")
    return map_batches(
        files,
        _read_files,
        "doc_id long, start long, n_tokens long, ids binary",
        folder=source.uri,
    )


class TokenFile:
    """Random-access reader for one file's documents by position. Only its two indexes are held in memory."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(FOOTER.size, max(file.size() - FOOTER.size, 0))
        if not footer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        (
            token_bytes,
            boundary_bytes,
            doc_id_bytes,
            self._first_id,
            bytes_per_token,
            _,
        ) = FOOTER.unpack(footer)
        self._file = file
        self._id_type = np.dtype(f"<u{bytes_per_token}")
        self._names = EliasFano.from_bytes(
            file.read_at(doc_id_bytes, token_bytes + boundary_bytes)
        )
        self.boundaries = EliasFano.from_bytes(
            file.read_at(boundary_bytes, token_bytes)
        )

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def doc_ids(self) -> pa.Array:
        """Return the document ids in file order."""
        non_null_ids = (
            self._names.take(np.arange(self._names.count)).view(np.int64)
            + self._first_id
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
            ]
        )

    def read(self, start_index: int, count: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``count`` documents from ``start_index``, and their file-relative token offsets."""
        offsets = self.boundaries.take(
            np.arange(start_index, start_index + count + 1)
        ).astype(np.int64)
        start_byte, end_byte = (
            int(offset) * self._id_type.itemsize for offset in offsets[[0, -1]]
        )
        return (
            np.frombuffer(
                self._file.read_at(end_byte - start_byte, start_byte), self._id_type
            ),
            offsets,
        )


@contextmanager
def open_token_file(uri: str) -> Iterator[TokenFile]:
    """Open a token file listed in a manifest. Does not require a Spark session."""
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        yield TokenFile(file)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    chunks = split_batches(batches, PORTION_BYTES)
    for file_index, first_chunk in enumerate(chunks):
        encoder = get_encoder(tokenizer.value)
        id_type = max(encoder.id_type, narrowest_id_type(end_id))
        file_name = f"{partition_id:06d}-{file_index:04d}-{uuid4().hex}.tokens"
        boundaries = [[0]]
        doc_ids = []
        doc_count = 0
        filesystem, path = _resolve_filesystem(f"{folder}/{file_name}")
        with filesystem.open_output_stream(path) as file:
            for chunk in chain([first_chunk], chunks):
                token_ids, offsets = encoder.encode(chunk["text"], end_id)
                file.write(token_ids.astype(id_type))
                boundaries.append(boundaries[-1][-1] + offsets[1:])
                doc_ids.append(chunk["doc_id"].drop_null().to_numpy().copy())
                doc_count += len(chunk)
                if boundaries[-1][-1] >= file_tokens or doc_count >= DOCUMENTS_PER_FILE:
                    break
            file.write(
                _serialize_index(
                    np.concatenate(boundaries),
                    np.concatenate(doc_ids),
                    id_type.itemsize,
                )
            )
        entry = {
            "task": partition_id,
            "place": file_index,
            "file": file_name,
            "documents": doc_count,
            "tokens": boundaries[-1][-1],
        }
        yield pa.RecordBatch.from_pylist([entry])


def _serialize_index(
    boundaries: np.ndarray, doc_ids: np.ndarray, bytes_per_token: int
) -> bytes:
    first_id = int(doc_ids[0]) if len(doc_ids) else 0
    encoded = [
        EliasFano.encode(values).to_bytes()
        for values in (boundaries, (doc_ids - first_id).view(np.uint64))
    ]
    return b"".join(
        [
            *encoded,
            FOOTER.pack(
                boundaries[-1] * bytes_per_token,
                *map(len, encoded),
                first_id,
                bytes_per_token,
                MAGIC,
            ),
        ]
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_token_file(f"{folder}/{entry['file']}") as file:
            doc_ids = file.doc_ids()
            chunk_ids = (
                file.boundaries.take(np.arange(len(file))).astype(np.int64)
                // TOKENS_PER_READ
            )
            chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
            for start_index, count in zip(
                chunk_starts, np.diff(chunk_starts, append=len(file))
            ):
                token_ids, offsets = file.read(start_index, count)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.slice(start_index, count),
                        "start": entry["first_token"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            token_ids.astype(TOKEN_ID), offsets - offsets[0]
                        ).cast(pa.binary()),
                    }
                )
