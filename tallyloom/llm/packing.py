"""Pack documents into training sequences with the Harmonic bin packing algorithm (Lee and Lee, 1985).

A piece is in size class k if a sequence can hold k pieces of its length but not k + 1. A class k sequence holds exactly
k pieces. Classes are packed independently with one open sequence each, so every task packs its partition while
tokenizing it, in constant memory and without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.rows import doc_id, text
from tallyloom.llm.tokenizing import (
    PORTION_BYTES,
    TOKEN_ID,
    get_encoder,
    broadcast_tokenizer,
)
from tallyloom.llm.workers import BATCH_BYTES, map_batches, split_batches

PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
SEQUENCES_PER_TASK = 2**32
TOKENS_PER_BATCH = BATCH_BYTES // TOKEN_ID.itemsize


class Piece(NamedTuple):
    """A contiguous span of a document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split after ``length`` tokens. The head is copied so that it does not keep the whole batch in memory."""
        head = self._replace(ids=self.ids[:length].copy())
        return head, self._replace(
            start=self.start + len(head.ids), ids=self.ids[length:]
        )


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs tokenized documents into fixed-capacity sequences by size class.

    Attributes:
        capacity: Maximum tokens per sequence.
        classes: Number of size classes. Pieces too short for any class are concatenated and split at sequence
            boundaries. So are pieces left in open sequences when a task ends, leaving one partial sequence per task.
        max_slack: Maximum unused tokens per slot. A piece that would leave more is split to fill a slot of the next
            class exactly, and the remainder is packed separately. Higher values mean fewer splits but more padding.
            At half the capacity or above, only documents longer than a sequence are split to fit.
    """

    capacity: int = 4096
    classes: int = 64
    max_slack: int = 48

    def __post_init__(self):
        if self.capacity < 1 or self.classes < 1 or self.max_slack < 0:
            raise ValueError(
                "capacity and classes must be positive, and max_slack cannot be negative"
            )

    def fit(self, length: int) -> int:
        """Return the size of the next piece for a document with ``length`` tokens remaining."""
        if length >= self.capacity:
            return self.capacity
        size_class = self.capacity // length
        fits_without_split = (
            size_class > self.classes
            or self.capacity // size_class - length <= self.max_slack
        )
        return length if fits_without_split else self.capacity // (size_class + 1)

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield each sequence as a list of pieces as soon as it is complete."""
        open_bins: dict[int, list[Piece]] = defaultdict(list)
        buffer, remaining_capacity = [], self.capacity

        def append_to_buffer(piece: Piece) -> Iterator[list[Piece]]:
            nonlocal buffer, remaining_capacity
            while len(piece.ids):
                head, piece = piece.cut(remaining_capacity)
                buffer.append(head)
                remaining_capacity -= len(head.ids)
                if not remaining_capacity:
                    yield buffer
                    buffer, remaining_capacity = [], self.capacity

        for remainder in documents:
            while len(remainder.ids):
                piece, remainder = remainder.cut(self.fit(len(remainder.ids)))
                size_class = self.capacity // len(piece.ids)
                if size_class > self.classes:
                    yield from append_to_buffer(piece)
                    continue
                open_bins[size_class].append(piece)
                if len(open_bins[size_class]) == size_class:
                    yield open_bins.pop(size_class)
        for piece in chain.from_iterable(open_bins.values()):
            yield from append_to_buffer(piece)
        if buffer:
            yield buffer


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    packer: HarmonicPacker = HarmonicPacker(),
) -> DataFrame:
    """Return one row per sequence: a unique ``sequence_id``, unpadded ``ids`` as little-endian uint32, and ``pieces``.

    Each document is encoded with ``tokenizer`` (the path to a ``tokenizers`` JSON file) and terminated with ``end_id``.
    A piece records its ``doc_id``, ``start``, ``length``, the document's token count (``doc_tokens``) and its ``offset``
    in the sequence. Every token belongs to exactly one piece. Null and empty texts encode to just ``end_id``. All rows
    are packed, including duplicate rows and those with null or duplicate ids. Other columns are ignored; empty input
    gives empty output.
    """
    # Sort deterministically so that a retried task produces the same sequences as the failed attempt.
    texts = docs.select(doc_id(), text()).sortWithinPartitions(
        "doc_id", F.xxhash64("text")
    )
    piece_schema = ", ".join(f"{name}: long" for name in PIECE_FIELDS)
    return map_batches(
        texts,
        _pack_partition,
        f"sequence_id long, ids binary, pieces array<struct<{piece_schema}>>",
        tokenizer=broadcast_tokenizer(docs.sparkSession, tokenizer),
        end_id=end_id,
        packer=packer,
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    end_id: int,
    packer: HarmonicPacker,
) -> Iterator[pa.RecordBatch]:
    def tokenize_documents() -> Iterator[Piece]:
        for chunk in split_batches(batches, PORTION_BYTES):
            ids, doc_offsets = get_encoder(tokenizer.value).encode(
                chunk["text"], end_id
            )
            for document_id, token_ids in zip(
                chunk["doc_id"].to_pylist(), np.split(ids, doc_offsets[1:-1])
            ):
                yield Piece(document_id, len(token_ids), 0, token_ids)

    def to_piece_records(pieces: list[Piece]) -> list[tuple]:
        offsets = np.cumsum([0, *(len(piece.ids) for piece in pieces)]).tolist()
        return [
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            for piece, offset in zip(pieces, offsets)
        ]

    pieces_type = pa.list_(pa.struct(dict.fromkeys(PIECE_FIELDS, pa.int64())))
    sequences = enumerate(
        packer.pack(tokenize_documents()),
        TaskContext.get().partitionId() * SEQUENCES_PER_TASK,
    )
    while sequence_batch := dict(
        islice(sequences, -(-TOKENS_PER_BATCH // packer.capacity))
    ):
        yield pa.record_batch(
            {
                "sequence_id": pa.array(list(sequence_batch), pa.int64()),
                "ids": pa.array(
                    [
                        b"".join(piece.ids for piece in pieces)
                        for pieces in sequence_batch.values()
                    ]
                ),
                "pieces": pa.array(
                    map(to_piece_records, sequence_batch.values()), pieces_type
                ),
            }
        )
