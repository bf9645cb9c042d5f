"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas."""

from collections.abc import Iterator
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.rows import doc_id, text
from tallyloom.llm.tokenizing import PORTION_BYTES, get_encoder, broadcast_tokenizer
from tallyloom.llm.workers import map_batches, split_batches
from tallyloom.operators.dedupe import last_per_key
from tallyloom.operators.joins import union_all
from tallyloom.operators.key_set import KeySet
from tallyloom.sources.scratch import materialize
from tallyloom.sources.store import Snapshot, TableStore

GROUP = ("source", "lang", "tokenizer")
ENTRY_KEY = ["doc_id", "tokenizer"]
TABLE_SCHEMAS = {
    "counts": "doc_id long, source string, lang string, tokens long, tokenizer string",
    "totals": "source string, lang string, tokenizer string, documents long, tokens long",
    "batches": "batch_id string",
}


def tokenizer_version(path: str) -> str:
    """Return the file stem and a SHA-256 prefix of its contents, so a modified tokenizer gets separate totals."""
    return f"{Path(path).stem}@{sha256(Path(path).read_bytes()).hexdigest()[:12]}"


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``lang``, ``tokens`` (0 without text) and ``tokenizer`` version."""
    counts = map_batches(
        docs.select(
            doc_id(),
            F.col("source").cast("string"),
            F.col("lang").cast("string"),
            text(),
        ),
        _count_partition_tokens,
        "doc_id long, source string, lang string, tokens long",
        tokenizer=broadcast_tokenizer(docs.sparkSession, tokenizer),
    )
    return counts.withColumn("tokenizer", F.lit(tokenizer_version(tokenizer)))


class TokenLedger:
    """Stores the latest token counts per document, and their totals, in a shared folder.

    If no folder is given, the data lasts only until the application ends.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._store = TableStore(spark, folder)

    def totals(self) -> DataFrame:
        """Return the ``documents`` and ``tokens`` totals per source, language and tokenizer.

        Nulls form their own group. Groups with no remaining documents are dropped.
        """
        return _read_or_empty(self._store, "totals")

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch atomically. If ``batch_id`` is already committed, do nothing and return False.

        ``counts`` has the schema returned by ``count_tokens``. Rows are upserted by document id and tokenizer, also
        updating source and language. For duplicate keys, the largest count is kept. Rows with a null id are all
        counted and can never be updated. The ``doc_id`` values in ``deleted`` are removed for all tokenizers,
        including entries in this batch; unknown ids have no effect. Other columns are ignored. An empty batch
        only records its id.

        Totals are updated by subtracting old entries and adding new ones; unaffected documents are not re-aggregated.
        """
        if (
            not _read_or_empty(self._store, "batches")
            .filter(F.col("batch_id") == batch_id)
            .isEmpty()
        ):
            return False
        with self._store.transaction() as txn:
            stored_counts = _read_or_empty(txn, "counts")
            counts = materialize(
                (stored_counts.limit(0) if counts is None else counts).to(
                    stored_counts.schema
                )
            )
            deleted_keys = KeySet.of(
                "doc_id",
                (stored_counts.limit(0) if deleted is None else deleted).select(
                    doc_id()
                ),
            )
            affected_keys = KeySet.of("doc_id", counts, deleted_keys.ids)
            old_entries = materialize(affected_keys.rows_of(stored_counts))
            upserts = last_per_key(
                counts.filter(F.col("doc_id").isNotNull()), ENTRY_KEY, ["tokens"]
            )
            new_entries = deleted_keys.other_rows_of(
                upserts.unionByName(old_entries.join(upserts, ENTRY_KEY, "left_anti"))
            )
            new_entries = txn.upsert(
                "counts", new_entries, "doc_id", replacing=deleted_keys.ids
            )

            deltas = [
                _to_signed_deltas(old_entries, -1),
                _to_signed_deltas(new_entries, 1),
                _to_signed_deltas(counts.filter(F.col("doc_id").isNull()), 1),
            ]
            totals = union_all([_read_or_empty(txn, "totals"), *deltas]).groupBy(*GROUP)
            totals = totals.agg(
                F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
            )
            txn.replace("totals", totals.filter("documents != 0"))
            txn.append(
                "batches",
                txn.spark.range(0, 1, 1, 1).select(F.lit(batch_id).alias("batch_id")),
            )
        return True


def _read_or_empty(snapshot: Snapshot, table_name: str) -> DataFrame:
    if snapshot.has(table_name):
        return snapshot.read(table_name)
    return snapshot.spark.createDataFrame([], TABLE_SCHEMAS[table_name]).limit(0)


def _to_signed_deltas(entries: DataFrame, sign: int) -> DataFrame:
    return entries.select(
        *GROUP, F.lit(sign).alias("documents"), (sign * F.col("tokens")).alias("tokens")
    )


def _count_partition_tokens(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, PORTION_BYTES):
        _, offsets = get_encoder(tokenizer.value).encode(chunk["text"])
        yield chunk.drop_columns("text").append_column(
            "tokens", pa.array(np.diff(offsets))
        )
