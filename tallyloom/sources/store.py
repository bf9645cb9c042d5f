"""Parquet table storage with atomic multi-table commits.

Plain Parquet has no ``MERGE``, and overwriting a folder breaks its readers, including the job doing the
overwrite. Each write therefore goes to a new folder (a *part*), and a transaction ends by creating a small commit
file that lists each table's parts and the job's progress. Upserts are merge-on-read: only changed keys are written,
and readers resolve each key from the latest part that contains it. Existing files are never overwritten or deleted.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.operators.bloom import bloom_size_in_words, sift
from tallyloom.operators.key_set import get_max_broadcast_bytes, get_max_filter_words
from tallyloom.sources.folders import Location
from tallyloom.sources.scratch import create_scratch_folder, scratch_scope

COMMITS = "_commits"
REPLACED = "_replaced"
PART_NAME = "[0-9a-f]" * 32
MAX_PARTS = 32
PART_GROWTH = 2


@dataclass
class _TableEntry:
    """A table's metadata in a commit file. ``parts`` maps labels to folders, oldest first."""

    schema: dict
    parts: dict[str, str] = field(default_factory=dict)
    key: str | None = None
    partitioned: bool = False
    writes: int = 0

    @property
    def columns(self) -> list[str]:
        return [column["name"] for column in self.schema["fields"]]

    @property
    def folders(self) -> list[str]:
        return list(self.parts.values())

    @property
    def overriding_folders(self) -> list[str]:
        return self.folders[1:] if self.key else []


class Snapshot:
    """A snapshot of a set of tables and the progress of the job that wrote them."""

    def __init__(
        self, root: Location, tables: dict[str, _TableEntry], progress: dict[str, Any]
    ):
        self.spark = root.spark
        self.root = root
        self.progress = progress
        self._tables = tables

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Read the table as of this snapshot. Later writes do not affect the returned DataFrame."""
        table = self._table(name)
        return (
            self._current(table, table.folders)
            .filter("NOT _deleted")
            .select(table.columns)
        )

    def columns(self, name: str) -> list[str]:
        """Return the table's column names."""
        return self._table(name).columns

    def partitions(self, name: str) -> list[str]:
        """Return a partitioned table's partition values, or an empty list if the table does not exist."""
        return list(self._tables[name].parts) if self.has(name) else []

    def as_sql(self, name: str) -> str:
        """Return the SQL equivalent of ``read``, for use in catalog views."""
        table = self._table(name)
        query = (
            f"SELECT {', '.join(table.columns)} FROM {self._relation(table.folders)}"
        )
        if table.overriding_folders:
            query += (
                f" LEFT ANTI JOIN (SELECT {table.key} AS _key, max(_write) AS _newest"
                f" FROM {self._relation(table.overriding_folders)} GROUP BY {table.key})"
                f" ON {self._is_overridden(table)}"
            )
        return f"{query} WHERE NOT _deleted"

    def _table(self, name: str) -> _TableEntry:
        if name not in self._tables:
            raise LookupError(f"no table {name} in {self.root.uri}")
        return self._tables[name]

    def _scan(self, table: _TableEntry, folders: list[str]) -> DataFrame:
        schema = (
            StructType.fromJson(table.schema)
            .add("_write", "integer")
            .add("_deleted", "boolean")
        )
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root.uri}/{folder}" for folder in folders)
        )

    def _current(self, table: _TableEntry, folders: list[str]) -> DataFrame:
        rows = self._scan(table, folders)
        if not table.overriding_folders:
            return rows
        changes = self._scan(table, table.overriding_folders)
        latest_writes = changes.groupBy(F.col(table.key).alias("_key")).agg(
            F.max("_write").alias("_newest")
        )
        is_overridden = F.expr(self._is_overridden(table))
        if not self._is_worth_sifting(table, folders):
            return rows.join(latest_writes, is_overridden, "left_anti")
        num_words = bloom_size_in_words(
            changes.count(), get_max_filter_words(self.spark)
        )
        candidate_df, unchanged_df = sift(
            self._scan(table, folders[:1]), changes.select(table.key), num_words
        )
        # Use a left join and null check, because the optimizer would push an anti join below the Bloom filter.
        joined_df = candidate_df.unionByName(changes).join(
            latest_writes, is_overridden, "left"
        )
        return unchanged_df.unionByName(
            joined_df.filter(F.isnull("_newest")).drop(*latest_writes.columns)
        )

    def _is_worth_sifting(self, table: _TableEntry, folders: list[str]) -> bool:
        """Return whether to use a Bloom filter: the changes are too large to broadcast, so a join would shuffle the larger base part."""
        base_bytes = (self.root / folders[0]).size()
        max_broadcast_bytes = get_max_broadcast_bytes(self.spark)
        if folders != table.folders or base_bytes <= max_broadcast_bytes:
            return False
        return (
            max_broadcast_bytes
            < sum((self.root / folder).size() for folder in table.overriding_folders)
            < base_bytes
        )

    def _relation(self, folders: list[str]) -> str:
        scans = " UNION ALL ".join(
            f"SELECT * FROM parquet.`{self.root.uri}/{folder}`" for folder in folders
        )
        return f"({scans})"

    @staticmethod
    def _is_overridden(table: _TableEntry) -> str:
        return f"{table.key} <=> _key AND _write < _newest"


class Transaction(Snapshot):
    """A set of writes, visible immediately within the transaction and to other readers only after commit."""

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the written rows."""
        self._tables[name] = _TableEntry(rows.schema.jsonValue())
        return self.append(name, rows)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table and return the written rows."""
        table = self._table_for(name, rows)
        return self._add(name, table, rows.withColumn("_deleted", F.lit(False)))

    def upsert(
        self, name: str, rows: DataFrame, key: str, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows with the same ``key``, and return the written rows.

        Keys need not be unique. Keys present in ``replacing`` but not in ``rows`` are deleted.
        """
        table = self._table_for(name, rows)
        if table.key not in (None, key):
            raise ValueError(f"{name} is upserted by {table.key}, not by {key}")
        table.key = key
        changes = rows.withColumn("_deleted", F.lit(False))
        if replacing is not None:
            tombstones = replacing.select(key, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self._add(name, table, changes)

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_expr: Column,
        replacing: Iterable[str] | None = None,
    ) -> None:
        """Replace whole partitions of a table without rewriting the others.

        ``partition_expr`` gives each row's partition value, using only letters, digits and dashes. The partitions
        in ``replacing`` (all by default) are dropped first, so any that receive no new rows are removed.
        """
        table = self._table_for(name, rows)
        table.partitioned = True
        for stale_partition in list(table.parts) if replacing is None else replacing:
            table.parts.pop(stale_partition, None)
        output_df = rows.withColumns(
            {"_write": F.lit(0), "_deleted": F.lit(False), "part": partition_expr}
        )
        folder = self.new_folder(name)
        output_df.hint("rebalance", "part").write.parquet(
            f"{self.root.uri}/{folder}", partitionBy="part"
        )
        for partition_folder in (self.root / folder).names("part=*"):
            table.parts[partition_folder.removeprefix("part=")] = (
                f"{folder}/{partition_folder}"
            )

    @staticmethod
    def new_folder(name: str) -> str:
        """Return a unique folder path, relative to the root, that cannot collide with an earlier attempt."""
        return f"{name}/{uuid4().hex}"

    def _table_for(self, name: str, rows: DataFrame) -> _TableEntry:
        table = self._tables.setdefault(name, _TableEntry(rows.schema.jsonValue()))
        stored_dtypes = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(table.schema)
        }
        if stored_dtypes != dict(rows.dtypes):
            raise ValueError(
                f"{name} holds {stored_dtypes}, not {dict(rows.dtypes)}; rebuild it"
            )
        return table

    def _add(self, name: str, table: _TableEntry, rows: DataFrame) -> DataFrame:
        folder = self._write(name, table, rows)
        if len(table.parts) > MAX_PARTS and not table.partitioned:
            self._compact(name, table)
        return self._scan(table, [folder]).filter("NOT _deleted").select(table.columns)

    def _write(self, name: str, table: _TableEntry, rows: DataFrame) -> str:
        folder = self.new_folder(name)
        table.writes += 1
        if table.key:
            rows = rows.sortWithinPartitions(table.key)
        versioned_df = rows.select(
            *table.columns, F.lit(table.writes).alias("_write"), "_deleted"
        )
        versioned_df.write.parquet(f"{self.root.uri}/{folder}")
        table.parts[str(table.writes)] = folder
        return folder

    def _compact(self, name: str, table: _TableEntry) -> None:
        """Compact the newer half of the parts into one, including preceding parts that are not much larger.

        Part sizes grow geometrically with age, so each row is rewritten only a logarithmic number of times.
        """
        folders = table.folders
        sizes = [(self.root / folder).size() for folder in folders]
        num_retained = MAX_PARTS // 2
        while num_retained and sizes[num_retained - 1] <= PART_GROWTH * sum(
            sizes[num_retained:]
        ):
            num_retained -= 1
        rows = self._current(table, folders[num_retained:])
        table.parts = dict(list(table.parts.items())[:num_retained])
        self._write(name, table, rows if num_retained else rows.filter("NOT _deleted"))


class TableStore(Snapshot):
    """The tables in a folder as of its latest commit. Supports only one writer per folder at a time.

    If no folder is given, tables are stored in shared scratch space until the application exits.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        root = Location(spark, folder) if folder else create_scratch_folder(spark)
        latest_commit_file = (root / COMMITS).last_name("*.json")
        commit = (
            json.loads((root / COMMITS / latest_commit_file).read_text())
            if latest_commit_file
            else {}
        )
        tables = {
            name: _TableEntry(**entry)
            for name, entry in commit.get("tables", {}).items()
        }
        super().__init__(root, tables, commit.get("progress", {}))
        self.version = (
            int(latest_commit_file.removesuffix(".json")) if latest_commit_file else 0
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction and commit its writes atomically if the block exits without an error."""
        txn = Transaction(self.root, deepcopy(self._tables), deepcopy(self.progress))
        with scratch_scope():
            yield txn
        if (txn._tables, txn.progress) != (self._tables, self.progress):
            tables = {name: asdict(table) for name, table in txn._tables.items()}
            commit_file = self.root / f"{COMMITS}/{self.version + 1:012d}.json"
            commit_file.create(
                json.dumps({"tables": tables, "progress": txn.progress}).encode()
            )
            self._tables, self.progress, self.version = (
                txn._tables,
                txn.progress,
                self.version + 1,
            )

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace one table in its own transaction and return the written rows."""
        with self.transaction() as txn:
            return txn.replace(name, rows)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by failed runs or by replaced tables, models and exports, for retention cleanup."""
        references_json = json.dumps(
            [[table.folders for table in self._tables.values()], self.progress]
        )
        parts = (
            f"{name}/{part}"
            for name in self.root.names("*")
            for part in (self.root / name).names(PART_NAME)
        )
        return [
            f"{self.root.uri}/{part}" for part in parts if part not in references_json
        ]
