"""Streaming ingestion of reseller line-item CSV files into the order line fact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.incremental.batches import DEFAULT_BATCHES, filter_new_rows
from tallyloom.ingest.drops import REJECTED_RECORDS_TABLE
from tallyloom.ingest.records import (
    get_valid_records,
    read_records,
    get_rejected_records,
)
from tallyloom.operators.dedupe import first_per_key
from tallyloom.plans.audit_columns import AUDIT_COLUMNS, add_audit_columns
from tallyloom.plans.line_fact import LINE_FACT, select_line_fact_columns
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.store import TableStore, Transaction
from tallyloom.streaming.runner import StreamJob


def _append_lines(run: Transaction, files: DataFrame) -> None:
    """Append the first valid record per line item, ignoring later duplicates and redelivered files."""
    records = read_records(files, ["line_items"], require_key=True)
    new_lines = filter_new_rows(
        get_valid_records(records, "line_items"), run, LINE_FACT, "line_item_id"
    )
    deduped_lines = first_per_key(
        new_lines, ["line_item_id"], ["loaded_at", "file_path", "line_no"]
    )
    run.append(
        LINE_FACT,
        add_audit_columns(select_line_fact_columns(deduped_lines, "file_path")),
    )
    run.append(
        REJECTED_RECORDS_TABLE,
        filter_new_rows(
            get_rejected_records(records), run, REJECTED_RECORDS_TABLE, "file_path"
        ),
    )


CSV_LINES_JOB = StreamJob(("csv_drops",), _append_lines)


def order_line_fact_csv_stream(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream reseller line-item files into the line fact, appending new lines and quarantining invalid records."""
    raw = RawTables.of(spark, source)
    line_files = raw.replacing(
        csv_drops=raw.as_loaded("csv_drops").filter(F.col("feed") == "line_items")
    )
    store = CSV_LINES_JOB.replay(line_files, TableStore(spark, target), batches)
    return store.read(LINE_FACT).drop(*AUDIT_COLUMNS)
