"""Parse whole CSV files (rows with the ``csv_drops`` schema) into validated records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.csv_fields import is_malformed, split_fields, split_lines
from tallyloom.sources.schemas import FEEDS, INTEGER, TIME
from tallyloom.sources.scratch import materialize

LINES_PER_CHUNK = 10_000
LINEAGE_COLUMNS = ("drop_id", "feed", "file_path", "line_no", "loaded_at")
BAD_VALUE_REASONS = {INTEGER: "bad_integer", TIME: "bad_time"}


def header_names() -> Column:
    """Return the column names in a file's header line."""
    return split_fields(split_lines(F.col("csv_text"), 2)[0])


def expected_header_names(feeds: Sequence[str]) -> Column:
    """Return the expected column names for a file's ``feed``, in schema order."""
    return F.coalesce(
        *(
            F.when(F.col("feed") == feed, F.lit(list(FEEDS[feed].columns)))
            for feed in feeds
        )
    )


def read_records(
    files: DataFrame, feeds: Sequence[str], require_key: bool = False
) -> DataFrame:
    """Parse the given feeds' files once, materializing one row per non-empty line after the header.

    Each record has the ``LINEAGE_COLUMNS`` and its ``values`` as strings in schema order. Invalid records also have a
    ``reject_reason`` and their ``record_text``. The reason is the first that applies of ``missing_column``,
    ``field_count``, ``bad_integer`` or ``bad_time``, and ``null_key`` if ``require_key`` is set. Lines are
    repartitioned in chunks before parsing, so a very large file does not cause a straggler task.
    """
    header = F.col("names")
    with_header = files.filter(F.col("feed").isin(*feeds)).withColumn(
        "names", header_names()
    )
    lines = with_header.withColumns(
        {
            "width": F.size(header),
            "positions": F.transform(
                expected_header_names(feeds),
                lambda name: F.array_position(header, name).cast("int"),
            ),
        }
    ).select(
        *(name for name in LINEAGE_COLUMNS if name != "line_no"),
        "width",
        "positions",
        F.posexplode(split_lines(F.col("csv_text"))).alias("offset", "line"),
    )
    parsed = (
        lines.filter((F.col("offset") > 0) & (F.col("line") != ""))
        .repartition("file_path", F.floor(F.col("offset") / LINES_PER_CHUNK))
        .withColumns(
            {
                "line_no": F.col("offset").cast("long") + 1,
                "fields": split_fields(F.col("line")),
            }
        )
        .withColumn("values", F.transform("positions", _field_at))
        .withColumn("reject_reason", _reject_reason(feeds, require_key))
    )
    record_text = F.when(F.col("reject_reason").isNotNull(), F.col("line")).alias(
        "record_text"
    )
    records = parsed.select(*LINEAGE_COLUMNS, "values", "reject_reason", record_text)
    return materialize(records, partition_by="feed" if len(feeds) > 1 else None)


def get_valid_records(records: DataFrame, feed: str) -> DataFrame:
    """Return a feed's valid records cast to its schema, with lineage columns."""
    columns = FEEDS[feed].columns.items()
    typed_columns = (
        F.get("values", index).try_cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(columns)
    )
    return records.filter(
        (F.col("feed") == feed) & F.col("reject_reason").isNull()
    ).select(*typed_columns, *LINEAGE_COLUMNS)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected records with their lineage columns, reject reason and raw text."""
    return records.filter(F.col("reject_reason").isNotNull()).select(
        *LINEAGE_COLUMNS, "reject_reason", "record_text"
    )


def _field_at(position: Column) -> Column:
    field = F.get("fields", position - 1)
    return F.when(field != "", field)


def _reject_reason(feeds: Sequence[str], require_key: bool) -> Column:
    reason = F.when(F.array_contains("positions", 0), "missing_column")
    reason = reason.when(F.size("fields") != F.col("width"), "field_count")
    for feed in feeds:
        for index, data_type in enumerate(FEEDS[feed].columns.values()):
            if data_type in BAD_VALUE_REASONS:
                is_invalid = (F.col("feed") == feed) & is_malformed(
                    F.get("values", index), data_type
                )
                reason = reason.when(is_invalid, BAD_VALUE_REASONS[data_type])
    return (
        reason.when(F.get("values", 0).isNull(), "null_key") if require_key else reason
    )
