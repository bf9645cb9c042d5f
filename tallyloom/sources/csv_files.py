"""The project's CSV format: header row, LF line endings, doubled quotes, ISO 8601 timestamps and empty fields for nulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.sources.folders import Location
from tallyloom.sources.schemas import FEEDS, TIME, build_schema

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which the reader would then strip from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Gzip is not splittable, so limit the number of records per file.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 1_000_000,
}


def write_csv(df: DataFrame, feed: str, path: str, compress: bool = False) -> None:
    """Write a feed's source columns as CSV to a new folder. Timestamps include fractional seconds only if nonzero."""
    columns = [
        (
            F.translate(F.col(name).cast("string"), " ", "T").alias(name)
            if data_type == TIME
            else name
        )
        for name, data_type in FEEDS[feed].columns.items()
    ]
    df.select(columns).write.options(**(GZIP_OPTIONS if compress else {})).csv(
        path, lineSep="\n", emptyValue="", **CSV_OPTIONS
    )


def read_csv(spark: SparkSession, feed: str, path: str) -> DataFrame:
    """Read a CSV file or folder with the feed's schema, failing on a header mismatch or malformed record.

    Large files are split across tasks unless quoted fields contain line breaks. In that case record boundaries
    cannot be found from an arbitrary offset, so each file is read by a single task.
    """
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    use_multiline = Location(
        spark, path
    ).largest_file() <= max_partition_bytes or _has_quoted_line_break(spark, path)
    schema = build_schema(FEEDS[feed].columns)
    return spark.read.csv(
        path,
        schema,
        multiLine=use_multiline,
        enforceSchema=False,
        mode="FAILFAST",
        **CSV_OPTIONS,
    )


def _has_quoted_line_break(spark: SparkSession, path: str) -> bool:
    """Detect multiline fields. Embedded quotes are doubled, so an odd quote count means a line opens or closes one."""
    return (
        not spark.read.text(path)
        .filter(F.regexp_count("value", F.lit('"')) % 2 == 1)
        .isEmpty()
    )
