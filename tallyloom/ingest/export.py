"""Export the nine raw tables as CSV, and load them from an export folder."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.money import total
from tallyloom.functions.times import moment, utc_now
from tallyloom.operators.joins import union_all
from tallyloom.quality.checks import Check, enforce_checks
from tallyloom.session import run_concurrently
from tallyloom.sources.csv_files import read_csv, write_csv
from tallyloom.sources.folders import Location, TemporaryFolder
from tallyloom.sources.raw import RawTables, Source, SourceError
from tallyloom.sources.schemas import FEEDS, RAW_FEEDS, TEXT
from tallyloom.sources.store import REPLACED, TableStore


def export_raw_tables(raw: RawTables, folder: Location, compress: bool = False) -> None:
    """Write each raw table to ``<folder>/<feed>.csv``, the layout that ``load_csv_folder`` expects.

    All nine tables are staged and must pass a round-trip check before they are renamed into place, one at a time.
    A run that fails between renames is safe to retry. Nothing is deleted: previous exports are moved to a hidden
    folder listed by ``TableStore.unused_folders``. If ``compress`` is set, each feed's files are gzipped.
    """
    raw.require(RAW_FEEDS)
    staging_dir = TemporaryFolder(folder)
    backup_dir = folder / f"{REPLACED}/{uuid4().hex}"
    staging_paths = get_csv_locations(staging_dir)
    backup_paths = get_csv_locations(backup_dir)

    def export_feed(feed: str) -> Check:
        write_csv(raw.as_loaded(feed), feed, staging_paths[feed].uri, compress)
        return _reads_back_intact(
            feed,
            raw.as_loaded(feed),
            read_csv(raw.spark, feed, staging_paths[feed].uri),
        )

    try:
        enforce_checks(run_concurrently(raw.spark, export_feed, RAW_FEEDS))
        for feed, target_path in get_csv_locations(folder).items():
            if target_path.exists():
                target_path.move_to(backup_paths[feed])
            staging_paths[feed].move_to(target_path)
    finally:
        staging_dir.release()


def get_csv_locations(folder: Location) -> dict[str, Location]:
    """Return the CSV location of each feed in an export folder."""
    return {feed: folder / f"{feed}.csv" for feed in RAW_FEEDS}


def raw_csv_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the raw tables and profile each exported column: row, null, distinct value and character counts."""
    folder = TableStore(spark, target).root
    export_raw_tables(RawTables.of(spark, source), folder)
    unpivoted = union_all(
        _unpivot_columns(read_csv(spark, feed, path.uri), feed)
        for feed, path in get_csv_locations(folder).items()
    )
    return (
        union_all(
            [
                unpivoted.groupBy("feed", "column_name", "value").count(),
                _declared_columns(spark),
            ]
        )
        .groupBy("feed", "column_name")
        .agg(
            total("count").alias("row_count"),
            total("count", where=F.col("value").isNull()).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.when(
                F.bool_or("is_text"), total(F.length("value") * F.col("count"))
            ).alias("total_chars"),
        )
    )


def load_csv_folder(store: TableStore, folder: str) -> None:
    """Replace the nine raw tables with a folder's ``<feed>.csv`` files, or raise an error listing all missing files."""
    paths = get_csv_locations(Location(store.spark, folder))
    missing = [path.uri for path in paths.values() if not path.exists()]
    if missing:
        raise SourceError(f"missing files: {', '.join(missing)}")
    loaded_at = moment(utc_now())
    with store.transaction() as txn:

        def load_feed(feed: str) -> None:
            df = read_csv(txn.spark, feed, paths[feed].uri)
            txn.replace(FEEDS[feed].table, df.withColumn("loaded_at", loaded_at))

        run_concurrently(txn.spark, load_feed, RAW_FEEDS)


def _declared_columns(spark: SparkSession) -> DataFrame:
    """Return one row per schema column, so that the columns of empty tables are profiled too."""
    rows = (
        f"('{feed}', '{name}', {data_type == TEXT})"
        for feed in RAW_FEEDS
        for name, data_type in FEEDS[feed].columns.items()
    )
    return spark.sql(
        f"VALUES {', '.join(rows)} AS declared(feed, column_name, is_text)"
    )


def _unpivot_columns(df: DataFrame, feed: str) -> DataFrame:
    string_df = df.select(
        F.lit(feed).alias("feed"), *(F.col(name).cast("string") for name in df.columns)
    )
    return string_df.unpivot("feed", df.columns, "column_name", "value")


def _reads_back_intact(
    feed: str, source_df: DataFrame, exported_df: DataFrame
) -> Check:
    """Build a round-trip check comparing sums of row hashes. Duplicates count; nulls and empty strings are equal."""
    row_hash = F.xxhash64(
        *(
            F.coalesce(F.col(name).cast("string"), F.lit(""))
            for name in FEEDS[feed].columns
        )
    )
    signed_hashes = [
        df.select((row_hash.cast("decimal(20,0)") * sign).alias("digest"))
        for df, sign in ((source_df, 1), (exported_df, -1))
    ]
    checksum_diff = union_all(signed_hashes).agg(F.sum("digest").alias("balance"))
    return Check(
        f"{feed}_reads_back_intact", checksum_diff.filter(F.col("balance") != 0)
    )
