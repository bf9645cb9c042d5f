"""Test feed ingestion and the guarantees of the table store and scratch storage."""

from datetime import date, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyloom.functions.flags import is_test_order
from tallyloom.functions.times import (
    truncate_to_hour,
    moment,
    truncate_to_month,
    whole_seconds_between,
)
from tallyloom.plans.lookups import lkp_products
from tallyloom.sources import store as store_module
from tallyloom.sources.raw import RawTables, SourceError
from tallyloom.sources.scratch import IterationCheckpointer, materialize, scratch_scope
from tallyloom.sources.store import TableStore
from tests.helpers import parse_ts, crash_on_commit, create_df, rows_of, write_feeds


@pytest.fixture
def store(spark, target):
    return TableStore(spark, target)


def create_key_value_df(spark, *rows):
    return create_df(spark, "key string, value long", rows)


def test_source_error_lists_all_missing_sources_and_columns(spark, tmp_path):
    spark.range(1).selectExpr("'P' AS product_id").write.parquet(
        str(tmp_path / "raw_products.parquet")
    )
    with pytest.raises(
        SourceError,
        match="raw_orders is missing.*raw_products lacks product_name, list_price_in",
    ):
        RawTables.of(spark, tmp_path).require(["orders", "products"])
    with pytest.raises(SourceError, match="lacks product_name"):
        lkp_products(spark, tmp_path)


def test_feeds_are_cast_to_their_declared_types(spark):
    input_df = create_df(
        spark,
        "note string, order_id long, merchant_id string, customer_id string, order_status string, is_test boolean,"
        " ordered_at string, paid_at string, loaded_at date",
        [
            (
                "extra",
                7,
                "M",
                "C",
                "pending",
                True,
                "2025-03-09T02:30:00",
                None,
                date(2025, 3, 10),
            )
        ],
    )
    assert rows_of(RawTables.of(spark, {"orders": input_df}).as_loaded("orders")) == [
        (
            "7",
            "M",
            "C",
            "pending",
            "true",
            parse_ts("2025-03-09 02:30"),
            None,
            parse_ts("2025-03-10"),
        )
    ]


def test_load_periods_cover_every_row_once(spark, messy, tmp_path):
    raw = RawTables.of(spark, messy)
    counts = [
        raw.loaded_between(*period).as_loaded("orders").count()
        for period in raw.load_periods(["orders"], 4)
    ]
    assert sum(counts) == raw.as_loaded("orders").count()
    assert all(counts)
    assert (
        len(RawTables.of(spark, write_feeds(tmp_path)).load_periods(["orders"], 2)) == 2
    )


def test_is_test_order_matches_only_case_insensitive_true(spark):
    flags_df = create_df(
        spark,
        "is_test string",
        [(flag,) for flag in (None, "", "1", "true ", "true\n", "true", "TrUe")],
    )
    assert rows_of(flags_df.filter(is_test_order())) == [("TrUe",), ("true",)]
    assert flags_df.filter(~is_test_order()).count() == 5


def test_time_arithmetic_ignores_daylight_saving_and_rounds_down(spark):
    timestamps_df = create_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(parse_ts("2025-03-09 02:30:00.5"), parse_ts("2025-03-09 01:30"))],
    )
    tz_aware_ts = parse_ts("2025-03-09 03:00").replace(
        tzinfo=timezone(timedelta(hours=1))
    )
    row = timestamps_df.select(
        truncate_to_hour("a"),
        truncate_to_month("a"),
        whole_seconds_between("a", "b"),
        moment(tz_aware_ts),
    ).first()
    assert tuple(row) == (
        parse_ts("2025-03-09 02:00"),
        date(2025, 3, 1),
        -3601,
        parse_ts("2025-03-09 02:00"),
    )


def test_upsert_replaces_or_deletes_all_rows_for_a_key(spark, store, target):
    store.publish(
        "t",
        create_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)),
    )
    with store.transaction() as txn:
        txn.upsert(
            "t",
            create_key_value_df(spark, ("a", 9), (None, 6)),
            "key",
            replacing=create_key_value_df(spark, ("a", 0), ("b", 0)),
        )
        txn.upsert("t", create_key_value_df(spark, ("d", 7), ("d", 8)), "key")
    expected = [(None, 6), ("a", 9), ("c", 4), ("d", 7), ("d", 8)]
    assert rows_of(TableStore(spark, target).read("t")) == expected
    assert rows_of(spark.sql(store.as_sql("t"))) == expected


def test_failed_transaction_leaves_tables_and_progress_unchanged(spark, store, target):
    store.publish("t", create_key_value_df(spark, ("a", 1)))
    with crash_on_commit(), store.transaction() as txn:
        txn.replace("t", create_key_value_df(spark, ("b", 2)))
        txn.replace("other", create_key_value_df(spark, ("b", 2)))
        txn.progress["step"] = 1
    for table_store in (store, TableStore(spark, target)):
        assert (
            rows_of(table_store.read("t")),
            table_store.has("other"),
            table_store.progress,
        ) == ([("a", 1)], False, {})


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, store):
    snapshot_df = store.publish("t", create_key_value_df(spark, ("a", 1)))
    store.publish("t", store.read("t").withColumn("value", F.col("value") + 1))
    assert (rows_of(snapshot_df), rows_of(store.read("t"))) == ([("a", 1)], [("a", 2)])
    (unused_dir,) = store.unused_folders()
    assert Path(unused_dir).name in snapshot_df.inputFiles()[0]


def test_rejects_commit_from_stale_writer(spark, store, target):
    TableStore(spark, target).publish("t", create_key_value_df(spark, ("a", 1)))
    with pytest.raises(FileExistsError):
        store.publish("t", create_key_value_df(spark, ("b", 2)))


def test_rejects_mismatched_schema_or_upsert_key(spark, store):
    with store.transaction() as txn:
        txn.upsert("t", create_key_value_df(spark, ("a", 1)), "key")
        with pytest.raises(ValueError, match="rebuild"):
            txn.append("t", create_df(spark, "key string, value string", [("a", "1")]))
        with pytest.raises(ValueError, match="upserted by key"):
            txn.upsert("t", create_key_value_df(spark, ("a", 1)), "value")


@pytest.mark.parametrize(
    "growth", [1000, 0], ids=["into the first part", "among the later parts"]
)
def test_compaction_preserves_rows_and_deletions(spark, store, monkeypatch, growth):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    monkeypatch.setattr(store_module, "PART_GROWTH", growth)
    store.publish("t", create_key_value_df(spark, *((key, 0) for key in "abcdefg")))
    with store.transaction() as txn:
        for step, deleted_key in enumerate("cdef", start=1):
            txn.upsert(
                "t",
                create_key_value_df(spark, ("ab"[step % 2], step)),
                "key",
                replacing=create_key_value_df(spark, (deleted_key, 0)),
            )
    assert rows_of(store.read("t")) == [("a", 4), ("b", 3), ("g", 0)]
    assert len({Path(file).parent for file in store.read("t").inputFiles()}) <= 3


def test_replace_partitions_preserves_other_partitions(spark, store):
    with store.transaction() as txn:
        txn.replace_partitions(
            "t", create_key_value_df(spark, ("a", 1), ("b", 2), ("c", 3)), F.col("key")
        )
        unaffected_files = {
            file for file in txn.read("t").inputFiles() if "part=c" in file
        }
        txn.replace_partitions(
            "t",
            create_key_value_df(spark, ("a", 9)),
            F.col("key"),
            replacing=["a", "b"],
        )
    assert rows_of(store.read("t")) == [("a", 9), ("c", 3)]
    assert unaffected_files < set(store.read("t").inputFiles())


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scratch_file = Path(
            materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists()
        assert str(scratch_file).startswith(spark.conf.get("spark.checkpoint.dir", "/"))
    assert not scratch_file.exists()
    assert outer_df.count() == 3


def test_checkpointer_and_scratch_scope_delete_obsolete_checkpoints(spark):
    def exists(uri: str) -> bool:
        return Path(uri.removeprefix("file://")).exists()

    with scratch_scope() as retain:
        checkpointer = IterationCheckpointer()
        first_df = checkpointer.materialize(spark.range(3))
        second_df = checkpointer.materialize(first_df.filter("id > 0"))
        assert [exists(df.inputFiles()[0]) for df in (first_df, second_df)] == [
            False,
            True,
        ]
        result_df = retain(second_df)
    assert not exists(second_df.inputFiles()[0])
    assert rows_of(result_df) == [(1,), (2,)]
