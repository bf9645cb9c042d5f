"""Test that jobs keep shuffle volume, write volume and task size low."""

import gzip
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyloom.incremental.corrected_orders import order_fact_snapshot_diff
from tallyloom.incremental.net_fact import order_line_net_fact_incremental
from tallyloom.incremental.order_fact import refresh_order_fact
from tallyloom.incremental.plain_sql import ORDER_LINE_NET_FACT_INCREMENTAL
from tallyloom.operators.key_set import BROADCAST_BYTES_SETTING, KeySet
from tallyloom.operators.task_size import TASK_ROWS_SETTING
from tallyloom.plans.line_fact import line_fact_rows
from tallyloom.plans.order_fact import ORDER_FACT
from tallyloom.quality.business_rules import (
    dq_refund_lines,
    dq_status_consistency,
    dq_unshippable_orders,
)
from tallyloom.quality.keys import dq_duplicate_keys
from tallyloom.quality.plain_sql import DQ_DUPLICATE_KEYS
from tallyloom.reporting.close import MOVEMENTS
from tallyloom.reporting.plain_sql import REVENUE_RECONCILIATION_AS_IS
from tallyloom.reporting.reconciliation import revenue_reconciliation_as_is
from tallyloom.reporting.restated_close import restated_close_by_product_and_tier
from tallyloom.sources.raw import RawTables
from tallyloom.sources.store import TableStore
from tallyloom.streaming.memory import deduplicate_batch
from tallyloom.warehouse.build import Warehouse
from tallyloom.warehouse.jobs import warehouse_setup_from_export
from tests.helpers import assert_matches_sql, parse_ts, rows_of, table, write_feeds

ORDERS, LATE = 2000, 100


@pytest.fixture(scope="module")
def history(tmp_path_factory) -> str:
    """Write synthetic orders with one shipped line each. Every 20th arrives late, and a correction deletes its line."""
    base_ts = parse_ts("2025-06-01")
    late_ts = parse_ts("2026-02-01")
    loads = [
        (f"{i:04}", base_ts if i % (ORDERS // LATE) else late_ts) for i in range(ORDERS)
    ]
    return write_feeds(
        tmp_path_factory.mktemp("history"),
        orders=table(
            "order_id ordered_at loaded_at",
            *((f"O{n}", base_ts, loaded_at) for n, loaded_at in loads),
        ),
        line_items=table(
            "line_item_id order_id quantity unit_price_in_cents loaded_at",
            *((f"L{n}", f"O{n}", 1, 10, loaded_at) for n, loaded_at in loads),
        ),
        shipments=table(
            "shipment_id order_id shipped_at loaded_at",
            *((f"S{n}", f"O{n}", base_ts, loaded_at) for n, loaded_at in loads),
        ),
        shipment_line_items=table(
            "shipment_line_item_id shipment_id line_item_id quantity_shipped loaded_at",
            *((f"C{n}", f"S{n}", f"L{n}", 1, loaded_at) for n, loaded_at in loads),
        ),
        order_changes=table(
            "change_id entity row_id op",
            *(
                (int(n), "line", f"L{n}", "delete")
                for n, loaded_at in loads
                if loaded_at == late_ts
            ),
        ),
    )


def collect_shuffle_exchanges(df) -> list:
    """Execute a DataFrame and return the shuffle exchanges in its final physical plan."""

    def find_exchanges(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            yield node
        if node_type.endswith("QueryStageExec"):
            yield from find_exchanges(node.plan())
        if node_type == "AdaptiveSparkPlanExec":
            yield from find_exchanges(node.executedPlan())
        for i in range(node.children().size()):
            yield from find_exchanges(node.children().apply(i))

    df.collect()
    return list(find_exchanges(df._jdf.queryExecution().executedPlan()))


def count_shuffled_values(df) -> Counter:
    """Execute a DataFrame and return the number of shuffled values per column."""
    counts = Counter()
    for exchange in collect_shuffle_exchanges(df):
        records_written = exchange.metrics().apply("shuffleRecordsWritten").value()
        counts.update(dict.fromkeys(exchange.schema().fieldNames(), records_written))
    return counts


def intercept_parquet_writes(callback):
    """Return a context manager that passes each DataFrame to ``callback`` before it is written as Parquet."""
    original_write = DataFrameWriter.parquet

    def write_with_callback(writer, *args, **kwargs):
        callback(writer._df)
        original_write(writer, *args, **kwargs)

    return patch.object(DataFrameWriter, "parquet", write_with_callback)


@contextmanager
def shuffles():
    """Accumulate ``count_shuffled_values`` over all Parquet writes in the block."""
    counts = Counter()
    with intercept_parquet_writes(lambda df: counts.update(count_shuffled_values(df))):
        yield counts


def test_batch_deduplication_shuffles_full_rows_only_once(
    spark, history, target, large_data_plans, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    batch_df = (
        RawTables.of(spark, history)
        .as_loaded("line_items")
        .withColumn("stream", F.lit("line_items"))
    )
    with TableStore(spark, target).transaction() as txn:
        deduplicate_batch(txn, batch_df.filter("order_id < 'O0010'"), ["line_items"])
        with shuffles() as shuffle_counts:
            deduplicated_df = deduplicate_batch(
                txn, batch_df, ["line_items"]
            ).as_loaded("line_items")
        assert deduplicated_df.count() == ORDERS - 10
    assert shuffle_counts["quantity"] == ORDERS


def test_earlier_and_restated_closes_share_one_pass_over_shipments(spark, history):
    with shuffles() as shuffle_counts:
        close_df = restated_close_by_product_and_tier(spark, history)
    assert rows_of(close_df, "earlier_shipped_cents shipped_cents") == [
        (10 * ORDERS, 10 * (ORDERS - LATE))
    ]
    assert shuffle_counts["quantity_shipped"] == 3 * ORDERS


def test_earlier_close_includes_only_rows_loaded_before_cutoff(spark, sample):
    def get_movements(df, prefix):
        columns = [prefix + name for name in MOVEMENTS]
        nonzero_df = df.filter(" OR ".join(f"{name} != 0" for name in columns))
        return rows_of(
            nonzero_df.select("close_month", "product_id", "tier_at_order", *columns)
        )

    raw = RawTables.of(spark, sample)
    closed_at = parse_ts("2025-09-01")
    close_df = restated_close_by_product_and_tier(spark, raw, closed_at=closed_at)
    as_of_df, current_df = (
        restated_close_by_product_and_tier(spark, view)
        for view in (raw.loaded_before(closed_at), raw)
    )
    assert (
        get_movements(close_df, "earlier_")
        == get_movements(as_of_df, "earlier_")
        != get_movements(current_df, "earlier_")
    )
    assert get_movements(close_df, "") == get_movements(current_df, "")


@pytest.fixture
def sifted_keys(settings):
    """Set a broadcast limit that fits a Bloom filter of the late order IDs, but not the IDs themselves."""
    settings(
        {BROADCAST_BYTES_SETTING: "2048", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.mark.parametrize(
    ("pick", "rows"), [(KeySet.rows_of, LATE), (KeySet.other_rows_of, ORDERS - LATE)]
)
def test_key_set_over_broadcast_limit_avoids_shuffling_unmatched_rows(
    spark, history, sifted_keys, pick, rows
):
    lines_df = RawTables.of(spark, history).as_loaded("line_items")
    filtered_df = pick(
        KeySet.of("line_item_id", lines_df.filter("year(loaded_at) = 2026")), lines_df
    )
    assert filtered_df.count() == rows
    assert count_shuffled_values(filtered_df)["quantity"] < 2 * LATE


def test_reading_upserted_table_avoids_full_shuffle(spark, target, sifted_keys):
    base_df = spark.range(5000).select(
        F.nullif("id", F.lit(0)).alias("key"), F.md5(F.bin("id")).alias("value")
    )
    store = TableStore(spark, target)
    with store.transaction() as txn:
        txn.replace("rows", base_df)
        txn.upsert(
            "rows",
            base_df.filter("key % 50 = 1 OR key IS NULL").withColumn(
                "value", F.lit("second")
            ),
            "key",
        )
        updates_df = base_df.filter("key % 100 = 1").withColumn("value", F.lit("third"))
        txn.upsert(
            "rows", updates_df, "key", replacing=base_df.filter("key % 100 IN (1, 2)")
        )
    value_counts = Counter(row.value for row in store.read("rows").collect())
    assert (value_counts["second"], value_counts["third"], value_counts.total()) == (
        51,
        50,
        4950,
    )
    assert count_shuffled_values(store.read("rows"))["value"] < 500


def test_net_fact_matches_sql_with_bloom_filtered_keys(spark, sample, sifted_keys):
    assert_matches_sql(
        order_line_net_fact_incremental(spark, sample),
        sample,
        ORDER_LINE_NET_FACT_INCREMENTAL,
    )


def test_refresh_shuffles_only_rows_of_affected_orders(
    spark, history, target, sifted_keys
):
    raw = RawTables.of(spark, history)
    store = TableStore(spark, target)
    refresh_order_fact(store, raw, parse_ts("2026-01-01"), parse_ts("2026-01-01"))
    with shuffles() as shuffle_counts:
        refresh_order_fact(store, raw, parse_ts("2026-03-01"))
    assert (
        shuffle_counts["line_item_id"] < 2 * LATE
        and shuffle_counts["shipment_line_item_id"] < 2 * LATE
    )
    assert (
        rows_of(store.read(ORDER_FACT), "line_count quantity_shipped revenue_cents")
        == [(1, 1, 10)] * ORDERS
    )


def test_snapshot_diff_shuffles_only_lines_of_corrected_orders(
    spark, history, sifted_keys
):
    diff_df = order_fact_snapshot_diff(spark, history)
    assert (
        rows_of(diff_df, "changed_columns old_cents new_cents")
        == [("revenue", 10, 0)] * LATE
    )
    assert count_shuffled_values(diff_df)["line_item_id"] < 3 * LATE


def test_warehouse_seed_export_is_gzipped_csv(spark, history, target):
    report_df = warehouse_setup_from_export(spark, history, target)
    assert rows_of(report_df, "orders non_test_cents") == [(ORDERS, 10 * ORDERS)]
    (file,) = Path(target, "export/shipments.csv").glob("part-*")
    text = gzip.decompress(file.read_bytes()).decode()
    assert text.startswith(
        "shipment_id,order_id,shipped_at\nS0000,O0000,2025-06-01T00:00:00\n"
    )
    assert text.count("\n") == ORDERS + 1 and file.stat().st_size < len(text) / 3


@pytest.fixture
def partition_counts(settings):
    """Collect the shuffle partition counts of all Parquet writes in a test, targeting 4,000 rows per task."""
    settings({TASK_ROWS_SETTING: "4000"})
    counts = set()
    with intercept_parquet_writes(
        lambda df: counts.update(
            exchange.numPartitions() for exchange in collect_shuffle_exchanges(df)
        )
    ):
        yield counts


def test_reconciliation_scales_partitions_with_row_count(
    spark, sample, partition_counts
):
    original_conf = spark.conf.getAll
    assert assert_matches_sql(
        revenue_reconciliation_as_is(spark, sample),
        sample,
        REVENUE_RECONCILIATION_AS_IS,
    )
    assert partition_counts == {20, 1}
    assert spark.conf.getAll == original_conf


def test_incremental_refresh_builds_fact_rows_only_for_new_lines(
    spark, history, target, sifted_keys
):
    warehouse = Warehouse(spark, history, target)
    warehouse.refresh_tables(
        run_at=parse_ts("2026-01-01"), loaded_before=parse_ts("2026-01-01")
    )
    input_counts = []

    def spy_line_fact_rows(raw):
        input_counts.append(raw.as_loaded("line_items").count())
        return line_fact_rows(raw)

    with patch("tallyloom.warehouse.build.line_fact_rows", spy_line_fact_rows):
        warehouse.refresh_tables(run_at=parse_ts("2026-03-01"))
    assert input_counts == [LATE]
    log_df = warehouse.run_log().filter("model = 'order_line_fact'")
    assert rows_of(log_df, "rows_written row_count") == [
        (LATE, ORDERS),
        (ORDERS - LATE, ORDERS - LATE),
    ]


def test_duplicate_key_check_scales_partitions_with_row_count(
    spark, sample, partition_counts
):
    assert assert_matches_sql(
        dq_duplicate_keys(spark, sample), sample, DQ_DUPLICATE_KEYS
    )
    assert partition_counts and min(partition_counts) >= 20


@pytest.mark.parametrize(
    ("check", "feed", "key"),
    [
        (dq_refund_lines, "line_items", "line_item_id"),
        (dq_status_consistency, "line_items", "line_item_id"),
        (dq_unshippable_orders, "shipments", "shipment_id"),
    ],
)
def test_quality_checks_shuffle_only_candidate_violations(
    spark, sample, check, feed, key
):
    with shuffles() as shuffle_counts:
        violations_df = check(spark, sample)
    assert (shuffle_counts + count_shuffled_values(violations_df))[key] < RawTables.of(
        spark, sample
    ).as_loaded(feed).count() / 2
