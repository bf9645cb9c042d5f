"""Test the physical plan properties that let jobs scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from tallyloom.incremental.batches import filter_to_orders
from tallyloom.incremental.corrections import apply_corrections, get_latest_changes
from tallyloom.operators.fan_out import fan_out_join
from tallyloom.operators.joins import filter_by_keys, large, lookup
from tallyloom.operators.key_set import BROADCAST_BYTES_SETTING, KeySet
from tallyloom.operators.ordered import GROUP_ROWS_SETTING, add_preceding_aggregates
from tallyloom.plans.legacy_order_fact import legacy_fact_rows
from tallyloom.plans.order_fact import order_fact_rows
from tallyloom.plans.order_values import get_orders_with_totals
from tallyloom.reporting.close import build_ledger_entries
from tallyloom.reporting.daily import daily_revenue
from tallyloom.reporting.products import top_products_per_merchant
from tallyloom.sources.raw import RawTables
from tallyloom.sources.scratch import materialize
from tests.helpers import parse_ts, create_df, read_feed


@pytest.fixture
def executed_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final adaptive query execution (AQE) plan."""

    def execute_and_explain(df, mode: str = "simple") -> str:
        df.collect()
        df.explain(mode)
        plan = capsys.readouterr().out
        return plan.split("== Initial Plan ==")[0] if mode == "simple" else plan

    return execute_and_explain


def skewed_df(spark):
    """Return 60,000 rows, a third of which have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(60_000, numPartitions=8).withColumns(
        {"key": key, "payload": F.md5(F.col("id").cast("string"))}
    )


def test_lookups_use_skew_join_between_operations_on_same_key(
    spark, settings, executed_plan
):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    key_counts_df = large(skewed_df(spark).groupBy("key").count())
    joined_df = lookup(
        filter_by_keys(skewed_df(spark), key_counts_df, "key"), key_counts_df, "key"
    )
    result_df = joined_df.groupBy("key").agg(
        F.max("payload").alias("payload"), F.max("count").alias("count")
    )
    assert executed_plan(result_df.filter("count > 1")).count("skew=true") == 2


def test_skewed_ordered_group_is_balanced_across_partitions(spark, large_data_plans):
    running_totals_df = add_preceding_aggregates(
        skewed_df(spark).filter("key = 0"),
        ["key"],
        ["id"],
        sums={"before": F.col("id")},
    )
    partitions = (
        running_totals_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("before") >= 0).alias("rows"))
        .collect()
    )
    assert len(partitions) == 4
    assert all(3000 < partition.rows < 7000 for partition in partitions)


@pytest.mark.parametrize(
    ("build", "shuffles"), [(order_fact_rows, 8), (legacy_fact_rows, 9)]
)
def test_order_facts_broadcast_only_merchants_and_avoid_extra_shuffles(
    spark, sample, executed_plan, build, shuffles
):
    plan = executed_plan(build(RawTables.of(spark, sample)))
    assert re.findall(r"BroadcastHashJoin \[(\w+)#", plan) == ["merchant_id"]
    assert plan.count("Exchange hashpartitioning") == shuffles


def test_daily_revenue_prunes_unused_columns(spark, sample, executed_plan):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        executed_plan(daily_revenue(spark, sample), "formatted"),
    )
    assert {re.sub(r":\w+", "", schema) for schema in schemas} == {
        "order_id,is_test,ordered_at",
        "line_item_id,order_id,quantity,unit_price_in_cents",
    }


def test_top_products_applies_window_group_limit_before_shuffle(
    spark, sample, executed_plan
):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        executed_plan(top_products_per_merchant(spark, sample)),
    )


@pytest.mark.parametrize(
    ("allowed_bytes", "is_broadcast"), [("100", True), ("99", False)]
)
def test_key_set_pushes_down_filters_and_respects_broadcast_threshold(
    spark, messy, settings, executed_plan, allowed_bytes, is_broadcast
):
    settings({BROADCAST_BYTES_SETTING: allowed_bytes})
    keys = KeySet.of(
        "order_id", create_df(spark, "order_id string", [("O1",), ("O2",)])
    )
    line_items_df = (
        RawTables.of(spark, messy)
        .loaded_before(parse_ts("2026-01-01"))
        .as_loaded("line_items")
    )
    plan = executed_plan(keys.rows_of(line_items_df), "formatted")
    assert re.search(
        r"PushedFilters: .*LessThan\(loaded_at.*GreaterThanOrEqual\(order_id,O1\)", plan
    )
    assert ("BroadcastExchange" in plan) == is_broadcast


def test_large_key_set_shuffles_required_columns_once(
    spark, messy, large_data_plans, executed_plan
):
    raw = RawTables.of(spark, messy)
    corrected_tables = apply_corrections(
        raw, materialize(get_latest_changes(raw.as_loaded("order_changes")))
    )
    plan = executed_plan(corrected_tables.as_loaded("line_items").select("quantity"))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "ReadSchema: struct<line_item_id:string,quantity:bigint>" in plan
    # Three shuffles without corrections, plus two for each of the two feeds: its rows and the corrected IDs.
    assert (
        executed_plan(get_orders_with_totals(corrected_tables)).count(
            "Exchange hashpartitioning"
        )
        <= 7
    )


def test_filter_to_orders_excludes_unaffected_orders_in_wide_key_range(
    spark, messy, either_plan
):
    order_ids = sorted(
        {row["order_id"] for row in read_feed(messy, "shipments")} - {None}
    )
    affected_ids = {order_ids[0], order_ids[-1]}
    keys = KeySet(
        create_df(spark, "order_id string", [(order_id,) for order_id in affected_ids])
    )
    filtered_tables = filter_to_orders(RawTables.of(spark, messy), keys)
    for feed in ("orders", "line_items", "shipments"):
        assert {
            row.order_id for row in filtered_tables.as_loaded(feed).collect()
        } <= affected_ids
    shipment_ids = {
        row.shipment_id for row in filtered_tables.as_loaded("shipments").collect()
    }
    assert (
        shipment_ids
        and {
            row.shipment_id
            for row in filtered_tables.as_loaded("shipment_line_items").collect()
        }
        <= shipment_ids
    )


def test_build_ledger_entries_scans_orders_once(spark, messy, executed_plan):
    plan = executed_plan(build_ledger_entries(RawTables.of(spark, messy)))
    assert len(re.findall(r"FileScan parquet \[[^\]]*is_test", plan)) == 1


def test_fan_out_join_distributes_hot_key_across_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "16", GROUP_ROWS_SETTING: "50000"})
    join_key = F.greatest(F.col("id") - 1999, F.lit(0)).alias("key")
    left_df, right_df = (
        spark.range(2010).select(join_key, F.col("id").alias(name))
        for name in ("refund", "line")
    )
    pairs_by_partition = fan_out_join(left_df, right_df, ["key"]).groupBy(
        F.spark_partition_id()
    )
    _, counts, sums = zip(
        *pairs_by_partition.agg(
            F.count("*"), F.sum(F.col("refund") * F.col("line"))
        ).collect()
    )
    assert sum(counts) == 2000**2 + 10 and max(counts) < sum(counts) / 5
    assert sum(sums) == sum(range(2000)) ** 2 + sum(i**2 for i in range(2000, 2010))
