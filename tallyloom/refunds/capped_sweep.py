"""Sequential capped refund allocation for orders that fit in a single task."""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import union_all
from tallyloom.operators.ordered import get_max_group_rows

ROWS_PER_BATCH = 10_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def allocate_claims_by_order(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``allocated_cents`` per claim and line, and ``excess_cents`` per claim.

    Tracking balances is cheap, but emitting a row per refund and line is not. An order with many such pairs is
    replicated across tasks, each of which replays all of its claims but emits rows only for its assigned subset.
    """
    spark = claims.sparkSession
    claim = F.struct(
        "refunded_at",
        "whole_order",
        "source",
        "refund_id",
        "line_item_id",
        "amount_in_cents",
    )
    line = F.struct("line_item_id", "line_cents")
    entries = union_all(
        [
            claims.select("order_id", claim.alias("claim")),
            lines.select("order_id", line.alias("line")),
        ]
    )
    sorted_arrays = (
        F.sort_array(F.collect_list(name)).alias(f"{name}s")
        for name in ("claim", "line")
    )
    num_parts = F.greatest(
        F.ceil(F.size("claims") / get_max_group_rows(spark) * F.size("lines")), F.lit(1)
    )
    orders = (
        entries.groupBy("order_id").agg(*sorted_arrays).withColumn("parts", num_parts)
    )
    orders = orders.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    return orders.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "order_id", "part"
    ).mapInArrow(
        _allocate_batches,
        "order_id string, refunded_at timestamp_ntz, source string, refund_id string,"
        " line_item_id string, allocated_cents long, excess_cents long",
    )


def _allocate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    string_fields = dict.fromkeys(["source", "refund_id", "line_item_id"], pa.string())
    amount_fields = dict.fromkeys(["allocated_cents", "excess_cents"], pa.int64())
    schema = pa.schema(
        {
            "order_id": pa.string(),
            "refunded_at": pa.timestamp("us"),
            **string_fields,
            **amount_fields,
        }
    )
    orders = (order.as_py() for batch in batches for order in batch.to_struct_array())
    rows = (
        row | {"order_id": order["order_id"]}
        for order in orders
        for row in _allocate_order(order)
    )
    while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _allocate_order(order: dict) -> Iterator[dict]:
    """Yield an order's allocations. Order-level refunds accrue in ``pending`` and reduce ``balances`` at phase end."""
    line_ids = [line["line_item_id"] for line in order["lines"]]
    index_by_line_id = {
        line_id: line_index for line_index, line_id in enumerate(line_ids)
    }
    balances, pending = (
        np.array([line["line_cents"] for line in order["lines"]], np.int64),
        0,
    )
    for claim_index, claim in enumerate(order["claims"]):
        amount, should_emit, shares = (
            claim["amount_in_cents"],
            claim_index % order["parts"] == order["part"],
            {},
        )
        if not claim["whole_order"]:
            balances, pending = balances - _apportion_amount(pending, balances), 0
            line_index = index_by_line_id.get(claim["line_item_id"])
            allocated = (
                0 if line_index is None else min(amount, int(balances[line_index]))
            )
            if allocated:
                balances[line_index] -= allocated
                shares = {line_index: allocated}
        else:
            allocated = min(amount, int(balances.sum()) - pending)
            if allocated and should_emit:
                deltas = _apportion_amount(
                    pending + allocated, balances
                ) - _apportion_amount(pending, balances)
                shares = {
                    line_index: deltas[line_index]
                    for line_index in np.flatnonzero(balances)
                }
            pending += allocated
        if should_emit:
            yield from (
                claim | {"line_item_id": line_ids[index], "allocated_cents": cents}
                for index, cents in shares.items()
            )
        if should_emit and allocated < amount:
            yield claim | {"line_item_id": None, "excess_cents": amount - allocated}


def _apportion_amount(amount: int, balances: np.ndarray) -> np.ndarray:
    """Prorate ``amount`` across lines with a nonzero balance by bisection, as in ``apportion_instalments``."""
    shares = np.zeros_like(balances)
    eligible_indices = np.flatnonzero(balances)
    if not amount:
        return shares
    safe_dtype = np.int64 if (amount + 1) * int(balances.sum()) < 2**63 else object
    tree_levels = [
        np.pad(
            balances[eligible_indices],
            (0, 2 ** (len(eligible_indices) - 1).bit_length() - len(eligible_indices)),
        ).astype(safe_dtype)
    ]
    while len(tree_levels[0]) > 1:
        tree_levels.insert(0, tree_levels[0][::2] + tree_levels[0][1::2])
    amounts = np.array([amount], safe_dtype)
    for parent_weights, child_weights in zip(tree_levels, tree_levels[1:]):
        left_amounts = (
            amounts * child_weights[::2] + parent_weights // 2
        ) // np.maximum(parent_weights, 1)
        amounts = np.column_stack([left_amounts, amounts - left_amounts]).ravel()
    shares[eligible_indices] = amounts[: len(eligible_indices)]
    return shares
