"""Allocate refunds in chronological order, capping each line's refunds at its value.

An order's refunds are grouped into *phases*: line-level refunds followed by order-level refunds. A single phase has
a closed-form solution using running totals, for orders of any size. Nearly all orders have one phase. Multi-phase
orders are processed sequentially if they fit in one task, otherwise in closed form per phase; results are identical.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.money import zero_if_null, total
from tallyloom.operators.apportion import apportion_instalments
from tallyloom.operators.joins import lookup, union_all
from tallyloom.operators.key_set import KeySet
from tallyloom.operators.ordered import (
    has_large_group,
    add_preceding_aggregates,
    get_max_group_rows,
)
from tallyloom.refunds.allocation import get_line_level_refunds, get_refundable_lines
from tallyloom.refunds.capped_sweep import allocate_claims_by_order
from tallyloom.refunds.fact import STOREFRONT, deduplicate_refunds
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.scratch import IterationCheckpointer, materialize, scratch_scope

LINE_KEYS = ["order_id", "line_item_id"]
CLAIM_SORT_COLUMNS = [
    "refunded_at",
    "whole_order",
    "source",
    "refund_id",
    "line_item_id",
]
OUTCOME_COLUMNS = ("allocated_cents", "excess_cents", "reversed_cents")


def refund_allocation_capped(spark: SparkSession, source: Source) -> DataFrame:
    """Apply each order's refunds in sequence to the remaining balances of its refundable lines.

    Refunds are applied chronologically, so a later refund never changes an earlier one's rows. On timestamp ties,
    line-level refunds come first because they cannot be allocated to any other line.
    Storefront refunds go to the lines they reference; other refunds are prorated by remaining line balance.

    Returns one row per refund and line with ``allocated_cents``, plus one with a null line for the remainder:
    ``excess_cents`` exceed the balance (or reference a line that is cancelled, unknown or in another order), and
    ``reversed_cents`` are negative amounts, which are left for review and restore no balance. The three columns
    sum to the refund amount.
    """
    raw = RawTables.of(spark, source)
    claims = materialize(_build_refund_claims(raw))
    lines = materialize(get_refundable_lines(raw, claims))
    split_groups = has_large_group(
        claims.select("order_id").union(lines.select("order_id"))
    )

    positive_claims = _assign_phases(claims.filter("amount_in_cents > 0"), split_groups)
    order_stats = (
        union_all([positive_claims, lines])
        .groupBy("order_id")
        .agg(F.max("phase").alias("last"), F.count("*").alias("rows"))
    )
    sequential_order_ids = KeySet.of(
        "order_id",
        order_stats.filter(
            (F.col("last") > 0) & (F.col("rows") <= get_max_group_rows(spark))
        ),
    )
    reversals = claims.filter("amount_in_cents <= 0").withColumnRenamed(
        "amount_in_cents", "reversed_cents"
    )
    allocations = [
        allocate_claims_by_order(
            sequential_order_ids.rows_of(positive_claims),
            sequential_order_ids.rows_of(lines),
        ),
        *_iter_phase_allocations(
            materialize(sequential_order_ids.other_rows_of(positive_claims)),
            lines,
            split_groups,
        ),
        reversals.drop("line_item_id"),
    ]
    by_line = union_all(allocations).groupBy(
        "source", "refund_id", "line_item_id", "order_id", "refunded_at"
    )
    return by_line.agg(*(total(name).alias(name) for name in OUTCOME_COLUMNS))


def _assign_phases(claims: DataFrame, split_groups: bool) -> DataFrame:
    """Add a zero-based ``phase`` per order, incremented when a line-level claim follows an order-level claim."""
    with_previous = add_preceding_aggregates(
        claims,
        ["order_id"],
        CLAIM_SORT_COLUMNS,
        latest={"previous": F.col("whole_order")},
        split=split_groups,
    )
    phase_start_flag = F.when(F.col("previous") & ~F.col("whole_order"), 1).otherwise(0)
    with_phase = add_preceding_aggregates(
        with_previous,
        ["order_id"],
        CLAIM_SORT_COLUMNS,
        sums={"phase": phase_start_flag},
        split=split_groups,
    )
    return materialize(
        with_phase.withColumn("phase", F.col("phase") + phase_start_flag).drop(
            "previous"
        )
    )


def _iter_phase_allocations(
    claims: DataFrame, lines: DataFrame, split_groups: bool
) -> Iterator[DataFrame]:
    """Yield each phase's allocations, computed against the line balances left by earlier phases."""
    last_phase = claims.agg(F.max("phase")).first()[0] or 0
    checkpointer = IterationCheckpointer()
    for phase in range(last_phase):
        with scratch_scope() as keep:
            allocations = keep(
                _allocate_phase(
                    claims.filter(F.col("phase") == phase), lines, split_groups
                )
            )
        yield allocations
        deductions = allocations.select(
            *LINE_KEYS, (-F.col("allocated_cents")).alias("line_cents")
        )
        balance_entries = KeySet.of(
            "order_id", claims.filter(F.col("phase") > phase)
        ).rows_of(lines.unionByName(deductions))
        lines = checkpointer.materialize(
            balance_entries.groupBy(LINE_KEYS).agg(
                total("line_cents").alias("line_cents")
            )
        )
    yield _allocate_phase(
        claims.filter(F.col("phase") == last_phase), lines, split_groups
    )


def _allocate_phase(
    claims: DataFrame, lines: DataFrame, split_groups: bool
) -> DataFrame:
    """Allocate line-level claims first, then prorate order-level claims across the remaining balances."""
    amount = F.col("amount_in_cents")
    line_claims = claims.filter("NOT whole_order")
    order_claims = claims.filter("whole_order")
    capped_line_claims = _add_capped_running_total(
        line_claims,
        lines.withColumnRenamed("line_cents", "room"),
        LINE_KEYS,
        split_groups,
    )
    line_balances = (
        lines.join(
            line_claims.groupBy(LINE_KEYS).agg(F.sum(amount).alias("claimed")),
            LINE_KEYS,
            "left",
        )
        .select(
            *LINE_KEYS, (F.col("line_cents") - zero_if_null("claimed")).alias("weight")
        )
        .filter(F.col("weight") > 0)
    )
    order_balances = line_balances.groupBy("order_id").agg(
        F.sum("weight").alias("room")
    )
    capped_order_claims = materialize(
        _add_capped_running_total(
            order_claims, order_balances, ["order_id"], split_groups
        ).drop("line_item_id")
    )
    shares = apportion_instalments(
        capped_order_claims, line_balances, ["order_id"], "line_item_id", split_groups
    )

    allocated = F.col("paid_after") - F.col("paid_before")
    excess_claims = union_all([capped_line_claims, capped_order_claims]).filter(
        allocated < amount
    )
    return union_all(
        [
            capped_line_claims.filter(allocated > 0).withColumn(
                "allocated_cents", allocated
            ),
            shares.withColumnRenamed("share", "allocated_cents"),
            excess_claims.withColumn("excess_cents", amount - allocated).drop(
                "line_item_id"
            ),
        ]
    )


def _build_refund_claims(raw: RawTables) -> DataFrame:
    """Return the amount each refund claims against a line or against its whole order."""
    refunds = deduplicate_refunds(raw)
    claims = union_all(
        [
            get_line_level_refunds(raw, refunds),
            refunds.filter(F.col("source") != STOREFRONT),
        ]
    )
    claims = claims.withColumn("whole_order", F.col("source") != STOREFRONT)
    return claims.select("order_id", *CLAIM_SORT_COLUMNS, "amount_in_cents")


def _add_capped_running_total(
    claims: DataFrame, balances: DataFrame, keys: list[str], split_groups: bool
) -> DataFrame:
    """Add the running total before and after each claim, capped at its group's balance (the ``room`` column)."""
    with_running_total = add_preceding_aggregates(
        claims,
        keys,
        CLAIM_SORT_COLUMNS,
        sums={"claimed": F.col("amount_in_cents")},
        split=split_groups,
    )
    return lookup(with_running_total, balances, keys).select(
        *claims.columns,
        F.least("claimed", zero_if_null("room")).alias("paid_before"),
        F.least(
            F.col("claimed") + F.col("amount_in_cents"), zero_if_null("room")
        ).alias("paid_after"),
    )
