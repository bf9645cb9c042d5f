"""Pro rata allocation of integer amounts that preserves totals exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.money import WIDE_INTEGER, floor_div, total
from tallyloom.operators.fan_out import fan_out_join
from tallyloom.operators.joins import lookup
from tallyloom.operators.ordered import has_large_group, add_row_number
from tallyloom.sources.scratch import materialize


def apportion(
    recipients: DataFrame,
    keys: Sequence[str],
    tie_breaker: str,
    split: bool | None = None,
) -> DataFrame:
    """Add each taker's ``share`` of its group's ``amount`` by the method of largest remainders.

    Every row holds its group's ``amount``, its own positive ``weight`` and the group's ``total_weight``.
    Shares round down, negative ones too; what is left goes, one unit each, to the largest remainders, ties
    to the smaller ``tie_break``. Products are taken in 38 digits, so large values cannot overflow.
    """
    numerator = F.col("amount").cast(WIDE_INTEGER) * F.col("weight")
    floored = recipients.withColumns(
        {
            "share": floor_div(numerator, F.col("total_weight")),
            "_shortfall": -F.pmod(numerator, F.col("total_weight")).cast("long"),
        }
    )
    split = has_large_group(recipients.select(*keys)) if split is None else split
    ranked = add_row_number(floored, keys, ["_shortfall", tie_breaker], "_place", split)
    if split:
        ranked = lookup(
            ranked, ranked.groupBy(*keys).agg(F.sum("share").alias("_given")), keys
        )
    else:
        ranked = ranked.withColumn(
            "_given", F.sum("share").over(Window.partitionBy(*keys))
        )
    extra_unit = (F.col("_place") <= F.col("amount") - F.col("_given")).cast("long")
    return ranked.select(
        *recipients.columns, (F.col("share") + extra_unit).alias("share")
    )


def apportion_instalments(
    instalments: DataFrame,
    recipients: DataFrame,
    keys: Sequence[str],
    id_col: str,
    split: bool | None = None,
) -> DataFrame:
    """Allocate a group's successive instalments so that no recipient's cumulative share exceeds its ``weight``.

    An instalment raises the group's total from ``paid_before`` to ``paid_after``, at most the sum of the
    weights. Returns the instalment columns plus each recipient's ``id_col`` and non-negative ``share``.

    A share is the recipient's allocation of the new total minus its allocation of the old one, so instalments
    are computed independently. The largest remainder method can reduce an allocation as the total grows, whereas
    recursive bisection is monotonic: the total is split by weight between two halves of the recipients, rounding
    to the nearest unit, and each half is split in turn. Each split has a rounding error of at most half a unit.
    """
    paths = materialize(_build_bisection_paths(recipients, keys, id_col, split))

    def split_amount(amount: Column, step: Column) -> Column:
        first_half = _rounded_share(amount, step["first"], step["both"])
        return F.when(step["in_first"], first_half).otherwise(amount - first_half)

    def allocate(paid_col: str) -> Column:
        return F.when(F.col(paid_col) == 0, 0).otherwise(
            F.aggregate("path", paid_col, split_amount)
        )

    pairs = fan_out_join(
        instalments.filter(F.col("paid_after") > F.col("paid_before")), paths, keys
    )
    return pairs.select(
        *instalments.columns,
        id_col,
        (allocate("paid_after") - allocate("paid_before")).alias("share")
    )


def _rounded_share(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Round ``amount * weight / total_weight`` to the nearest unit, using slower decimals only on 64-bit overflow."""
    half = F.shiftright(total_weight, 1)
    numerators = (
        F.try_add(F.try_multiply(amount, weight), half),
        amount.cast(WIDE_INTEGER) * weight + half,
    )
    return F.coalesce(
        *(F.call_function("div", numerator, total_weight) for numerator in numerators)
    )


def _build_bisection_paths(
    recipients: DataFrame, keys: Sequence[str], id_col: str, split: bool | None
) -> DataFrame:
    """Build each recipient's root-to-leaf bisection path. Each bit of its row index selects the half at one level."""
    depths = recipients.groupBy(*keys).agg(
        F.length(F.bin(F.count("*") - 1)).alias("_bits")
    )
    row_index = F.col("_place") - 1
    steps = (
        add_row_number(
            lookup(recipients, depths, keys), keys, [id_col], "_place", split
        )
        .withColumn("_bit", F.explode(F.sequence(F.lit(0), F.col("_bits") - 1)))
        .withColumn(
            "_pair", F.call_function("shiftright", row_index, F.col("_bit") + 1)
        )
        .withColumn("in_first", F.getbit(row_index, F.col("_bit")) == 0)
    )
    node_keys = [*keys, "_bit", "_pair"]
    weights = steps.groupBy(node_keys).agg(
        total("weight", where=F.col("in_first")).alias("first"),
        F.sum("weight").alias("both"),
    )
    path = F.sort_array(
        F.collect_list(F.struct("_bit", "in_first", "first", "both")), asc=False
    )
    return (
        lookup(steps, weights, node_keys).groupBy(*keys, id_col).agg(path.alias("path"))
    )
