"""Greedy one-to-one matching of left and right events by nearest time.

The closest pair is matched first, then the closest remaining pair, and so on. A match can depend on a long
chain of others, which a bounded number of joins cannot resolve. Spark therefore groups the events and a local
algorithm matches each group. Groups too large for one task are split into blocks of consecutive events. Each
block resolves the events that cannot depend on its neighbours, and the rest are retried with shifted boundaries.
"""

import heapq
import sys
from collections.abc import Sequence
from itertools import count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyloom.functions.money import floor_div
from tallyloom.operators.joins import union_all
from tallyloom.operators.ordered import (
    has_large_group,
    get_max_group_rows,
    add_row_number,
)
from tallyloom.sources.scratch import materialize, scratch_scope

EVENT_COLUMNS = ("time", "is_left", "id")
MATCH_RESULTS_SCHEMA = "array<struct<time:long, is_left:boolean, id:string, partner:string, gap:long, settled:boolean>>"

# Pickle the matching code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def match_nearest(events: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Match left and right events with the same ``keys`` that are at most ``max_gap`` apart, closest first.

    ``events`` has the keys, ``is_left``, a string ``id`` and an integer ``time`` that is unique within its group.
    Ties go to the smaller left id, then the smaller right id. The result has the keys, ``left_id``,
    ``right_id`` and ``gap``; an unmatched event gets its own row, with nulls for the other id and ``gap``.
    """
    block_rows = max(4, get_max_group_rows(events.sparkSession))
    pending = events.select(*keys, *EVENT_COLUMNS)
    results = []
    for iteration in count():
        if not has_large_group(pending.select(*keys)):
            break
        with scratch_scope() as checkpoint:
            blocks = _assign_blocks(
                pending, keys, block_rows, shift=iteration % 2 * (block_rows // 2)
            )
            results.append(checkpoint(_match_within_blocks(blocks, keys, max_gap)))
        pending = results[-1].where(~F.col("settled")).select(*keys, *EVENT_COLUMNS)
    unsplit_groups = pending.withColumns({"block": F.lit(0), "outside": F.lit(False)})
    resolved = union_all(
        [*results, _match_within_blocks(unsplit_groups, keys, max_gap)]
    ).where("settled")
    return resolved.select(
        *keys,
        F.when(F.col("is_left"), F.col("id")).alias("left_id"),
        F.when(F.col("is_left"), F.col("partner"))
        .otherwise(F.col("id"))
        .alias("right_id"),
        "gap",
    )


def _match_within_blocks(
    blocks: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Return a row per match or unmatched event in each block. Single-event blocks, the common case, skip the UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(MATCH_RESULTS_SCHEMA))

    @F.arrow_udf(MATCH_RESULTS_SCHEMA)
    def match_udf(batch: pa.Array) -> pa.Array:
        events = (
            [tuple(event.values()) for event in block] for block in batch.to_pylist()
        )
        return pa.array(
            [match_block_events(block, max_gap) for block in events], arrow_type
        )

    grouped = blocks.groupBy(*keys, "block").agg(
        F.collect_list(F.struct(*EVENT_COLUMNS, "outside")).alias("events")
    )
    is_single = F.size("events") == 1
    singles = grouped.where(is_single).select(
        *keys, F.inline("events"), F.lit(True).alias("settled")
    )
    return union_all(
        [
            grouped.where(~is_single).select(
                *keys, F.inline_outer(match_udf("events"))
            ),
            singles.drop("outside"),
        ]
    )


def _assign_blocks(
    events: DataFrame, keys: Sequence[str], block_rows: int, shift: int
) -> DataFrame:
    """Assign events to blocks, adding each side's nearest event before and after a block as ``outside`` rows."""
    numbered = add_row_number(events, keys, ["time"], "position", split=True)
    block_events = materialize(
        numbered.withColumn("block", floor_div(F.col("position") + shift, block_rows))
    )
    sides = {"left": F.col("is_left"), "right": ~F.col("is_left")}
    boundaries = block_events.groupBy(*keys, "block").agg(
        *(
            F.min(F.when(is_side, F.struct(*EVENT_COLUMNS))).alias(f"first_{side}")
            for side, is_side in sides.items()
        ),
        *(
            F.max(F.when(is_side, F.struct(*EVENT_COLUMNS))).alias(f"last_{side}")
            for side, is_side in sides.items()
        ),
    )
    window = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    nearest = [
        *(F.max(f"last_{side}").over(window.orderBy("block")) for side in sides),
        *(
            F.min(f"first_{side}").over(window.orderBy(F.desc("block")))
            for side in sides
        ),
    ]
    outside_events = boundaries.withColumn(
        "nearest", F.array_compact(F.array(*nearest))
    ).select(*keys, "block", F.inline("nearest"), F.lit(True).alias("outside"))
    return union_all([block_events.withColumn("outside", F.lit(False)), outside_events])


def match_block_events(
    events: list[tuple[int, bool, str, bool]], max_gap: int
) -> list[tuple]:
    """Match one block's ``(time, is_left, id, outside)`` events. The result follows ``MATCH_RESULTS_SCHEMA``.

    The closest pair is always adjacent among the pending events, so a heap of adjacent pairs is sufficient.
    An event whose best candidate is outside the block cannot be resolved locally: it is returned with
    ``settled`` set to false and treated as an outside event from then on.
    """
    events = sorted(events)
    pending = [index for index, event in enumerate(events) if not event[3]]
    predecessors = dict(zip(pending, [None, *pending]))
    successors = dict(zip(pending, [*pending[1:], None]))
    outside_before = {events[index][1]: index for index in range(pending[0])}
    outside_after = {
        events[index][1]: index for index in range(len(events) - 1, pending[-1], -1)
    }
    heap, results = [], []

    def push_candidate(first: int | None, second: int | None) -> None:
        """Push an eligible adjacent pair. At a block boundary, use the opposite side's nearest outside event."""
        if first is None and second is not None:
            first = outside_before.get(not events[second][1])
        elif second is None and first is not None:
            second = outside_after.get(not events[first][1])
        if first is None or second is None or events[first][1] == events[second][1]:
            return
        left, right = (first, second) if events[first][1] else (second, first)
        gap = events[second][0] - events[first][0]
        if gap <= max_gap:
            heapq.heappush(heap, (gap, events[left][2], events[right][2], left, right))

    def unlink_event(index: int) -> None:
        prev_index = predecessors.pop(index)
        next_index = successors.pop(index)
        if prev_index is not None:
            successors[prev_index] = next_index
        if next_index is not None:
            predecessors[next_index] = prev_index
        push_candidate(prev_index, next_index)

    for neighbours in zip([None, *pending], [*pending, None]):
        push_candidate(*neighbours)
    while heap:
        gap, _, right_id, left, right = heapq.heappop(heap)
        local, other = (left, right) if left in predecessors else (right, left)
        if local in predecessors and other in predecessors:
            results.append((*events[left][:3], right_id, gap, True))
            unlink_event(left)
            unlink_event(right)
        elif local in predecessors and other in (
            *outside_before.values(),
            *outside_after.values(),
        ):
            results.append((*events[local][:3], None, None, False))
            (outside_before if other < local else outside_after)[
                events[local][1]
            ] = local
            unlink_event(local)
    return results + [(*events[index][:3], None, None, True) for index in predecessors]
