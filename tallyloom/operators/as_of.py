"""Point-in-time join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import union_all
from tallyloom.operators.ordered import add_preceding_aggregates


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    on: str,
    *,
    event_order: tuple[str, str],
    state_order: tuple[str, str],
    split: bool | None = None,
) -> DataFrame:
    """Join each event to the latest state for its key at or before the event time, with nulls if there is none.

    ``event_order`` and ``state_order`` name each side's time and id columns; ties between states go to the highest
    id. Both sides are unioned into one timeline and the state is forward-filled. A range join would compare
    every event with every state of the same key; this is linear in their combined row count.
    """
    (event_time, event_id), (state_time, state_id) = event_order, state_order
    value_cols = [name for name in states.columns if name not in (on, state_time)]
    valid_states = states.filter(
        F.col(on).isNotNull() & F.col(state_time).isNotNull()
    ).select(
        on,
        F.col(state_time).alias(event_time),
        F.lit(False).alias("_is_event"),
        F.col(state_id).alias("_state_id"),
        F.struct(*value_cols).alias("_state"),
    )
    timeline = add_preceding_aggregates(
        union_all([events.withColumn("_is_event", F.lit(True)), valid_states]),
        [on],
        [event_time, "_is_event", "_state_id", event_id],
        latest={"_state": F.col("_state")},
        split=split,
    )
    return timeline.filter("_is_event").select(*events.columns, "_state.*")
