"""Test the generic operators against brute-force implementations, with and without group splitting."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.operators.apportion import apportion, apportion_instalments
from tallyloom.operators.components import connected_components
from tallyloom.operators.itemsets import find_frequent_itemsets
from tallyloom.operators.joins import lookup
from tallyloom.operators.key_set import KeySet
from tallyloom.operators.matching import match_nearest, match_block_events
from tallyloom.operators.ordered import has_large_group, add_preceding_aggregates
from tallyloom.operators.percentiles import compute_exact_percentiles
from tests.brute_force import find_connected_components, match_pairs_greedily
from tests.helpers import create_df, ordered, rows_of


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", [(None, None), ("a", 1), ("a", 1), ("b", None)]),
        ("inner", [("a", 1), ("a", 1)]),
        ("left_semi", [("a",), ("a",)]),
        ("left_anti", [(None,), ("b",)]),
    ],
)
def test_lookup_never_matches_nulls(spark, how, expected):
    df = create_df(spark, "key string", [("a",), ("a",), ("b",), (None,)])
    lookup_df = create_df(
        spark, "key string, value long", [("a", 1), (None, 2), ("", 3)]
    )
    assert rows_of(lookup(df, lookup_df, "key", how)) == expected


def test_key_set_filters_rows_with_and_without_broadcast(spark, either_plan):
    df = create_df(
        spark,
        "value long, key string",
        [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (4, "d"), (5, None)],
    )
    keys = KeySet.of(
        "key", create_df(spark, "key string", [("b",), ("d",), ("d",), (None,)])
    )
    assert rows_of(keys.rows_of(df)) == [(2, "b"), (2, "b"), (4, "d")]
    assert rows_of(keys.other_rows_of(df.union(df))) == ordered(
        [(1, "a"), (3, "c"), (5, None)] * 2
    )
    assert KeySet.of("key", df.limit(0)).rows_of(df).isEmpty()


@pytest.mark.parametrize("keys", [["key"], []])
def test_preceding_aggregates_compute_running_sum_and_last_non_null(
    spark, either_plan, keys
):
    rng = random.Random(0)
    rows = [
        (
            rng.choice([None, "a", "hot", "hot", "hot", "hot", "z"]),
            position,
            rng.choice([None] * 12 + [5, -2]),
        )
        for position in range(150)
    ]
    sums, latest, expected = defaultdict(int), {}, []
    for key, position, value in rows:
        group = key if keys else None
        expected.append((key, position, value, sums[group], latest.get(group)))
        if value is not None:
            sums[group] += value
            latest[group] = position
    result = add_preceding_aggregates(
        create_df(
            spark, "key string, turn long, value long", rng.sample(rows, len(rows))
        ),
        keys,
        ["turn"],
        sums={"before": F.col("value")},
        latest={"last_turn": F.when(F.col("value").isNotNull(), F.col("turn"))},
    )
    assert rows_of(result) == ordered(expected)


def test_has_large_group_detects_skewed_keys(spark):
    df = spark.range(900_000)
    assert has_large_group(df.select(F.greatest("id", F.lit(300_000)).alias("key")))
    assert not has_large_group(df.select((F.col("id") % 30).alias("key")))


def test_percentiles_are_exact_across_bins_signs_and_nulls(spark):
    rng = random.Random(1)
    groups = {
        "spread": [rng.randint(-20_000, 20_000) for _ in range(333)],
        "tied": [4095] * 50 + [4096] * 50,
        "single": [-1],
        "unknown": [],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    percents = {"p1": 1, "p50": 50, "p51": 51, "p100": 100}
    result = compute_exact_percentiles(
        create_df(spark, "key string, value long", rows), ["key"], "value", percents, {}
    )
    assert rows_of(result) == ordered(
        (
            name,
            *(
                sorted(values)[-(-p * len(values) // 100) - 1] if values else None
                for p in percents.values()
            ),
        )
        for name, values in groups.items()
    )


def test_apportion_allocates_full_amount(spark, either_plan):
    cases = {
        "thirds": (100, [1, 1, 1], [34, 33, 33]),
        "negative": (-100, [1, 1, 1], [-33, -33, -34]),
        "largest remainder": (10, [1, 5, 1], [2, 7, 1]),
        "many": (3, [1] * 20, [1] * 3 + [0] * 17),
        "beyond 64 bits": (
            4 * 10**18 + 1,
            [10**18, 3 * 10**18],
            [10**18, 3 * 10**18 + 1],
        ),
    }
    rows = [
        (name, recipient, amount, weight, sum(weights))
        for name, (amount, weights, _) in cases.items()
        for recipient, weight in enumerate(weights)
    ]
    recipients_df = create_df(
        spark,
        "key string, taker long, amount long, weight long, total_weight long",
        rows,
    )
    assert rows_of(
        apportion(recipients_df, ["key"], "taker"), "key taker share"
    ) == ordered(
        (name, recipient, share)
        for name, (_, _, shares) in cases.items()
        for recipient, share in enumerate(shares)
    )


def test_instalments_preserve_totals_stay_proportional_and_never_overallocate(
    spark, either_plan
):
    rng = random.Random(2)
    groups = [
        [5],
        [6, 6, 2],
        [1] * 9,
        [rng.randint(1, 50) for _ in range(21)],
        [10**18, 3 * 10**18, 1],
    ]
    recipients, instalments = [], []
    for key, weights in enumerate(groups):
        total = sum(weights)
        cumulative_paid = sorted(
            {*range(min(total, 15)), *(rng.randint(0, total) for _ in range(5)), total}
        )
        recipients += [
            (key, recipient, weight) for recipient, weight in enumerate(weights)
        ]
        instalments += [
            (key, *interval) for interval in zip(cumulative_paid, cumulative_paid[1:])
        ]
    result = apportion_instalments(
        create_df(spark, "key long, paid_before long, paid_after long", instalments),
        create_df(spark, "key long, taker long, weight long", recipients),
        ["key"],
        "taker",
    )
    shares = {row[:-1]: row[-1] for row in rows_of(result)}
    allocated = Counter()
    for key, paid_before, paid_after in instalments:
        weights = groups[key]
        payments = [
            shares.get((key, paid_before, paid_after, recipient), 0)
            for recipient in range(len(weights))
        ]
        assert sum(payments) == paid_after - paid_before
        for recipient, weight in enumerate(weights):
            allocated[key, recipient] += payments[recipient]
            exact_share = Fraction(paid_after * weight, sum(weights))
            assert (
                abs(allocated[key, recipient] - exact_share)
                <= (len(weights) - 1).bit_length() / 2
            )
    assert allocated == {
        (key, recipient): weight for key, recipient, weight in recipients
    }


@hypothesis_settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.booleans()),
        min_size=1,
        max_size=25,
        unique_by=lambda event: event[0],
    ),
    st.integers(1, 40),
    st.data(),
)
def test_resolved_block_matches_agree_with_full_group_matching(points, max_gap, data):
    events = sorted(
        (time, is_left, f"{i:02}") for i, (time, is_left) in enumerate(points)
    )
    start = data.draw(st.integers(0, len(events) - 1))
    end = data.draw(st.integers(start + 1, len(events)))
    nearest = [
        {event[1]: event for event in side}.values()
        for side in (events[:start], events[end:][::-1])
    ]
    block = [(*event, False) for event in events[start:end]] + [
        (*event, True) for side in nearest for event in side
    ]

    expected = match_pairs_greedily(events, max_gap)
    results = match_block_events(block, max_gap)
    for _, is_left, event_id, matched_id, gap, is_resolved in results:
        assert (
            not is_resolved
            or ((event_id, matched_id, gap) if is_left else (None, event_id, None))
            in expected
        )
        assert is_resolved or end - start < len(events)
    returned_ids = [
        returned_id for result in results for returned_id in result[2:4] if returned_id
    ]
    assert sorted(returned_ids) == sorted(event[2] for event in events[start:end])


def test_matching_handles_chained_and_nested_pairs_across_blocks(spark, either_plan):
    rng = random.Random(3)
    groups = {
        "chain": [(time * 5, time % 2 == 0, f"c{time:02}") for time in range(15)],
        "nest": [
            (time + 20 * (time > 6), time <= 6, f"n{time:02}") for time in range(14)
        ],
        "random": [
            (time, rng.random() < 0.5, f"r{time}")
            for time in rng.sample(range(300), 30)
        ],
        "alone": [(1, True, "a")],
    }
    rows = [(key, *event) for key, events in groups.items() for event in events]
    result = match_nearest(
        create_df(spark, "key string, time long, is_left boolean, id string", rows),
        ["key"],
        30,
    )
    assert rows_of(result) == ordered(
        (key, *pair) for key in groups for pair in match_pairs_greedily(groups[key], 30)
    )


def test_components_span_long_chains_and_hubs(spark):
    rng = random.Random(4)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, spoke) for spoke in range(300, 400)),
        (500, 500),
        (600, 601),
        (601, 600),
    ]
    expected = [
        (node, root)
        for node, root in find_connected_components(edges).items()
        if node != root
    ]
    assert rows_of(
        connected_components(create_df(spark, "a long, b long", edges))
    ) == ordered(expected)


def test_itemset_counts_are_exact_with_large_baskets(spark):
    rng = random.Random(5)
    small_baskets = [rng.sample(range(12), rng.randint(1, 4)) for _ in range(60)]
    large_baskets = [
        [*rng.sample(range(12), 6), *rng.sample(range(12, 40), 14)] for _ in range(7)
    ]
    baskets = small_baskets + large_baskets
    counts = Counter(
        subset
        for items in baskets
        for size in (2, 3, 4)
        for subset in combinations(sorted(items), size)
    )
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    result = find_frequent_itemsets(
        create_df(spark, "basket long, item long", basket_items), lambda _: 4, 4
    )
    actual = {tuple(row["items"]): row.baskets for row in result.collect()}
    assert actual == {items: count for items, count in counts.items() if count >= 4}
    assert {len(items) for items in actual} == {2, 3, 4}
