from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyloom.llm.near_dedup import drop_near_duplicates
from tallyloom.llm.rows import read_documents
from tallyloom.llm.sieve import MAX_WORDS_SETTING, BloomFilteredKeys

ROWS, STEP = 20_000, 20


@pytest.fixture
def table(spark):
    """Return a DataFrame with two rows per key and two rows with a null key."""
    keys_df = spark.range(-1, ROWS).select(
        F.when(F.col("id") >= 0, F.col("id").cast("string")).alias("row")
    )
    return keys_df.union(keys_df)


def make_sieved_keys(spark, end=ROWS) -> BloomFilteredKeys:
    return BloomFilteredKeys(
        spark.range(0, end, STEP).select(F.col("id").cast("string").alias("row"))
    )


def count_row_occurrences(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize(
    "max_words", [10**6, 40, 1], ids=["roomy", "crowded", "overfull"]
)
@pytest.mark.parametrize("end", [ROWS, 0], ids=["some keys", "no keys"])
def test_semi_and_anti_joins_are_exact_and_preserve_duplicates(
    spark, table, large_data_plans, settings, max_words, end
):
    settings({MAX_WORDS_SETTING: str(max_words)})
    keys = make_sieved_keys(spark, end)
    expected = Counter({(str(key),): 2 for key in range(0, end, STEP)})
    assert count_row_occurrences(keys.rows_of(table)) == expected
    assert (
        count_row_occurrences(keys.other_rows_of(table))
        == count_row_occurrences(table) - expected
    )


def test_bloom_filter_has_low_false_positive_rate(spark, table, large_data_plans):
    candidates_df, _ = make_sieved_keys(spark).sift(table)
    assert 0 <= candidates_df.count() - 2 * ROWS // STEP < 0.02 * table.count()


@pytest.mark.parametrize(
    "pick", [BloomFilteredKeys.rows_of, BloomFilteredKeys.other_rows_of]
)
def test_bloom_filter_is_applied_before_shuffle(spark, large_data_plans, capsys, pick):
    pick(
        make_sieved_keys(spark),
        spark.range(ROWS).select(F.col("id").cast("string").alias("row")),
    ).explain()
    exact_join_subplan = capsys.readouterr().out.partition("SortMergeJoin")[2]
    assert (
        "BroadcastHashJoin"
        in exact_join_subplan.partition("Exchange hashpartitioning")[2]
    )


def test_near_dedup_result_is_unchanged_when_keys_exceed_broadcast_limit(
    spark, odd, request
):
    docs = read_documents(spark, odd).select("doc_id", "text")
    broadcast_result = count_row_occurrences(drop_near_duplicates(docs))
    request.getfixturevalue("large_data_plans")
    assert (
        count_row_occurrences(drop_near_duplicates(docs))
        == broadcast_result
        != count_row_occurrences(docs)
    )
