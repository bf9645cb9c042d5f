"""Test that sampling one circular range per source repeats each document as often as the mix plan specifies."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyloom.llm.mixing import MixConfig, mix_sources, sample_mixed_documents
from tallyloom.llm.queries import rotating_weights
from tallyloom.llm.rows import read_documents, row_key


def assert_follows_plan(docs, config, size=None) -> Counter:
    row_counts = Counter()
    total_sizes = Counter()
    sampled_sizes = Counter()
    for planned_doc in (
        mix_sources(docs, config, size=size).documents.filter("size > 0").collect()
    ):
        key = planned_doc.row, planned_doc.source
        row_counts[key] += 1
        total_sizes[key] += planned_doc.size
        sampled_sizes[key] += planned_doc.taken
    expected = Counter(
        {
            key: row_counts[key] * int(sampled_sizes[key] / total_sizes[key] + 0.5)
            for key in row_counts
        }
    )
    mixed_df = sample_mixed_documents(docs, config, size=size)
    assert mixed_df.columns == docs.columns
    assert (
        Counter(map(tuple, mixed_df.select(row_key(), "source").collect())) == expected
    )
    return expected


@pytest.mark.parametrize("folder", ["odd", "empty"])
def test_sampling_matches_plan_for_edge_case_corpora(spark, request, folder):
    assert_follows_plan(
        read_documents(spark, request.getfixturevalue(folder)),
        MixConfig(rotating_weights),
    )


def test_sampling_matches_plan_across_ranges_and_source_sizes(spark):
    """Cover sources of 1 to 119 documents, collisions with internal column names, and a nullable size column."""
    docs = spark.range(3600).select(
        F.col("id").alias("doc_id"),
        F.lit("word").alias("text"),
        F.nullif(F.floor(F.sqrt("id")), F.lit(30)).cast("string").alias("source"),
        F.nullif(F.pmod(F.xxhash64("id"), F.lit(40)) - 2, F.lit(7)).alias("copies"),
        F.lit(0).alias("arc"),
    )
    expected = assert_follows_plan(
        docs, MixConfig(rotating_weights, block_tokens=8, seed=3), F.col("copies")
    )
    assert set(expected.values()) == {0, 1, 2, 3}


def test_sampling_avoids_shuffle_with_auto_broadcast_disabled(
    spark, odd, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sample_mixed_documents(
        read_documents(spark, odd), MixConfig(rotating_weights)
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1
