"""Test exact deduplication against reference SQL, and with hash collisions and skewed data."""

from collections import Counter

from pyspark.sql import functions as F

from tallyloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tallyloom.llm.plain_sql import EXACT_COPIES
from tallyloom.llm.queries import exact_copies
from tallyloom.llm.rows import read_documents
from tests.helpers import rows_of
from tests.llm.corpora import assert_matches_sql, documents


def test_exact_duplicates_match_sql(spark, corpus):
    assert_matches_sql(exact_copies(spark, corpus), corpus, EXACT_COPIES)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = documents(
        spark, ["ab", "a b", "ba", "b\ta", "b a", "c", None, " "]
    ).repartition(4)
    result = find_exact_duplicates(docs, digest=lambda content: F.lit("same"), salts=2)
    keep_ids = [1, 1, 3, 3, 3, 5, 7, 7]
    assert rows_of(result, "doc_id keep_id group_size kept") == [
        (doc_id, keep_id, keep_ids.count(keep_id), doc_id == keep_id)
        for doc_id, keep_id in enumerate(keep_ids)
    ]


def test_skewed_text_is_grouped_across_batches_tasks_and_salts(
    spark, settings, either_plan
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    text = F.when(F.col("id") % 3 == 1, "the same").otherwise(
        F.col("id").cast("string")
    )
    docs = spark.range(9000, numPartitions=8).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    groups = Counter(
        rows_of(
            find_exact_duplicates(docs).filter("doc_id % 3 = 1"),
            "keep_id group_size kept",
        )
    )
    assert groups == {(1, 3000, False): 2999, (1, 3000, True): 1}


def test_drop_exact_duplicates_returns_kept_rows_and_preserves_schema(
    spark, odd, either_plan
):
    docs = read_documents(spark, odd)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows_of(deduplicated_df, "doc_id") == rows_of(
        find_exact_duplicates(docs).filter("kept"), "doc_id"
    )
