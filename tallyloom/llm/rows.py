"""Helpers for building document row keys and applying keep/drop decisions with minimal shuffling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.sieve import BloomFilteredKeys


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents.parquet`` of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_key() -> Column:
    """Return a compact, non-null key shared only by rows with the same id and text."""
    return F.concat_ws(":", doc_id(), F.hex(F.xxhash64(text()))).alias("row")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return the ``row`` key with the original columns nested in a ``document`` struct to avoid name collisions."""
    return docs.select(row_key(), F.struct("*").alias("document"))


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents by ``decisions`` (``row``, ``kept``), retaining one copy of rows marked both kept and dropped.

    Only the keys of dropped rows are joined, so most texts are not shuffled (see ``BloomFilteredKeys``).
    """
    dropped_keys = BloomFilteredKeys.of("row", decisions.filter(~F.col("kept")))
    duplicate_keys = BloomFilteredKeys.of(
        "row", dropped_keys.rows_of(decisions.filter("kept"))
    )
    deduplicated = duplicate_keys.rows_of(with_row_key(docs)).groupBy("row")
    deduplicated = deduplicated.agg(
        F.min_by("document", F.to_json("document")).alias("document")
    )
    return (
        dropped_keys.other_rows_of(with_row_key(docs))
        .unionByName(deduplicated)
        .select("document.*")
    )
