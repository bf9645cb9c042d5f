"""Exact deduplication that avoids partition skew when one text makes up much of the corpus.

Duplicates are merged in three stages: within each task, then by digest and salt, then by digest. Each stage emits
one copy of the content per group and compares full contents. The digest is only used for partitioning, so hash
collisions never merge distinct texts.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.columns import WHITESPACE_PATTERN
from tallyloom.llm.rows import doc_id, filter_kept_rows, row_key, text
from tallyloom.llm.sieve import BloomFilteredKeys
from tallyloom.llm.workers import map_batches
from tallyloom.operators.joins import filter_by_keys
from tallyloom.sources.scratch import materialize, scratch_scope

NUM_SALTS = 64


def without_spaces(value: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return F.regexp_replace(value, WHITESPACE_PATTERN, "")


def sha256(value: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 text as lowercase hex."""
    return F.sha2(value, 256)


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_spaces,
    digest: Callable[[Column], Column] = sha256,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Return ``row``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Texts are duplicates if they are equal after normalization. Each group keeps the row whose original text has the
    most code points, breaking ties by smallest ID, nulls last. Null text is treated as empty. Identical rows are
    counted individually, and only one of them can be kept. Other columns are ignored, and empty input produces
    empty output.

    A first pass finds digests that occur more than once. Only their texts are shuffled in the three-stage merge.
    """
    rows = docs.select(row_key(), doc_id(), text())
    content = normalize(F.col("text"))
    with scratch_scope() as persist_result:
        digests = materialize(
            rows.select("row", "doc_id", digest(content).alias("digest"))
        )
        duplicate_digests = digests.groupBy("digest").count().filter("count > 1")
        candidates = BloomFilteredKeys.of(
            "row", filter_by_keys(digests, duplicate_digests, "digest")
        )
        singleton_cols = {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
        contents = candidates.rows_of(rows).select(
            content.alias("content"), _dedup_sort_key().alias("claim")
        )
        resolved = _resolve_duplicates(
            contents.withColumn("digest", digest(F.col("content"))), salts
        )
        return persist_result(
            resolved.unionByName(
                candidates.other_rows_of(digests).withColumns(singleton_cols)
            )
        )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    return filter_kept_rows(docs, find_exact_duplicates(docs, **options))


def _dedup_sort_key() -> Column:
    """Build the sort key for rows in a duplicate group. The row with the smallest key is kept."""
    return F.struct(
        (-F.length("text")).alias("brevity"),
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        "row",
    )


def _resolve_duplicates(contents: DataFrame, salts: int) -> DataFrame:
    sort_key_type = contents.schema["claim"].dataType.simpleString()
    local_groups = map_batches(
        contents.sortWithinPartitions("digest", "content", "claim"),
        _collapse_runs,
        f"digest string, content string, members array<{sort_key_type}>",
    ).withColumns({"best": F.col("members")[0], "copies": F.size("members")})
    local_groups = local_groups.withColumn(
        "salt", F.pmod(F.xxhash64("best", "copies"), F.lit(salts))
    )
    salted_groups = materialize(_merge_groups(local_groups, "digest", "salt"))

    salt_group_key = F.col("best").alias("salt_best")
    global_groups = _merge_groups(
        salted_groups.filter("wins").select(
            "digest", "content", "best", "copies", "salt", salt_group_key
        ),
        "digest",
    )
    members = salted_groups.select(
        "salt", salt_group_key, "members", F.col("wins").alias("wins_salt")
    )
    members = members.join(global_groups, ["salt", "salt_best"]).select(
        "*", F.posexplode("members").alias("place", "member")
    )
    return members.select(
        "member.row",
        "member.doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("wins") & F.col("wins_salt") & (F.col("place") == 0)).alias("kept"),
        "digest",
    )


def _collapse_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse each run of equal content in a sorted batch into one row listing its members' sort keys."""
    for batch in filter(len, batches):
        is_boundary = pc.not_equal(
            batch["content"][1:], batch["content"][:-1]
        ).to_numpy(zero_copy_only=False)
        offsets = np.flatnonzero(np.concatenate([[True], is_boundary, [True]])).astype(
            np.int32
        )
        first_rows = batch.select(["digest", "content"]).take(offsets[:-1])
        yield first_rows.append_column(
            "members", pa.ListArray.from_arrays(offsets, batch["claim"])
        )


def _merge_groups(groups: DataFrame, *keys: str) -> DataFrame:
    """Set the minimum ``best`` and total ``copies`` on all groups with equal keys and content.

    Only the first group is flagged with ``wins`` and retains its content; the others get null.
    """
    window = Window.partitionBy(*keys, "content").orderBy("best")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged = groups.repartition(*keys).withColumns(
        {
            "wins": F.row_number().over(window) == 1,
            "best": F.first("best").over(unbounded_window),
            "copies": F.sum("copies").over(unbounded_window),
        }
    )
    return merged.withColumn("content", F.when(F.col("wins"), F.col("content")))
