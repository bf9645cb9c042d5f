"""Cluster near-duplicates using MinHash LSH, sequential Bayesian pruning and exact Jaccard verification.

Candidate pairs are never materialized. Texts that share an LSH bucket are sorted together and partitioned into blocks
of bounded size. Each task processes a *tile* of one or two blocks, tests the candidates that are not yet connected,
and returns a spanning forest.

1. Compare each block with itself and with the *pivot* (minimum node) of each of its buckets. This resolves every bucket
   contained in a single block, and connects even a very large group of near-duplicates in linear time.
2. For the remaining buckets, reassign blocks using the groups found so far. Compare two blocks only if one contains a
   node outside the bucket's most common group, which still covers every candidate pair across groups.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.minhash import Shingles, SimilarityConfig
from tallyloom.llm.rows import doc_id, filter_kept_rows, row_key, text
from tallyloom.llm.sieve import BloomFilteredKeys
from tallyloom.llm.workers import map_batches, split_batches, tidy_worker
from tallyloom.operators.components import connected_components
from tallyloom.operators.joins import lookup
from tallyloom.operators.ordered import add_preceding_aggregates
from tallyloom.sources.scratch import materialize, scratch_scope

BLOCK_BYTES = 4 * 2**20
SKETCH_BYTES = 1024
PORTION_BYTES = 2**19


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``row``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Each connected component of near-duplicates is labeled with its smallest document id, nulls last. Only that row is
    kept, and only once if it is duplicated. Every edge is verified on the full shingle sets. Null and blank texts have
    no shingles and never match, even as exact duplicates. Other columns are ignored; empty input gives empty output.
    ``block_bytes`` limits the text size per block and does not affect the result.
    """
    rows = docs.select(row_key(), doc_id(), text())
    with scratch_scope() as retain:
        sketches = _compute_sketches(rows, similarity)
        # Collapse exact duplicates into one node, identified by their first row, so each text is searched once.
        nodes = sketches.filter("n_shingles > 0").groupBy("digest")
        nodes = nodes.agg(
            F.min("serial").alias("node"),
            F.min("row").alias("row"),
            F.first("buckets").alias("buckets"),
        )
        nodes = materialize(nodes)
        members = materialize(_find_shared_buckets(nodes))
        components = _find_duplicate_components(
            members, _get_candidate_texts(rows, nodes, members), similarity, block_bytes
        )

        labels = _relabel(
            nodes.select("digest", F.col("node").alias("group")), components
        )
        labeled = lookup(sketches.drop("buckets"), labels, "digest")
        sort_key = F.struct(
            F.isnull("doc_id").alias("unnamed"), "doc_id", "row", "serial"
        )
        canonical_rows = labeled.groupBy("group").agg(F.min(sort_key).alias("first"))
        joined = lookup(labeled, canonical_rows, "group").withColumn(
            "first", F.coalesce("first", sort_key)
        )
        is_canonical = (F.col("first.serial") == F.col("serial")).alias("kept")
        return retain(
            joined.select(
                "row",
                "doc_id",
                "n_shingles",
                F.col("first.doc_id").alias("component_id"),
                is_canonical,
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs`` using ``find_near_duplicates``, preserving all columns."""
    return filter_kept_rows(docs, find_near_duplicates(docs, similarity))


def _compute_sketches(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute a unique ``serial``, the text ``digest``, ``n_shingles`` and the LSH ``buckets`` for each row."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, PORTION_BYTES):
            shingles = Shingles(chunk["text"], similarity.shingle_words)
            buckets = pa.FixedSizeListArray.from_arrays(
                similarity.band_keys(shingles).ravel(), similarity.bands
            )
            with_counts = chunk.drop_columns("text").append_column(
                "n_shingles", pa.array(map(len, shingles.sets()))
            )
            yield with_counts.append_column(
                "buckets", buckets.cast(pa.list_(pa.int64()))
            )

    schema = (
        "row string, doc_id long, digest binary, n_shingles long, buckets array<long>"
    )
    sketches = map_batches(
        rows.withColumn("digest", F.unhex(F.sha2("text", 256))),
        sketch_partition,
        schema,
    )
    return materialize(sketches.withColumn("serial", F.monotonically_increasing_id()))


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``bucket`` and ``pivot`` for each member of a bucket with more than one node."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return lookup(entries, shared.drop("size"), "bucket", "inner")


def _get_candidate_texts(
    rows: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return ``node``, ``text``, ``bytes`` and ``home`` (the node's minimum pivot, usually shared by near-duplicates)."""
    min_pivots = members.groupBy("node").agg(F.min("pivot").alias("home"))
    min_pivots = materialize(nodes.select("node", "row").join(min_pivots, "node"))
    texts = BloomFilteredKeys(min_pivots.select("row")).rows_of(
        rows.select("row", "text")
    )
    texts = texts.dropDuplicates(["row"]).join(min_pivots, "row")
    return materialize(
        texts.select(
            "node",
            "home",
            "text",
            (F.octet_length("text") + SKETCH_BYTES).alias("bytes"),
        )
    )


def _find_duplicate_components(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the minimum node in its component. Roots themselves are omitted."""
    blocks = _assign_blocks(texts.withColumn("group", F.col("node")), block_bytes)
    non_pivots = materialize(members.filter("node != pivot").join(blocks, "node"))
    assignments = non_pivots.select(
        _block_pair("block", "block"), F.explode(F.array("node", "pivot")).alias("node")
    )
    roots = connected_components(_compare(assignments, blocks, texts, similarity))

    split_buckets = (
        non_pivots.groupBy("bucket")
        .agg((F.min("block") < F.max("block")).alias("torn"))
        .filter("torn")
    )
    unresolved = materialize(
        lookup(
            non_pivots.select("bucket", "node"),
            split_buckets.select("bucket"),
            "bucket",
            "left_semi",
        )
    )
    if unresolved.isEmpty():
        return roots
    grouped = _relabel(
        texts.join(unresolved, "node", "left_semi").withColumn("group", F.col("node")),
        roots,
    )
    blocks = _assign_blocks(grouped, block_bytes)
    assignments = _assign_nodes_to_block_pairs(
        materialize(unresolved.join(blocks, "node"))
    )
    merged_roots = connected_components(
        _compare(assignments, blocks, texts, similarity)
    )
    return (
        _relabel(roots.toDF("member", "group"), merged_roots)
        .toDF("node", "root")
        .unionByName(merged_roots)
    )


def _relabel(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each ``group`` label with its root, if it has one."""
    joined = lookup(rows, roots.withColumnRenamed("node", "group"), "group")
    return joined.withColumn("group", F.coalesce("root", "group")).drop("root")


def _assign_blocks(nodes: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each ``node`` a ``block`` by cumulative size, ordering by ``home`` and ``group`` to co-locate related nodes."""
    sort_cols = ["home", "group", "node"]
    with_offsets = add_preceding_aggregates(
        nodes.select(*sort_cols, "bytes"),
        [],
        sort_cols,
        sums={"offset": F.col("bytes")},
    )
    return materialize(
        with_offsets.select(
            "node", "group", F.floor(F.col("offset") / block_bytes).alias("block")
        )
    )


def _block_pair(left_col: str, right_col: str) -> Column:
    return F.struct(
        F.least(left_col, right_col).alias("low"),
        F.greatest(left_col, right_col).alias("high"),
    ).alias("tile")


def _assign_nodes_to_block_pairs(members: DataFrame) -> DataFrame:
    """Return (``tile``, ``node``) assignments covering every pair of nodes in the same bucket but different groups."""
    only_group = F.when(F.min("group") == F.max("group"), F.min("group"))
    bucket_blocks = members.groupBy("bucket", "block").agg(
        only_group.alias("only_group")
    )
    main_group = F.mode("only_group", deterministic=True).over(
        Window.partitionBy("bucket")
    )
    bucket_blocks = materialize(
        bucket_blocks.withColumn(
            "inside", F.coalesce(F.col("only_group") == main_group, F.lit(False))
        )
    )
    block_pairs = bucket_blocks.filter("NOT inside").join(
        bucket_blocks.select("bucket", F.col("block").alias("partner")), "bucket"
    )
    block_pairs = block_pairs.filter("block != partner OR only_group IS NULL")
    block_col = F.explode(F.array_distinct(F.array("block", "partner"))).alias("block")
    tile_blocks = block_pairs.select(
        "bucket", _block_pair("block", "partner"), block_col
    ).distinct()
    return members.join(tile_blocks, ["bucket", "block"]).select("tile", "node")


def _compare(
    seats: DataFrame, blocks: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the nodes that ``seats`` assigns to each tile and return edges between matching groups."""

    def find_edges(tile: pa.Table) -> pa.Table:
        old_groups = tile["group"].to_numpy()
        is_single_block = tile["low"][0] == tile["high"][0]
        sides = np.arange(len(tile)) if is_single_block else tile["block"].to_numpy()
        with tidy_worker():
            new_groups = merge_near_duplicates(
                tile["text"].combine_chunks(), old_groups, sides, similarity
            )
        edges = np.unique(
            np.column_stack([old_groups, new_groups])[old_groups != new_groups], axis=0
        )
        return pa.table({"group": edges[:, 0], "joins": edges[:, 1]})

    tile_texts = (
        seats.distinct()
        .join(blocks, "node")
        .join(texts, "node")
        .select("tile.*", "block", "group", "text")
    )
    return tile_texts.groupBy("low", "high").applyInArrow(
        find_edges, "group long, joins long"
    )


def merge_near_duplicates(
    texts: pa.Array, groups: np.ndarray, sides: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Merge groups with near-duplicates on different ``sides`` under their minimum label; return each text's label."""
    shingles = Shingles(texts, similarity.shingle_words)
    signatures, shingle_sets, groups = (
        similarity.signatures(shingles),
        shingles.sets(),
        groups.copy(),
    )
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    shingle_sets, in_query = np.split(shingle_ids, np.cumsum(sizes)[:-1]), np.zeros(
        len(vocabulary), bool
    )
    for query_idx, candidates in _iter_lsh_candidates(similarity.band_keys(shingles)):
        candidates = candidates[
            (groups[candidates] != groups[query_idx])
            & (sides[candidates] != sides[query_idx])
        ]
        candidates = similarity.survivors(signatures, query_idx, candidates)
        if not len(candidates):
            continue
        in_query[shingle_sets[query_idx]] = True
        hits = in_query[
            np.concatenate([shingle_sets[candidate] for candidate in candidates])
        ]
        in_query[shingle_sets[query_idx]] = False
        overlaps = np.add.reduceat(
            hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        matched_groups = np.append(
            groups[
                candidates[
                    similarity.is_reached(overlaps, sizes[query_idx], sizes[candidates])
                ]
            ],
            groups[query_idx],
        )
        groups[np.isin(groups, matched_groups)] = matched_groups.min()
    return groups


def _iter_lsh_candidates(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with the indices of later rows that share a band key, skipping rows with no candidates."""
    order = np.argsort(keys.ravel(), kind="stable")
    sorted_keys = keys.ravel()[order]
    row_indices = order // keys.shape[1]
    positions = np.argsort(order).reshape(keys.shape)
    bucket_ends = np.searchsorted(sorted_keys, sorted_keys, side="right")[positions]
    for query_idx in np.flatnonzero((bucket_ends > positions + 1).any(axis=1)):
        is_candidate = np.zeros(len(keys), bool)
        for position, end in zip(
            positions[query_idx].tolist(), bucket_ends[query_idx].tolist()
        ):
            is_candidate[row_indices[position + 1 : end]] = True
        yield query_idx, np.flatnonzero(is_candidate)
