"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size token blocks.

Blocks are allocated shard by shard. Each block goes to the source with the highest quotient
claim / (2 * allocated blocks + 1), so every shard has integer quotas and every prefix of the mix is proportional. In
apportionment terms, a ``party`` is a source, a ``seat`` is an allocated block, a ``claim`` is a source's target block
count and ``house`` is the total block count.

Each source fills its quotas from a ring (a seeded circular ordering) of its documents, starting at a seeded block.
Blocks are read consecutively, so only the documents at either end of the sampled range are partially sampled.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.money import floor_div
from tallyloom.llm.columns import WORD_PATTERN, words
from tallyloom.llm.rows import doc_id, with_row_key, row_key, text
from tallyloom.llm.workers import map_batches
from tallyloom.operators.joins import large, lookup
from tallyloom.operators.ordered import add_preceding_aggregates
from tallyloom.sources.scratch import materialize, scratch_scope

MAX_SOURCES = 100_000
Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings. Sizes are in tokens, as measured by the ``size`` argument of ``mix_sources``.

    Attributes:
        weights: A mapping from source to weight, or a function that builds one from the source names (sorted by
            code point, nulls last). Sources without a weight are excluded.
        volume: Size of the mix as a fraction of the total input size.
        max_epochs: Maximum times a token is sampled. A source's shortfall is redistributed to the others by weight.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 256
    shard_blocks: int = 65_536
    seed: int = 0

    def __post_init__(self):
        if (
            self.volume < 0
            or min(self.max_epochs, self.block_tokens, self.shard_blocks) < 1
        ):
            raise ValueError(
                "volume cannot be negative, and epochs, blocks and shards cannot be empty"
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan returned by ``mix_sources``.

    Attributes:
        quotas: Number of ``blocks`` per ``shard`` and ``source``.
        pieces: Token spans per document and sampled block: ``shard``, ``source``, ``doc_id``, ``start`` and ``length``.
        documents: One row per input row, with ``row``, ``doc_id``, ``source``, ``size``, ``source_size``, the source's
            ``target`` and ``taken`` (tokens sampled from the document, including repeats).
    """

    quotas: DataFrame
    pieces: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    source: str = "source",
    size: Column | None = None,
) -> MixPlan:
    """Build a deterministic mix plan for ``docs``. ``size`` defaults to each document's word count.

    A source's sampled token count is within about one block per epoch of its target; its last block may be partial.
    Ties go to the earlier source. Null sources form their own group. Null and empty texts have size 0 and are never
    sampled. Duplicate rows count as separate documents. Other columns are ignored; empty input gives an empty plan.
    Only one total per source is collected to the driver. Raises ``ValueError`` for more than ``MAX_SOURCES`` sources.
    """
    size = F.size(words(text())) if size is None else F.greatest(size, F.lit(0))
    source_col = F.col(source).cast("string").alias("source")
    with scratch_scope() as retain:
        doc_sizes = materialize(
            docs.select(
                row_key(), doc_id(), source_col, size.cast("long").alias("size")
            )
        )
        plan = _plan_sources(doc_sizes, config)
        sources = F.broadcast(docs.sparkSession.createDataFrame(plan))
        joined = doc_sizes.join(sources, F.col("source").eqNullSafe(F.col("name")))
        joined = joined.withColumn("lot", _ring_position(config.seed)["lot"])
        doc_offsets = retain(
            add_preceding_aggregates(
                joined,
                ["party"],
                ["lot", "row"],
                sums={"position": F.col("size")},
                split=True,
            )
        )

    total_blocks = round(float(np.sum(plan["claim"].to_numpy())))
    quotas = map_batches(
        docs.sparkSession.range(-(-total_blocks // config.shard_blocks)),
        _compute_shard_quotas,
        "shard long, party long, first_seat long, blocks long",
        claims=plan["claim"].to_numpy(),
        caps=plan["ring_blocks"].to_numpy() * config.max_epochs,
        house=total_blocks,
        shard_blocks=config.shard_blocks,
    )
    quotas = materialize(quotas).join(sources, "party")
    blocks = large(_select_blocks(quotas, config.seed))
    pieces = _split_at_block_boundaries(doc_offsets, config.block_tokens).join(
        blocks, ["party", "block"]
    )
    sampled_tokens = pieces.groupBy("party", "position", "size").agg(
        F.sum("length").alias("taken")
    )
    documents = lookup(
        doc_offsets, sampled_tokens, ["party", "position", "size"]
    ).fillna({"taken": 0})
    return MixPlan(
        quotas.select("shard", F.col("name").alias("source"), "blocks"),
        pieces.select("shard", "source", "doc_id", "start", "length"),
        documents.select(
            "row", "doc_id", "source", "size", "source_size", "target", "taken"
        ),
    )


def sample_mixed_documents(
    docs: DataFrame,
    config: MixConfig,
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Return each row of ``docs`` once per time it is sampled. A partial sample counts if it covers at least half.

    The text is never shuffled. Each source's sample is a number of full epochs plus one contiguous range, so one row
    per source determines every document's copy count. At most ``MAX_SOURCES`` such rows are broadcast.
    """
    with scratch_scope() as retain:
        sampling_ranges = retain(
            _compute_sampling_ranges(
                mix_sources(docs, config, source, size).documents, config.seed
            )
        )
    has_tokens = text().rlike(WORD_PATTERN) if size is None else size.cast("long") > 0
    same_source = F.col("document")[source].cast("string").eqNullSafe(F.col("source"))
    joined = with_row_key(docs.filter(has_tokens)).join(
        F.broadcast(sampling_ranges), same_source
    )
    in_range = _ring_position(config.seed).between(
        F.col("arc.first"), F.col("arc.last")
    )
    copies = F.when(in_range, F.col("arc.copies")).otherwise(F.col("copies_elsewhere"))
    return joined.select(
        "document", F.explode(F.array_repeat(F.lit(0), copies))
    ).select("document.*")


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_epochs: int
) -> list[Fraction]:
    """Allocate ``volume * sum(sizes)`` by weight, redistributing any excess over ``max_epochs`` times a source's size."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights cannot be negative")
    shares = [Fraction(weight) for weight in weights]
    remaining_tokens = Fraction(volume) * sum(sizes)
    remaining_shares = sum(shares)
    targets = [Fraction(0)] * len(sizes)
    for idx in sorted(
        (idx for idx, share in enumerate(shares) if share),
        key=lambda i: sizes[i] / shares[i],
    ):
        targets[idx] = min(
            remaining_tokens * shares[idx] / remaining_shares,
            Fraction(max_epochs * sizes[idx]),
        )
        remaining_tokens = remaining_tokens - targets[idx]
        remaining_shares = remaining_shares - shares[idx]
    return targets


def apportion_sainte_lague(
    claims: np.ndarray, caps: np.ndarray, house: int
) -> np.ndarray:
    """Allocate ``house`` seats by highest quotient claim / (2 * seats + 1), limiting each party to its cap.

    Uses binary search for the cutoff quotient instead of allocating one seat at a time. Ties go to the earlier party.
    """

    def seats_at(scale: float) -> np.ndarray:
        return np.minimum(np.floor(claims * scale + 0.5), caps).astype(np.int64)

    house = min(house, caps[claims > 0].sum())
    low, high = 0.0, 1.0
    while seats_at(high).sum() < house:
        high *= 2
    while (
        seats_at(low).sum() < house < seats_at(high).sum() and high - low > 1e-14 * high
    ):
        middle = (low + high) / 2
        low, high = (middle, high) if seats_at(middle).sum() < house else (low, middle)
    seats = seats_at(low)
    tied = seats_at(high) - seats
    return seats + np.clip(house - seats.sum() - (np.cumsum(tied) - tied), 0, tied)


def _ring_position(seed: int) -> Column:
    """Return the seeded sort key that orders documents within a source's ring."""
    return F.struct(F.xxhash64(F.lit(seed), "row").alias("lot"), "row")


def _compute_sampling_ranges(planned_docs: DataFrame, seed: int) -> DataFrame:
    """Return each source's sort key range ``arc`` (first, last, copies) and the count outside it, ``copies_elsewhere``.

    The copy count changes at most twice along a ring, so the last distinct count to appear covers a contiguous range.
    """
    doc_copies = planned_docs.filter("size > 0").groupBy("source", "row")
    doc_copies = doc_copies.agg(
        F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies")
    )
    sort_key = _ring_position(seed)
    ranges = doc_copies.groupBy("source", "copies").agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    return ranges.groupBy("source").agg(
        F.max(F.struct("first", "last", "copies")).alias("arc"),
        F.min_by("copies", "first").alias("copies_elsewhere"),
    )


def _plan_sources(doc_sizes: DataFrame, config: MixConfig) -> pa.Table:
    """Compute each source's available and target size, in both tokens and blocks."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    totals = dict(sorted(totals, key=lambda row: (row[0] is None, row[0])))
    names, sizes = list(totals), list(totals.values())
    weights = config.weights(names) if callable(config.weights) else config.weights
    targets = compute_capped_targets(
        sizes,
        [weights.get(name, 0) for name in names],
        config.volume,
        config.max_epochs,
    )
    block_counts = [-(-size // config.block_tokens) for size in sizes]
    target_blocks = [
        target * num_blocks / (size or 1)
        for target, num_blocks, size in zip(targets, block_counts, sizes)
    ]
    return pa.table(
        {
            "party": pa.array(range(len(names)), pa.int64()),
            "name": pa.array(names, pa.string()),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
            "ring_blocks": pa.array(block_counts, pa.int64()),
            "claim": pa.array(map(float, target_blocks), pa.float64()),
        }
    )


def _compute_shard_quotas(
    batches: Iterator[pa.RecordBatch],
    claims: np.ndarray,
    caps: np.ndarray,
    house: int,
    shard_blocks: int,
) -> Iterator[pa.RecordBatch]:
    """Yield shard quotas as the difference of two cumulative allocations, which never decrease as the total grows."""
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        before, after = (
            apportion_sainte_lague(claims, caps, min(end * shard_blocks, house))
            for end in (shard, shard + 1)
        )
        source_ids = np.flatnonzero(after > before)
        columns = [
            np.full(len(source_ids), shard),
            source_ids,
            before[source_ids],
            (after - before)[source_ids],
        ]
        yield pa.record_batch(columns, ["shard", "party", "first_seat", "blocks"])


def _select_blocks(quotas: DataFrame, seed: int) -> DataFrame:
    """Explode shard quotas into one row per sampled ``block``, wrapping around each source's ring."""
    num_partitions = int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_idx = F.explode(
        F.sequence("first_seat", F.col("first_seat") + F.col("blocks") - 1)
    )
    first_block = F.pmod(F.xxhash64(F.lit(seed), "name"), F.col("ring_blocks"))
    samples = quotas.repartition(num_partitions, "shard", "party").withColumn(
        "seat", sample_idx
    )
    return samples.select(
        "shard",
        "party",
        ((first_block + F.col("seat")) % F.col("ring_blocks")).alias("block"),
    )


def _split_at_block_boundaries(doc_offsets: DataFrame, block_tokens: int) -> DataFrame:
    """Return one row per document and overlapping block, with the span's ``start`` in the document and ``length``."""
    position = F.col("position")
    size = F.col("size")
    block_size = F.lit(block_tokens)
    blocks = F.explode(
        F.sequence(
            floor_div(position, block_size), floor_div(position + size - 1, block_size)
        )
    )
    start = F.greatest(F.col("block") * block_size - position, F.lit(0))
    end = F.least((F.col("block") + 1) * block_size - position, size)
    return (
        doc_offsets.filter(size > 0)
        .withColumn("block", blocks)
        .withColumns({"start": start, "length": end - start})
    )
