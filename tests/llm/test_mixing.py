"""Test Sainte-Lague apportionment against a brute-force reference, and source mixing against its target sizes."""

import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import mixing
from tallyloom.llm.columns import WORD_PATTERN
from tallyloom.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    mix_sources,
    sample_mixed_documents,
    apportion_sainte_lague,
)
from tallyloom.llm.queries import source_mix
from tests.helpers import create_df, ordered, rows_of
from tests.llm.corpora import read_rows


def redistribute_capped_shares(sizes: list[int], weights: list[int]) -> list[Fraction]:
    """Allocate the total size by weight, redistributing the excess until no target exceeds 3x its source size."""
    capped = set()
    while True:
        budget = sum(sizes) - 3 * sum(sizes[n] for n in capped)
        uncapped_weight = sum(
            weight for n, weight in enumerate(weights) if n not in capped
        )
        targets = [
            3 * sizes[n] if n in capped else Fraction(budget * w, uncapped_weight)
            for n, w in enumerate(weights)
        ]
        if not (
            over_cap := {n for n, target in enumerate(targets) if target > 3 * sizes[n]}
        ):
            return targets
        capped |= over_cap


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 15), st.integers(0, 20)), max_size=6),
    st.integers(0, 60),
)
def test_apportionment_allocates_blocks_to_highest_quotients(sources, total_blocks):
    quotients = [
        (-Fraction(weight, 2 * k + 1), n)
        for n, (weight, cap) in enumerate(sources)
        for k in range(cap)
    ]
    expected = Counter(
        source for quotient, source in sorted(quotients)[:total_blocks] if quotient
    )
    weights, caps = np.array(sources, np.int64).reshape(-1, 2).T
    assert apportion_sainte_lague(
        weights.astype(float), caps, total_blocks
    ).tolist() == [expected[n] for n in range(len(sources))]


@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 3)), min_size=1, max_size=8)
)
def test_capped_targets_match_iterative_redistribution(sources):
    sizes, weights = map(list, zip(*sources))
    assert compute_capped_targets(sizes, weights, 1, 3) == redistribute_capped_shares(
        sizes, weights
    )


def test_sampled_source_sizes_are_within_tolerance_of_targets(spark, corpus):
    doc_sizes = [
        (row["doc_id"], len(re.findall(WORD_PATTERN, row["text"] or "")), row["source"])
        for row in read_rows(corpus)
    ]
    mix = source_mix(spark, corpus).collect()
    assert ordered((row.doc_id, row.size, row.source) for row in mix) == ordered(
        doc_sizes
    )
    assert all(0 <= row.taken <= 3 * row.size for row in mix)
    sources = sorted(
        {source for *_, source in doc_sizes},
        key=lambda source: (source is None, source),
    )
    sizes = [
        sum(size for _, size, doc_source in doc_sizes if doc_source == source)
        for source in sources
    ]
    for source, size, target in zip(
        sources,
        sizes,
        redistribute_capped_shares(sizes, [n % 3 + 1 for n in range(len(sizes))]),
    ):
        source_rows = [row for row in mix if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (size, float(target))
        }
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= 1.5 * MixConfig.block_tokens
        )


@pytest.fixture
def uneven(spark):
    """Create an imbalanced corpus of ten-word documents: 300 from one source and 50 from each of two others."""
    rows = [
        (n, "word " * 10, "big" if n < 300 else "small" if n < 350 else "unwanted")
        for n in range(400)
    ]
    return create_df(spark, "doc_id long, text string, source string", rows)


def test_shards_fill_proportional_quotas_and_sampling_is_deterministic_per_seed(uneven):
    def build_mix(docs, seed):
        return mix_sources(
            docs,
            MixConfig(
                {"big": 3, "small": 2}, 0.5, block_tokens=25, shard_blocks=10, seed=seed
            ),
        )

    mix = build_mix(uneven, seed=1)
    assert rows_of(mix.quotas) == [
        (shard, *quota) for shard in range(8) for quota in (("big", 6), ("small", 4))
    ]
    pieces = rows_of(mix.pieces)
    token_counts = Counter()
    for shard, source, _, start, length in pieces:
        assert 0 <= start < start + length <= 10
        token_counts[shard, source] += length
    assert token_counts == {
        (shard, source): 25 * blocks for shard, source, blocks in rows_of(mix.quotas)
    }
    assert (
        rows_of(build_mix(uneven.repartition(3), seed=1).pieces)
        == pieces
        != rows_of(build_mix(uneven, seed=2).pieces)
    )


def test_documents_are_downsampled_and_upsampled_within_repeat_cap(uneven):
    rows = rows_of(
        sample_mixed_documents(
            uneven, MixConfig({"big": 1, "small": 9}, block_tokens=10)
        )
    )
    assert Counter(
        (source, copies) for (*_, source), copies in Counter(rows).items()
    ) == {
        ("small", 3): 50,
        ("big", 1): 250,
    }


def test_too_many_sources_raises_instead_of_truncating(uneven, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="sources"):
        mix_sources(uneven, MixConfig({}))
