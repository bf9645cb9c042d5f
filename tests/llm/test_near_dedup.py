"""Test near-duplicate detection against all-pairs comparison, and Bayesian pruning against its false negative bound."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import near_dedup
from tallyloom.llm.columns import WORD_PATTERN
from tallyloom.llm.minhash import Shingles, SimilarityConfig
from tallyloom.llm.near_dedup import find_near_duplicates
from tallyloom.llm.queries import near_copies
from tests.helpers import ordered, rows_of
from tests.llm.corpora import documents, generate_text, read_rows

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = re.findall(WORD_PATTERN, (text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_near_dedup(rows: list[tuple], width: int) -> list[tuple]:
    """Cluster ``(doc_id, text)`` rows by linking all pairs with a Jaccard similarity of at least 0.8.

    Returns ``(doc_id, n_shingles, component_id, kept)`` for each row.
    """
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingle_sets, labels = [shingle_set(text, width) for _, text in rows], list(
        range(len(rows))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = (
            len(left & right)
            if 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right))
            else 0
        )
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            labels_to_merge = {labels[i], labels[j]}
            labels = [
                min(labels_to_merge) if label in labels_to_merge else label
                for label in labels
            ]
    return ordered(
        (rows[n][0], len(shingle_sets[n]), rows[labels[n]][0], labels[n] == n)
        for n in range(len(rows))
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}-{position}"
    return " ".join(words)


def test_components_match_brute_force(spark, corpus):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(corpus)]
    assert rows_of(near_copies(spark, corpus)) == brute_force_near_dedup(rows, width=2)


@pytest.mark.parametrize("block_bytes", [6_000, 2**22])
def test_chains_borderline_groups_and_shared_passages_match_brute_force_at_any_block_size(
    spark, block_bytes
):
    edit_chain = [generate_text(1, 200)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, step))
    borderline_texts = [
        apply_random_edits(generate_text(2, 150), 1 + seed % 5, seed)
        for seed in range(60)
    ]
    shared_passage_texts = [
        f"{generate_text(3, 150)} {generate_text(100 + n // 2, 25)} {n}"
        for n in range(40)
    ]
    texts = random.Random(0).sample(
        edit_chain + borderline_texts + shared_passage_texts, 126
    )
    result = find_near_duplicates(
        documents(spark, texts), block_bytes=block_bytes
    ).drop("row")
    assert rows_of(result) == brute_force_near_dedup(list(enumerate(texts)), width=5)


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e", "A B C D", "p q r s t u v w x", "p q r s t u v", "É", "é"]
    result = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_words=1)
    )
    assert [component for _, component in rows_of(result, "doc_id component_id")] == [
        0,
        0,
        2,
        3,
        4,
        5,
    ]


def test_work_scales_linearly_for_large_duplicate_group(spark, monkeypatch):
    original_compare = near_dedup._compare
    assigned_tiles = []

    def spy_compare(assignments_df, *args):
        assigned_tiles.extend(assignments_df.distinct().select("tile").collect())
        return original_compare(assignments_df, *args)

    monkeypatch.setattr(near_dedup, "_compare", spy_compare)
    docs = documents(
        spark,
        [apply_random_edits(generate_text(4, 120), 1, seed) for seed in range(1500)],
    )
    assert rows_of(
        find_near_duplicates(docs, block_bytes=200_000).filter("kept"), "doc_id"
    ) == [(0,)]
    assert (
        len(assigned_tiles) < 2 * 1500 and max(Counter(assigned_tiles).values()) < 200
    )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉé \n\u00a0", max_size=30), min_size=2),
    st.sampled_from([1, 2, 5, 70]),
)
def test_shingle_encoding_preserves_intersection_sizes(texts, width):
    code_sets = [
        set(codes) for codes in Shingles(pa.array(texts, pa.string()), width).sets()
    ]
    expected = [shingle_set(text, width) for text in texts]
    assert [len(a & b) for a in code_sets for b in code_sets] == [
        len(a & b) for a in expected for b in expected
    ]


def test_minhash_and_band_collision_rates_match_jaccard_similarity():
    config = SimilarityConfig(shingle_words=1)
    texts = [
        " ".join(f"{pair}-{word}" for word in range(start, start + 90))
        for pair in range(400)
        for start in (0, 10)
    ]
    shingles = Shingles(pa.array(texts), 1)
    signatures = config.signatures(shingles)
    band_keys = config.band_keys(shingles)
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.006)
    assert match_rates.std() == pytest.approx(
        (0.8 * 0.2 / signatures.shape[1]) ** 0.5, rel=0.15
    )
    assert (band_keys[::2] == band_keys[1::2]).mean() == pytest.approx(
        0.8**config.band_rows, abs=0.012
    )


def test_pruning_respects_miss_probability_and_rejects_dissimilar_pairs():
    def measure_pass_rate(config: SimilarityConfig, true_similarity: float) -> float:
        signatures = (
            np.random.default_rng(0).random((20_001, 256)) >= true_similarity
        ).astype(np.uint8)
        signatures[0] = 0
        return len(config.survivors(signatures, 0, np.arange(1, 20_001))) / 20_000

    assert 0.9 <= measure_pass_rate(SimilarityConfig(miss_probability=0.2), 0.8) < 1
    assert measure_pass_rate(SimilarityConfig(), 0.8) == 1
    assert measure_pass_rate(SimilarityConfig(), 0.55) < 0.001
