"""Numerical routines for language identification: n-gram profiles, linear SVM training and two-stage prediction."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.workers import flatten_bytes

FEATURE_BITS = 13
FEATURES = 2**FEATURE_BITS
NGRAM_SIZES = (2, 3, 4)
# Fibonacci hashing multiplier: the odd number nearest to 2**32 divided by the golden ratio.
HASH_FACTOR = np.uint32(0x9E3779B9)
# Translation table that maps every ASCII byte except lowercase letters to a space.
LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).islower() else 0x20 for byte in range(256)
)
# A text on an SVM's margin scores 0.96.
MARGIN_SLOPE = 2.0


def compute_ngram_profiles(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's hashed byte n-gram relative frequencies, a unit vector at any length.

    Texts are lowercased, and n-grams that end in two spaces are skipped.
    """
    padded = pc.binary_join_element_wise(
        " " * max(NGRAM_SIZES), pc.utf8_lower(texts.fill_null("")), " ", ""
    )
    data, offsets = flatten_bytes(padded)
    letters = np.frombuffer(data.tobytes().translate(LETTERS_ONLY), np.uint8).astype(
        np.uint32
    )
    packed_ngrams = letters.copy()
    for lag in range(1, max(NGRAM_SIZES)):
        packed_ngrams[lag:] |= letters[:-lag] << np.uint32(8 * lag)
    is_valid = packed_ngrams & 0xFFFF != 0x2020
    is_valid[:1] = False
    packed_ngrams = packed_ngrams[is_valid]
    row_offsets = np.repeat(np.arange(len(texts)) * FEATURES, np.diff(offsets))[
        is_valid
    ]
    counts = np.zeros(len(texts) * FEATURES, np.float32)
    for length in NGRAM_SIZES:
        hashes = (
            packed_ngrams & np.uint32(256**length - 1)
        ) * HASH_FACTOR >> np.uint32(32 - FEATURE_BITS)
        np.add.at(counts, row_offsets + hashes, np.float32(1))
    counts = counts.reshape(len(texts), FEATURES)
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float = 1.0, epochs: int = 40
) -> np.ndarray:
    """Fit the weights of a linear SVM with no intercept by dual coordinate descent (Hsieh et al., ICML 2008).

    Uses squared hinge loss with balanced class weights.
    """
    signs = np.where(is_positive, 1.0, -1.0)
    ridge_terms = (
        np.where(is_positive, is_positive.mean(), 1 - is_positive.mean()) / cost
    )
    hessian_diag = np.einsum("ij,ij->i", features, features) + ridge_terms
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(features))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        max_step = 0.0
        for i in rng.permutation(len(features)):
            gradient = (
                signs[i] * float(features[i] @ weights) - 1 + ridge_terms[i] * duals[i]
            )
            step = max(-gradient / hessian_diag[i], -duals[i])
            if step:
                duals[i] += step
                weights += np.float32(step * signs[i]) * features[i]
                max_step = max(max_step, abs(step))
        if max_step < 0.01:
            break
    return weights


def build_svm_class_splits(
    families: list[list[str]],
) -> list[tuple[list[str], list[str]]]:
    """Return each SVM's positive and negative languages: one-vs-rest by family, then one-vs-one within each family."""
    all_languages = [language for family in families for language in family]
    one_vs_rest = [
        (family, [language for language in all_languages if language not in family])
        for family in families
    ]
    return one_vs_rest + [
        ([first], [second])
        for family in families
        for first, second in combinations(family, 2)
    ]


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over languages grouped by family, with a row of ``weights`` per ``build_svm_class_splits`` entry."""

    families: list[list[str]]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and a confidence from 0 (tie) to 1, based on its smallest decision margin.

        Selects the family with the highest margin, then the language in it with the most one-vs-one votes. Ties are
        broken by the highest minimum pairwise margin, then by name.
        """
        margins = (compute_ngram_profiles(texts) @ self.weights.T).astype(np.float64)
        pair_offset = len(self.families)
        languages = np.empty(len(texts), object)
        predicted_families = margins[:, :pair_offset].argmax(axis=1)
        decision_margins = (
            np.diff(np.sort(margins[:, :pair_offset]), prepend=-np.inf)[:, -1] / 2
        )
        for family_index, family in enumerate(self.families):
            rows, (first, second) = np.flatnonzero(
                predicted_families == family_index
            ), np.triu_indices(len(family), 1)
            pairwise_margins = np.full((len(rows), len(family), len(family)), np.inf)
            pairwise_margins[:, first, second] = margins[
                rows, pair_offset : pair_offset + len(first)
            ]
            pairwise_margins[:, second, first] = -pairwise_margins[:, first, second]
            min_margins = pairwise_margins.min(axis=2)
            best_indices = (
                (pairwise_margins > 0).sum(axis=2) + np.tanh(min_margins) / 2
            ).argmax(axis=1)
            languages[rows] = np.array(family, object)[best_indices]
            decision_margins[rows] = np.minimum(
                decision_margins[rows], min_margins[np.arange(len(rows)), best_indices]
            )
            pair_offset += len(first)
        return languages, np.tanh(MARGIN_SLOPE * np.maximum(decision_margins, 0)).round(
            4
        )
