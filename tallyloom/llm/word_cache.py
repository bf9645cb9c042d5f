"""A fixed-size cache with vectorized lookups, whose keys and values are short byte strings."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyloom.llm.workers import to_binary_array, flatten_bytes

CELL_BYTES = 24
HASH_FACTORS = np.random.default_rng(0).integers(
    2**64, size=CELL_BYTES // 8, dtype=np.uint64
) | np.uint64(1)


class WordCache:
    """Direct-mapped cache: each word hashes to one slot and evicts its previous entry. Keys are compared in full.

    A slot has two fixed-width cells, for the word and its value. Entries that do not fit are always recomputed.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], slot_bits: int):
        self._compute = compute
        self._shift = np.uint64(64 - slot_bits)
        self._slots = np.zeros((2**slot_bits, 2, CELL_BYTES), np.uint8)

    def values_of(self, words: pa.Array) -> pa.Array:
        """Return ``compute(words)``, computing only the cache misses."""
        keys = _to_cells(words)
        slot_indices = (keys.view(np.uint64) @ HASH_FACTORS >> self._shift).astype(
            np.int64
        )
        cached = self._slots.take(slot_indices, axis=0)
        is_hit = (cached[:, 0].view(np.uint64) == keys.view(np.uint64)).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        computed = self._compute(words.take(misses))
        entries = np.stack([keys[misses], _to_cells(computed)], axis=1)
        is_cacheable = (entries[:, :, -1] < CELL_BYTES).all(axis=1)
        target_slots, entry_indices = np.unique(
            slot_indices[misses[is_cacheable]], return_index=True
        )
        self._slots[target_slots] = entries[is_cacheable][entry_indices]

        order = np.empty(len(words), np.int64)
        order[np.concatenate([hits, misses])] = np.arange(len(words))
        return pa.concat_arrays([_from_cells(cached[hits, 1]), computed]).take(order)


def _to_cells(values: pa.Array) -> np.ndarray:
    """Zero-pad each value into a cell with its length in the last byte. A length of ``CELL_BYTES`` marks overflow."""
    data, offsets = flatten_bytes(values)
    lengths = np.minimum(np.diff(offsets), CELL_BYTES).astype(np.uint8)
    cells = sliding_window_view(np.pad(data, (0, CELL_BYTES)), CELL_BYTES)[
        offsets[:-1]
    ] * _content_mask(lengths)
    cells[:, -1] = lengths
    return cells


def _from_cells(cells: np.ndarray) -> pa.Array:
    lengths = cells[:, -1]
    return to_binary_array(
        cells[_content_mask(lengths)], np.append(0, np.cumsum(lengths, dtype=np.int64))
    )


def _content_mask(lengths: np.ndarray) -> np.ndarray:
    return np.arange(CELL_BYTES, dtype=np.uint8) < lengths[:, None]
