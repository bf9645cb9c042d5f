"""Tokenize texts with a word-level cache, so each distinct word is encoded only once.

Most tokenizers never merge a word with the whitespace after it, so a text's token ids are the concatenated ids of
its words, each with its leading whitespace. Words repeat, and a cache lookup is many times faster than encoding.
If the tokenizer allows it, trailing punctuation is cached separately and cache misses go directly to its model.
"""

import os
from array import array
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyloom.llm.plain_words import PlainWords, is_per_character, model_inputs
from tallyloom.llm.word_cache import WordCache
from tallyloom.llm.workers import (
    to_binary_array,
    flatten_bytes,
    is_space,
    get_or_build_cached,
)

TOKEN_ID = np.dtype("<u4")
PORTION_BYTES = 2**20
# About one million words, using 48 MiB per Python worker.
CACHE_SLOT_BITS = 20
WORDS_PER_CALL = 128
PROBE = "It's one.\nTwo,\n\n  three 45 6\tcafé (x) \r\nNew York of the end; \n"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer's JSON file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition. Its size depends on the vocabulary, not on the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def narrowest_id_type(max_id: int) -> np.dtype:
    """Return little-endian uint16 if it can hold ``max_id``, otherwise little-endian uint32."""
    return np.dtype("<u2") if max_id < 2**16 else TOKEN_ID


class Encoder:
    """Caching encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding.

    Falls back to encoding whole texts if the tokenizer splits ``PROBE`` differently word by word than as a whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = self._stops_at_word_ends()
        self.id_type = narrowest_id_type(max(self._tokenizer.get_vocab().values()))
        self._plain = (
            PlainWords(self._tokenizer)
            if self.by_word and is_per_character(self._tokenizer)
            else None
        )
        self._cache = WordCache(
            partial(_encode_words, self._tokenizer, self._plain, self.id_type),
            CACHE_SLOT_BITS,
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        data, offsets = flatten_bytes(texts)
        forced_splits = (
            np.append(offsets, self._plain.stops(data)) if self._plain else offsets
        )
        word_offsets = _find_word_ends(data, forced_splits) if self.by_word else offsets
        words = to_binary_array(data, word_offsets).dictionary_encode()
        encoded, encoded_offsets = flatten_bytes(
            self._cache.values_of(words.dictionary).take(words.indices)
        )
        ids = encoded.view(self.id_type).astype(TOKEN_ID)
        id_offsets = (
            encoded_offsets[np.searchsorted(word_offsets, offsets)]
            // self.id_type.itemsize
        )
        if end_id is None:
            return ids, id_offsets
        return np.insert(ids, id_offsets[1:], end_id), id_offsets + np.arange(
            len(id_offsets)
        )

    def _stops_at_word_ends(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        pre_tokenize = partial(model_inputs, self._tokenizer)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            token.rstrip or any(map(str.isspace, token.content))
            for token in added_tokens
        ):
            return False
        data, offsets = flatten_bytes(pa.array([PROBE]))
        words = to_binary_array(data, _find_word_ends(data, offsets)).to_pylist()
        return pre_tokenize(PROBE) == [
            piece for word in words for piece in pre_tokenize(word.decode())
        ]


def get_encoder(tokenizer_json: str) -> Encoder:
    """Return the per-process encoder, whose cache persists across tasks. Single-threaded, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return get_or_build_cached(Encoder, tokenizer_json)


def _encode_words(
    tokenizer: Tokenizer, plain: PlainWords | None, id_type: np.dtype, words: pa.Array
) -> pa.Array:
    texts = words.cast(pa.large_string())
    ids = array("I")
    lengths = [0]
    for start in range(0, len(texts), WORDS_PER_CALL):
        batch = (
            texts[start : start + WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        fast_path_ids = list(map(plain.ids, batch)) if plain else [None] * len(batch)
        fallback_words = [
            word for word, word_ids in zip(batch, fast_path_ids) if word_ids is None
        ]
        encodings = iter(
            tokenizer.encode_batch_fast(fallback_words, add_special_tokens=False)
        )
        encoded = [
            next(encodings).ids if word_ids is None else word_ids
            for word_ids in fast_path_ids
        ]
        ids.extend(chain.from_iterable(encoded))
        lengths += map(len, encoded)
    return to_binary_array(np.array(ids, id_type), np.cumsum(lengths))


def _find_word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return ``offsets`` plus each position where ASCII whitespace follows a known non-whitespace character.

    Only printable ASCII and U+00C0 to U+07FF qualify. No word boundary is added after any other character.
    """
    can_end_word = (data > 0x20) & (data < 0x7F)
    can_end_word[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_end_word[:-1] & is_space(data[1:])
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
