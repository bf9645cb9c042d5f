"""Tokenization fast path that passes plain (letters-only) words directly to the tokenizer's model.

Normalization and pre-tokenization cost more than the model itself. The usual steps only map a plain word character by
character and never split it, so their output can be precomputed once per letter.
"""

import json
import re
import string
from functools import reduce

import numpy as np
from tokenizers import Tokenizer

PUNCTUATION = ".,;:!?"
# Letters that take one or two bytes in UTF-8. None of them combines with the preceding character.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x800)))
)
LETTER_RUN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PER_CHARACTER_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "Split",
        "pattern": {"Regex": LETTER_RUN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False},
)


class PlainWords:
    """Encoder for letter runs, with at most one leading whitespace character, that the pre-tokenizer does not split.

    The tokenizer must split at word boundaries and satisfy ``is_per_character``.
    """

    def __init__(self, tokenizer: Tokenizer):
        letter_map, whitespace_map = {}, {}
        self._ends_in_letter = np.zeros((256, 256), bool)
        for letter in LETTERS:
            normalized = "".join(model_inputs(tokenizer, letter))
            if model_inputs(tokenizer, f"{letter}a{letter}a{letter}") == [
                f"{normalized}a{normalized}a{normalized}"
            ]:
                letter_map[letter] = normalized
                self._ends_in_letter[(..., *letter.encode())] = True
        for whitespace in string.whitespace:
            if len(pieces := model_inputs(tokenizer, f"{whitespace}a")) == 1:
                whitespace_map[whitespace] = pieces[0].removesuffix("a")
        self._is_plain = re.compile(
            f"(?:{'|'.join(whitespace_map)})?[{''.join(letter_map)}]+"
        ).fullmatch
        self._spelling = str.maketrans(letter_map | whitespace_map)
        self._tokenize = tokenizer.model.tokenize

    def ids(self, word: str) -> list[int] | None:
        """Return the word's token ids, or None if it is not a plain word."""
        if not self._is_plain(word):
            return None
        return [token.id for token in self._tokenize(word.translate(self._spelling))]

    def stops(self, text_bytes: np.ndarray) -> np.ndarray:
        """Return the byte offsets where ``PUNCTUATION`` follows a letter. No token crosses these offsets."""
        candidates = np.flatnonzero(
            reduce(
                np.logical_or, (text_bytes[2:] == byte for byte in PUNCTUATION.encode())
            )
        )
        return (
            candidates[
                self._ends_in_letter[text_bytes[candidates], text_bytes[candidates + 1]]
            ]
            + 2
        )


def is_per_character(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer uses only ``PER_CHARACTER_STEPS`` and has no conflicting added tokens.

    An added token conflicts if it could occur inside a plain word or contains ``PUNCTUATION``.
    """
    components = [
        component
        for component in (tokenizer.normalizer, tokenizer.pre_tokenizer)
        if component is not None
    ]
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return all(
        _is_per_character_step(json.loads(component.__getstate__()))
        for component in components
    ) and all(
        token.isascii() and not token.isalpha() and set(token).isdisjoint(PUNCTUATION)
        for token in added_tokens
    )


def model_inputs(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize ``text``, returning the pieces that the model would receive."""
    text = (
        tokenizer.normalizer.normalize_str(text)
        if tokenizer.normalizer is not None
        else text
    )
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def _is_per_character_step(step: dict) -> bool:
    if step["type"] == "Sequence":
        return all(
            map(
                _is_per_character_step,
                step.get("normalizers", step.get("pretokenizers")),
            )
        )
    return any(
        supported_step.items() <= step.items() for supported_step in PER_CHARACTER_STEPS
    )
