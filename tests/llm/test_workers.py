"""Test that a Python worker caches at most one encoder and evicts it after a task that does not use it."""

import gc
import weakref
from pathlib import Path

import pytest

from tallyloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tallyloom.llm.tokenizing import get_encoder, get_tokenizer_path
from tallyloom.llm.workers import tidy_worker


@pytest.fixture(autouse=True)
def without_cycle_collector():
    gc.disable()
    yield
    gc.enable()


def tokenizing_task(name: str) -> weakref.ref:
    with tidy_worker():
        return weakref.ref(
            get_encoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
        )


def test_encoder_is_cached_across_tasks_and_evicted_when_unused():
    encoder_ref = tokenizing_task(WORD_TOKENIZER)
    assert tokenizing_task(WORD_TOKENIZER)() is encoder_ref() is not None
    with tidy_worker():
        pass
    assert encoder_ref() is None


def test_switching_tokenizers_evicts_cached_encoder():
    first_ref, second_ref = map(tokenizing_task, (WORD_TOKENIZER, BYTE_TOKENIZER))
    assert first_ref() is None and second_ref() is not None
