"""Test tokenization, token files and sequence packing against direct tokenization of the full texts."""

import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from tallyloom.llm import tokenizing
from tallyloom.llm.elias_fano import EliasFano
from tallyloom.llm.packing import HarmonicPacker, Piece
from tallyloom.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    packed_pieces,
    token_file_contents,
)
from tallyloom.llm.token_files import (
    open_token_file,
    read_token_files,
    write_token_files,
)
from tallyloom.llm.tokenizing import Encoder, get_tokenizer_path
from tests.helpers import ordered, rows_of
from tests.llm.corpora import documents, reference_token_ids, generate_text, read_rows

EDGE_CASE_FRAGMENTS = [
    *"aZéΣİ中😀1.'<",
    *" \n\r\t\x0b\x00\x1c\x85\u00a0\u0301\u2029\u3000",
    "'s",
    " the",
    "<|endoftext|>",
]


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def encode(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@cache
def both_ways(name: str) -> tuple[Encoder, Tokenizer]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return Encoder(tokenizer.to_str()), tokenizer


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder, tokenizer = both_ways(name)
    assert encoder.by_word
    assert encode(encoder, texts) == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_falls_back_to_full_text_encoding_when_tokens_can_span_words():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    assert encode(Encoder(tokenizer.to_str()), ["a b\nc", ""]) == [
        tokenizer.encode("a b\nc").ids,
        [],
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_uncached_plain_words_skip_per_word_normalization_and_pre_tokenization(
    name, monkeypatch
):
    _, tokenizer = both_ways(name)
    full_pipeline_inputs = []
    original_encode_batch = Tokenizer.encode_batch_fast

    def spy_encode_batch(self, texts, **kwargs):
        full_pipeline_inputs.extend(texts)
        return original_encode_batch(self, texts, **kwargs)

    monkeypatch.setattr(Tokenizer, "encode_batch_fast", spy_encode_batch)
    text = f"{generate_text(1).title()}, {generate_text(2, lang='de')}. {generate_text(3, lang='fr').upper()}, {generate_text(4, lang='es')}. x2"
    assert encode(Encoder(tokenizer.to_str()), [text]) == [tokenizer.encode(text).ids]
    assert sorted(full_pipeline_inputs) == [" x2", ",", "."]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_low_code_points_match_reference_next_to_letters_whitespace_and_punctuation(
    name,
):
    encoder, _ = both_ways(name)
    template = (
        "{0}. {0}{0}, a{0}b;\n{0}É!? x{0}...\t{0}a:) Σ{0} {0}Σ.'s  {0}'s, é{0}.\u0301"
    )
    texts = [template.format(chr(code_point)) for code_point in range(0x1200)]
    assert encode(encoder, texts) == reference_token_ids(name, texts)


@pytest.mark.parametrize(
    "parts, added",
    [
        ({"normalizer": normalizers.Replace("ph", "f")}, []),
        ({"pre_tokenizer": pre_tokenizers.WhitespaceSplit()}, []),
        (
            {
                "pre_tokenizer": pre_tokenizers.Split(
                    Regex(r"\S{1,8}"), "removed", invert=True
                )
            },
            [],
        ),
        ({}, ["graph"]),
        ({}, ["e.g"]),
    ],
)
def test_per_word_encoding_respects_custom_tokenizer_rules(parts, added):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    for name, component in parts.items():
        setattr(tokenizer, name, component)
    tokenizer.add_tokens(added)
    encoder = Encoder(tokenizer.to_str())
    text = "some photographers, e.g. these."
    assert encoder.by_word
    assert encode(encoder, [text]) == [tokenizer.encode(text).ids]


def test_encoding_handles_cache_collisions_and_oversized_words(monkeypatch):
    _, tokenizer = both_ways(BYTE_TOKENIZER)
    monkeypatch.setattr(tokenizing, "CACHE_SLOT_BITS", 3)
    encoder = Encoder(tokenizer.to_str())
    words = [char * length for char in "x\x00" for length in range(30)]
    for text in [
        generate_text(1),
        generate_text(2),
        *words,
        *reversed(words),
        " ".join(words),
        generate_text(1),
    ]:
        assert (
            encode(encoder, [text])
            == encode(encoder, [text])
            == [tokenizer.encode(text).ids]
        )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300), max_size=50),
    st.integers(1, 20),
)
def test_elias_fano_round_trip(values, copies):
    values = sorted(values * copies)
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert encoded.take(np.arange(len(values))[::-1]).tolist() == values[::-1]
    with pytest.raises(IndexError):
        encoded.take([len(values)])


def test_elias_fano_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 100_000))
    encoded = EliasFano.encode(offsets)
    assert 8 * len(encoded.to_bytes()) / len(offsets) < 2.3 + np.log2(1000)
    assert np.array_equal(encoded.take(np.arange(len(offsets))), offsets)
    with pytest.raises(ValueError):
        EliasFano.encode(offsets[::-1])


def test_token_files_contain_all_documents_in_order(spark, corpus):
    rows = read_rows(corpus)
    encoded = [
        [*ids, 0]
        for ids in reference_token_ids(BYTE_TOKENIZER, [row["text"] for row in rows])
    ]
    stored = rows_of(
        token_file_contents(spark, corpus), "start doc_id n_tokens ids_crc32"
    )
    assert ordered(row[1:] for row in stored) == ordered(
        (row["doc_id"], len(ids), checksum(ids)) for row, ids in zip(rows, encoded)
    )
    assert [row[0] for row in stored] == list(
        accumulate((row[2] for row in stored), initial=0)
    )[:-1]
    assert [row[1] for row in stored] == sorted(
        (row["doc_id"] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )


def test_token_files_roll_over_support_random_access_and_ignore_failed_attempts(
    spark, tmp_path, request
):
    request.getfixturevalue("settings")(
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    texts = [generate_text(seed, seed) for seed in range(40)]
    output_dir = tmp_path / "my tokens"
    docs = documents(spark, texts).repartition(3)
    expected = [[*ids, 70_000] for ids in reference_token_ids(BYTE_TOKENIZER, texts)]
    write_token_files(
        docs,
        str(output_dir),
        get_tokenizer_path(BYTE_TOKENIZER),
        end_id=70_000,
        file_tokens=100,
    )
    files = sorted(output_dir.glob("*.tokens"))
    assert len(files) > 3
    with open_token_file(f"file:{files[-1]}") as file:
        assert file.doc_ids()[len(file) - 2].as_py() == 38
        assert file.read(len(file) - 2)[0].tolist() == expected[38]
    assert (
        np.fromfile(files[0], "<u4", len(expected[0] + expected[1])).tolist()
        == expected[0] + expected[1]
    )

    # Simulate a truncated file left behind by a lost executor.
    (output_dir / "stray.tokens").write_bytes(files[0].read_bytes()[:-5])
    with pytest.raises(ValueError), open_token_file(f"file:{output_dir}/stray.tokens"):
        pass
    stored = rows_of(read_token_files(spark, str(output_dir)), "start ids")
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids in stored] == expected
    with pytest.raises(FileExistsError):
        write_token_files(
            docs, str(output_dir), get_tokenizer_path(BYTE_TOKENIZER), end_id=0
        )


def pack(packer: HarmonicPacker, lengths: list[int]) -> list[list[Piece]]:
    return list(
        packer.pack(
            Piece(n, length, 0, np.arange(length)) for n, length in enumerate(lengths)
        )
    )


@given(
    st.lists(st.integers(1, 300), max_size=60), st.integers(1, 12), st.integers(0, 60)
)
def test_each_token_is_packed_once_and_slack_is_bounded(
    lengths, num_classes, max_slack
):
    sequences = pack(HarmonicPacker(100, num_classes, max_slack), lengths)
    pieces = [piece for sequence in sequences for piece in sequence]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    assert sorted(
        (piece.doc_id, position) for piece in pieces for position in piece.ids
    ) == [
        (n, position) for n, length in enumerate(lengths) for position in range(length)
    ]
    unused_capacity = [
        100 - sum(len(piece.ids) for piece in sequence) for sequence in sequences
    ]
    assert min(unused_capacity, default=0) >= 0
    assert all(
        slack < (max_slack + 1) * len(sequence)
        for slack, sequence in zip(unused_capacity[:-1], sequences)
    )


def test_sequence_of_size_class_k_contains_k_documents():
    sequences = pack(
        HarmonicPacker(12, classes=4, max_slack=6), [5, 4, 7, 4, 6, 3, 4, 3, 3, 3]
    )
    assert [[len(piece.ids) for piece in sequence] for sequence in sequences] == [
        [7],
        [5, 6],
        [4, 4, 4],
        [3, 3, 3, 3],
    ]


def test_packed_pieces_cover_all_documents_with_high_utilization(spark, corpus):
    rows = read_rows(corpus)
    encoded = [
        [*ids, 2]
        for ids in reference_token_ids(WORD_TOKENIZER, [row["text"] for row in rows])
    ]
    unmatched_pieces = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in (
        packed_pieces(spark, corpus).orderBy("sequence_id", "offset").collect()
    ):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        unmatched_pieces[piece.doc_id, piece.doc_tokens, piece.start].append(piece)
    for row, ids in zip(rows, encoded):
        start = 0
        while start != len(ids):
            piece = unmatched_pieces[row["doc_id"], len(ids), start].pop()
            assert piece.ids_crc32 == checksum(ids[start : start + piece.length])
            start += piece.length
    assert not any(unmatched_pieces.values())
    assert max(sequence_lengths.values(), default=0) <= 4096
    assert sum(sequence_lengths.values()) >= 0.97 * 4096 * (len(sequence_lengths) - 3)
