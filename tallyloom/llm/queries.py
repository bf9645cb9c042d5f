"""Queries that run each operator on a folder's full ``documents`` table with production settings."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.credentials import STRONG_MATCHERS, find_credentials
from tallyloom.llm.exact_dedup import find_exact_duplicates
from tallyloom.llm.language import identify_languages, train_language_model
from tallyloom.llm.line_frequency import remove_frequent_lines
from tallyloom.llm.minhash import SimilarityConfig
from tallyloom.llm.mixing import MixConfig, Source, mix_sources
from tallyloom.llm.near_dedup import find_near_duplicates
from tallyloom.llm.packing import pack_documents
from tallyloom.llm.personal_data import SEED_MATCHERS, find_personal_data
from tallyloom.llm.rows import read_documents
from tallyloom.llm.spans import RegexMatcher, format_spans
from tallyloom.llm.text_statistics import is_short_or_repetitive, text_statistics
from tallyloom.llm.token_files import read_token_files, write_token_files
from tallyloom.llm.tokenizing import TOKEN_ID, get_tokenizer_path
from tallyloom.sources.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 2
FOLDS, HELD_OUT_FOLD = 4, 2


def rotating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix with rotating weights."""
    mix = mix_sources(read_documents(spark, folder), MixConfig(rotating_weights))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's statistics and ``kept`` flag: false if short, repetitive or mostly source boilerplate."""
    counts = text_statistics(F.col("text")).alias("counts")
    docs = read_documents(spark, folder).select("doc_id", "source", "text", counts)
    base_failed = is_short_or_repetitive(F.col("counts"))
    is_kept = (~base_failed & F.col("kept")).alias("kept")
    return remove_frequent_lines(docs).select(
        "doc_id",
        "counts.*",
        base_failed.alias("base_failed"),
        is_kept,
        "lines_removed",
        "words_removed",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    duplicates = find_exact_duplicates(read_documents(spark, folder))
    return duplicates.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def token_file_contents(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum."""
    output_folder = output_folder or create_scratch_folder(spark).uri
    write_token_files(
        read_documents(spark, folder),
        output_folder,
        get_tokenizer_path(BYTE_TOKENIZER, tokenizer_folder),
        BYTE_END_ID,
    )
    return read_token_files(spark, output_folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the spans of secrets and linked credential components in each document."""
    return _build_span_report(
        find_credentials(read_documents(spark, folder)), STRONG_MATCHERS
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_folder)
    return explode_pieces(
        pack_documents(read_documents(spark, folder), tokenizer_path, WORD_END_ID)
    ).drop("ids")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the personal data spans in each document, both well-formed and discovered from context."""
    return _build_span_report(
        find_personal_data(read_documents(spark, folder)), SEED_MATCHERS
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using two-word shingles."""
    return find_near_duplicates(
        read_documents(spark, folder), SimilarityConfig(shingle_words=2)
    ).drop("row")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` quarter of the corpus."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    docs = read_documents(spark, folder).select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``ids`` and their checksum."""
    bytes_per_token = TOKEN_ID.itemsize
    piece_token_ids = F.substring(
        "ids",
        (F.col("offset") * bytes_per_token + 1).cast("int"),
        (F.col("length") * bytes_per_token).cast("int"),
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", piece_token_ids
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _build_span_report(
    findings: DataFrame, base_matchers: Sequence[RegexMatcher]
) -> DataFrame:
    """Report each document's span count per ``base_matchers`` kind, a digest of those spans, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    kinds = [matcher.kind for matcher in base_matchers]
    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
