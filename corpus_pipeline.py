"""Turn raw documents into packed training sequences: language filtering, exact and near dedup, mixing and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. Every stage except the last preserves the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm.exact_dedup import drop_exact_duplicates
from tallyloom.llm.language import filter_by_language_score, train_language_model
from tallyloom.llm.mixing import MixConfig, sample_mixed_documents
from tallyloom.llm.near_dedup import drop_near_duplicates
from tallyloom.llm.packing import pack_documents
from tallyloom.llm.queries import (
    WORD_END_ID,
    WORD_TOKENIZER,
    explode_pieces,
    rotating_weights,
)
from tallyloom.llm.rows import read_documents
from tallyloom.llm.tokenizing import get_tokenizer_path
from tallyloom.sources.scratch import IterationCheckpointer, scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents with a low language score."""
    return filter_by_language_score(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by a five-word shingle similarity of at least 0.8."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (at most 3x) documents to match the source weights. Repeated documents keep their id."""
    return sample_mixed_documents(docs, MixConfig(rotating_weights))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning one row per document piece with its position and ids."""
    return explode_pieces(
        pack_documents(docs, get_tokenizer_path(WORD_TOKENIZER), WORD_END_ID)
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpointer.materialize(stage(spark, docs, sf_dir))
    return docs
