"""Test that Arrow batches sent to Python workers stay bounded regardless of partition size."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.language import identify_languages, train_language_model
from tallyloom.llm.rows import read_documents
from tallyloom.llm.workers import map_batches
from tests.helpers import rows_of
from tests.llm.corpora import SYLLABLES, generate_text, write_documents

MAX_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXTS, TEXT_BYTES = 1000, 16_000


def measure_batch_sizes(session: SparkSession) -> DataFrame:
    def measure(batches):
        for batch in batches:
            yield pa.record_batch({"texts": [len(batch)], "bytes": [batch.nbytes]})

    text = F.repeat(F.md5(F.col("id").cast("string")), TEXT_BYTES // 32).alias("text")
    return map_batches(
        session.range(0, TEXTS, 1, 1).select(text), measure, "texts long, bytes long"
    )


def test_map_batches_limits_batch_size_without_dropping_rows(spark):
    row_count, max_batch_bytes = (
        measure_batch_sizes(spark.newSession())
        .agg(F.sum("texts"), F.max("bytes"))
        .first()
    )
    assert row_count == TEXTS and max_batch_bytes <= 2 * 2**20


def test_map_batches_respects_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_SETTING, "32m")
    assert rows_of(measure_batch_sizes(session), "texts") == [(TEXTS,)]
    assert session.conf.get(MAX_BATCH_BYTES_SETTING) == "32m"


def test_language_identification_is_independent_of_batch_size(
    spark, tmp_path, settings
):
    rows = [
        (n, generate_text(n, 256, lang), lang, "a")
        for n, lang in enumerate(list(SYLLABLES) * 9)
    ]
    docs = read_documents(spark, write_documents(tmp_path, rows))
    weights = []
    predictions = []
    for batch_size in ("64m", "4k"):
        settings({MAX_BATCH_BYTES_SETTING: batch_size})
        model = train_language_model(docs)
        weights.append(model.weights)
        scored_rows = rows_of(identify_languages(docs, model), "doc_id lang_pred score")
        predictions.append(
            {(doc_id, lang): score for doc_id, lang, score in scored_rows}
        )
    assert np.array_equal(*weights)
    assert predictions[1] == pytest.approx(predictions[0], abs=2e-4)
    assert set(predictions[1]) == {(doc_id, lang) for doc_id, _, lang, _ in rows}
