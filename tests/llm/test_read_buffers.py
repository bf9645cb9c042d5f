"""Test that executor off-heap memory does not grow with the Parquet row groups being read."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.packing import pack_documents
from tallyloom.llm.queries import WORD_END_ID, WORD_TOKENIZER
from tallyloom.llm.tokenizing import get_tokenizer_path
from tallyloom.llm.workers import prepare_workers

VECTORED_IO_SETTING = "parquet.hadoop.vectored.io.enabled"
TEXTS, TEXT = 40_000, "international " * 90


def get_direct_buffer_bytes(spark: SparkSession) -> int:
    pool = spark._jvm.javax.management.ObjectName(
        "java.nio:type=BufferPool,name=direct"
    )
    return spark._jvm.com.codahale.metrics.jvm.JmxAttributeGauge(
        pool, "MemoryUsed"
    ).getValue()


def test_packing_does_not_retain_row_groups_off_heap(spark, tmp_path):
    path = str(tmp_path / "documents.parquet")
    table = pa.table({"doc_id": range(TEXTS), "text": [TEXT] * TEXTS})
    pq.write_table(table, path, compression="none", use_dictionary=False)
    baseline_bytes = get_direct_buffer_bytes(spark)
    packed_df = pack_documents(
        spark.newSession().read.parquet(path),
        get_tokenizer_path(WORD_TOKENIZER),
        WORD_END_ID,
    )
    assert packed_df.select(F.inline("pieces")).filter("start = 0").count() == TEXTS
    assert get_direct_buffer_bytes(spark) - baseline_bytes < table.nbytes / 3


@pytest.mark.parametrize(
    "name", [VECTORED_IO_SETTING, f"spark.hadoop.{VECTORED_IO_SETTING}"]
)
def test_prepare_workers_preserves_explicit_vectored_io_setting(spark, name):
    session = spark.newSession()
    session.conf.set(name, "true")
    prepare_workers(session)
    assert session.conf.get(VECTORED_IO_SETTING, "true") == "true"
