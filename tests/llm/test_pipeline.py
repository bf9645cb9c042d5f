"""Test each corpus pipeline stage, and end-to-end runs on sample, edge-case and empty tables."""

from collections import Counter

import corpus_pipeline
from tallyloom.llm.queries import WORD_TOKENIZER
from tallyloom.llm.rows import read_documents
from tallyloom.sources.scratch import materialize
from tests.helpers import rows_of
from tests.llm.corpora import (
    SYLLABLES,
    reference_token_ids,
    generate_text,
    read_rows,
    write_documents,
)


def test_each_stage_affects_only_expected_documents(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 256, lang), lang, "abc"[n % 3])
        for n, lang in enumerate(list(SYLLABLES) * 9)
    ]
    bad_rows = [
        (100, "1234 !!", "en", "a"),
        (101, clean_rows[0][1], "en", "b"),
        (102, f"{clean_rows[4][1]} thhe", "en", "c"),
    ]
    folder = write_documents(tmp_path, clean_rows + bad_rows)
    docs, doc_ids_by_stage = read_documents(spark, folder), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append([doc_id for (doc_id,) in rows_of(docs, "doc_id")])
    assert doc_ids_by_stage[:3] == [
        [*range(36), 101, 102],
        [*range(36), 102],
        [*range(36)],
    ]
    assert Counter(rows_of(docs, "source")) == {("a",): 6, ("b",): 12, ("c",): 18}

    packed_df = corpus_pipeline.pack_sequences(spark, docs, folder)
    token_counts = [
        len(ids) + 1
        for ids in reference_token_ids(WORD_TOKENIZER, [row[1] for row in clean_rows])
    ]
    assert dict(rows_of(packed_df.groupBy("doc_id").sum("length"))) == {
        doc_id: copies * token_counts[doc_id]
        for doc_id, copies in Counter(doc_ids_by_stage[3]).items()
    }


def test_pipeline_packs_complete_documents_at_most_three_times(spark, corpus):
    packed_rows = rows_of(
        corpus_pipeline.run(spark, corpus).groupBy("doc_id", "doc_tokens").sum("length")
    )
    ids_with_letters = {
        row["doc_id"]
        for row in read_rows(corpus)
        if any(map(str.isalpha, row["text"] or ""))
    }
    assert bool(packed_rows) == bool(ids_with_letters)
    assert all(
        doc_id in ids_with_letters and packed_tokens / doc_tokens in (1, 2, 3)
        for doc_id, doc_tokens, packed_tokens in packed_rows
    )
