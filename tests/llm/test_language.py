"""Test language identification for held-out accuracy, label leakage and determinism."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyloom.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tallyloom.llm.language_model import fit_svm, compute_ngram_profiles
from tallyloom.llm.queries import document_languages
from tallyloom.llm.rows import read_documents
from tests.helpers import create_df, ordered, rows_of
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_text,
    read_rows,
    write_documents,
)


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_predicts_known_language_unless_text_has_no_letters(spark, corpus):
    rows = read_rows(corpus)
    result = rows_of(document_languages(spark, corpus))
    assert ordered(
        (doc_id, held_out, lang == "und") for doc_id, held_out, lang, _ in result
    ) == ordered(
        (
            row["doc_id"],
            is_held_out(row["doc_id"]),
            not any(map(str.isalpha, row["text"] or "")),
        )
        for row in rows
    )
    assert all(
        lang in (*SYLLABLES, "und") and 0 <= score <= 1 for *_, lang, score in result
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample, tmp_path
):
    rows = read_rows(sample)
    masked = [
        (
            row["doc_id"],
            row["text"],
            "xx" if is_held_out(row["doc_id"]) else row["lang"],
            None,
        )
        for row in rows
    ]
    result = rows_of(document_languages(spark, write_documents(tmp_path, masked)))
    true_labels = {row["doc_id"]: row["lang"] for row in rows}
    assert (
        np.mean(
            [
                lang == true_labels[doc_id]
                for doc_id, held_out, lang, _ in result
                if held_out
            ]
        )
        >= 0.99
    )
    assert "xx" not in {lang for _, _, lang, _ in result}


def test_trains_uneven_language_families_deterministically_from_bounded_sample(
    spark, odd
):
    docs = read_documents(spark, odd)
    family_by_lang = dict.fromkeys(["en", "fr", "es"], "western")
    model = train_language_model(docs, family_of=family_by_lang, texts_per_language=5)
    assert (
        model.families == [["de"], ["en", "es", "fr"]] and len(model.weights) == 2 + 3
    )
    retrained = train_language_model(
        docs.union(docs).repartition(5), family_of=family_by_lang, texts_per_language=5
    )
    assert np.array_equal(model.weights, retrained.weights)
    languages, _ = model.predict(
        pa.array([generate_text(500, 20, lang) for lang in SYLLABLES])
    )
    assert languages.tolist() == list(SYLLABLES)


def test_scores_full_text_and_filters_low_confidence_documents(spark):
    rows = [
        (generate_text(n, 5 + n, lang), lang) for lang in SYLLABLES for n in range(20)
    ]
    model = train_language_model(create_df(spark, "text string, lang string", rows))
    mostly_french = f"{generate_text(1, 3000)} {generate_text(2, 30_000, 'fr')}"
    docs = documents(spark, [mostly_french, "Съешь же ещё этих булок", "1 2", None])
    assert rows_of(
        identify_languages(filter_by_language_score(docs, model), model),
        "doc_id lang_pred",
    ) == [(0, "fr")]


def test_handles_single_language_and_unlabeled_training_data(spark):
    docs = documents(spark, ["some text"])
    for label, expected in ((F.lit("en"), ("en", 1.0)), (F.lit(None), ("und", 0.0))):
        model = train_language_model(docs.withColumn("lang", label))
        assert rows_of(identify_languages(docs, model), "lang_pred score") == [expected]


def test_ngram_profile_is_independent_of_other_texts_in_batch():
    texts = ["Abc déf", "", "x", None, "tail"]
    assert np.array_equal(
        compute_ngram_profiles(pa.array(texts)),
        np.vstack([compute_ngram_profiles(pa.array([t], pa.string())) for t in texts]),
    )


def test_svm_maximizes_margin():
    points = np.array([[1, 0], [2, 1], [0, 1], [1, 3]], np.float32)
    weights = fit_svm(
        points, np.array([True, True, False, False]), cost=1e4, epochs=500
    )
    assert np.allclose(weights, [1, -1], atol=0.05)
