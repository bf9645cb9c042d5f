"""Two-stage language identification: predict the family, then the language within it with one-vs-one linear SVMs."""

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.language_model import (
    FEATURES,
    LanguageModel,
    build_svm_class_splits,
    fit_svm,
    compute_ngram_profiles,
)
from tallyloom.llm.rows import text
from tallyloom.llm.workers import (
    map_batches,
    pack_rows,
    split_batches,
    prepare_workers,
    tidy_worker,
    unpack_rows,
)
from tallyloom.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 1000
MIN_SCORE = 0.2
MAX_LANGUAGES = 512
MAX_SVMS = 4096
CHUNK_BYTES = 2**19
PROFILE_COST_BYTES = 2048

# ISO 639-1 codes grouped by language family branch. Any other label is treated as its own family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "as bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}
FAMILY_BY_LANGUAGE = {
    code: family for family, codes in FAMILIES.items() for code in codes.split()
}


def train_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    family_of: Mapping[str, str] = FAMILY_BY_LANGUAGE,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
) -> LanguageModel:
    """Train a classifier to predict the language in ``label_col`` from the text alone.

    Samples at most ``texts_per_language`` distinct, untruncated texts per language by text hash, so row order and
    duplicates have no effect. Each SVM is fitted in its own task, on about that many texts per class. Rows with a
    null label or no letters are ignored; if no rows remain, the model has no languages.
    Exceeding ``MAX_LANGUAGES`` labels or ``MAX_SVMS`` SVMs raises ``ValueError``, which caps the model at 128 MiB.
    """
    prepare_workers(docs.sparkSession)
    labelled = (
        docs.select(F.col(label_col).cast("string").alias("lang"), text())
        .filter(_has_letter())
        .dropna()
    )
    with scratch_scope():
        sample = materialize(_sample_profiles(labelled, texts_per_language))
        by_family = defaultdict(list)
        for (language,) in sorted(sample.select("lang").distinct().collect()):
            by_family[family_of.get(language) or (language,)].append(language)
        families = list(by_family.values())
        return LanguageModel(families, _fit_svms(sample, families, texts_per_language))


def predicted_language(spark: SparkSession, model: LanguageModel) -> Column:
    """Return a struct with the predicted ``lang`` of the full ``text`` and a confidence ``score`` from 0 to 1.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    """
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
    )
    if not model.families:
        return undetermined
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": text_array}) for text_array in texts)
        with tidy_worker():
            for batch in split_batches(batches, CHUNK_BYTES, PROFILE_COST_BYTES):
                languages, scores = broadcast_model.value.predict(batch["text"])
                yield pa.StructArray.from_arrays(
                    [pa.array(languages, pa.string()), pa.array(scores)],
                    ["lang", "score"],
                )

    return F.when(_has_letter(), predict(text())).otherwise(undetermined)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite the ``lang_pred`` and ``score`` columns, preserving all rows including duplicates."""
    prediction = predicted_language(docs.sparkSession, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose language is identified with a score of at least ``min_score``."""
    prediction = predicted_language(docs.sparkSession, model)
    return docs.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _has_letter() -> Column:
    return text().rlike(r"\p{L}")


def _sample_profiles(labelled: DataFrame, limit: int) -> DataFrame:
    """Return the n-gram ``profile`` and hash ``rank`` of the ``limit`` texts with the lowest hashes per language."""
    labelled = labelled.withColumn("lot", F.xxhash64("text"))
    hashes = materialize(labelled.select("lang", "lot").distinct())
    text_counts = materialize(hashes.groupBy("lang").agg(F.count("*").alias("texts")))
    if text_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    # Hashes are uniform, so prefilter to the low end of the range before ranking each language in a single task.
    is_candidate = (F.col("lot") / 2.0**64 + 0.5) * F.col("texts") <= 2 * limit + 50
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot")).alias("rank")
    hashes = (
        hashes.join(F.broadcast(text_counts), "lang")
        .filter(is_candidate)
        .select("lang", "lot", rank)
        .filter(F.col("rank") <= limit)
    )
    sample = labelled.join(F.broadcast(hashes), ["lang", "lot"]).dropDuplicates(
        ["lang", "lot"]
    )

    def compute_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, CHUNK_BYTES, PROFILE_COST_BYTES):
            yield batch.select(["lang", "rank"]).append_column(
                "profile", pack_rows(compute_ngram_profiles(batch["text"]))
            )

    return map_batches(
        sample, compute_profiles, "lang string, rank int, profile binary"
    )


def _fit_svms(
    sample: DataFrame, families: list[list[str]], texts_per_class: int
) -> np.ndarray:
    class_splits = build_svm_class_splits(families)
    if len(class_splits) > MAX_SVMS:
        raise ValueError(f"more than {MAX_SVMS} SVMs; split the largest families")
    weights = np.zeros((len(class_splits), FEATURES), np.float32)
    assignments = [
        {
            "machine": svm_id,
            "lang": language,
            "positive": languages is split[0],
            "share": -(-texts_per_class // len(languages)),
        }
        for svm_id, split in enumerate(class_splits)
        for languages in split
        for language in languages
    ]
    if not assignments:
        return weights

    def fit(table: pa.Table) -> pa.Table:
        # Sorting the table itself would copy all profiles several times.
        sort_indices = pc.sort_indices(
            table, [("lang", "ascending"), ("rank", "ascending")]
        ).to_numpy()
        profiles = [
            profile
            for chunk in table["profile"].chunks
            for profile in unpack_rows(chunk, np.float32)
        ]
        with tidy_worker():
            svm_weights = fit_svm(
                np.stack([profiles[i] for i in sort_indices]),
                table["positive"].to_numpy()[sort_indices],
            )
        return pa.table(
            {"machine": table["machine"][:1], "weights": pack_rows(svm_weights[None])}
        )

    spark = sample.sparkSession
    train_df = sample.join(
        F.broadcast(spark.createDataFrame(pa.Table.from_pylist(assignments))), "lang"
    ).filter("rank <= share")
    for svm_id, svm_weights in (
        train_df.groupBy("machine")
        .applyInArrow(fit, "machine long, weights binary")
        .collect()
    ):
        weights[svm_id] = np.frombuffer(svm_weights, np.float32)
    return weights
