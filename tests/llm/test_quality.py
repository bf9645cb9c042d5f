"""Test text statistics and frequent-line removal against reference SQL and hand-computed cases."""

import re

from pyspark.sql import functions as F

from tallyloom.llm.line_frequency import BoilerplateThresholds, remove_frequent_lines
from tallyloom.llm.plain_sql import DOCUMENT_QUALITY
from tallyloom.llm.queries import document_quality
from tallyloom.llm.rows import read_documents
from tallyloom.llm.text_statistics import text_statistics
from tests.helpers import rows_of
from tests.llm.corpora import (
    assert_matches_sql,
    documents,
    make_edge_case_documents,
    generate_text,
    write_documents,
)

FOOTER = "Page {} of the  archive. All rights reserved, now and for ever."


def test_document_quality_matches_sql(spark, corpus):
    assert_matches_sql(document_quality(spark, corpus), corpus, DOCUMENT_QUALITY)


def test_document_quality_with_boilerplate_matches_sql(spark, tmp_path):
    rows = [
        (
            n,
            f"{generate_text(n, n)}\n{FOOTER.format(n)}",
            "en",
            [None, "a", f"own{n}"][n % 3],
        )
        for n in range(30)
    ]
    data_dir = write_documents(tmp_path, rows)
    assert_matches_sql(document_quality(spark, data_dir), data_dir, DOCUMENT_QUALITY)


def test_repetition_stats_count_overlapping_ngrams_and_ignore_blank_lines(spark):
    texts = [
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e y",
        "ab c d e f a bc d e f",
    ]
    texts += ["x\n \n \nx\nx \nx", "é😀 #|"]
    stats_df = documents(spark, texts).select(
        "doc_id", text_statistics(F.col("text")).alias("counts")
    )
    assert [tuple(stats) for _, stats in rows_of(stats_df)] == [
        (5, 5, 0, 0, 0),
        (6, 6, 0, 0, 6),
        (12, 12, 0, 0, 10),
        (10, 12, 0, 0, 0),
        (4, 4, 0, 2, 0),
        (2, 4, 2, 0, 0),
    ]


def test_removes_frequent_lines_per_host_and_rejects_mostly_boilerplate_documents(
    spark,
):
    body = generate_text(0, 20)
    pages = [
        f"{body}\n\n{FOOTER.format(1)}\nthe end",
        f"\t{FOOTER.format(22).upper()}\r\nstub",
        FOOTER.format(3),
    ]
    repetitive_df = documents(spark, ["\n".join([FOOTER] * 5)], source="other")
    docs = (
        documents(spark, pages)
        .union(repetitive_df)
        .union(repetitive_df)
        .union(repetitive_df)
    )
    result = remove_frequent_lines(docs, limits=BoilerplateThresholds(max_documents=2))
    assert rows_of(result, "source doc_id clean_text lines_removed kept") == [
        *[("other", 0, "\n".join([FOOTER] * 5), 0, True)] * 3,
        ("web", 0, f"{body}\n\nthe end", 1, True),
        ("web", 1, "stub", 1, False),
        ("web", 2, "", 1, False),
    ]
    assert (
        remove_frequent_lines(docs, limits=BoilerplateThresholds(2, max_host_share=1))
        .where("lines_removed > 0")
        .isEmpty()
    )


def test_line_frequency_threshold_is_independent_of_host_size(spark, tmp_path):
    footers = (
        [FOOTER.format(1)] * 36 + ["Back to the top"] * 6 + ["Seen five times"] * 5
    )
    texts = [
        f"{generate_text(n, 12)}\n{footer}" for n, footer in enumerate(footers)
    ] + [f"stub\n{FOOTER.format(2)}"]
    texts += [generate_text(n, 4) for n in range(len(texts), 20_000)]
    data_dir = write_documents(
        tmp_path, [(n, text, "en", "large") for n, text in enumerate(texts)]
    )
    result = document_quality(spark, data_dir)
    expected = [*((n, 1, True) for n in range(42)), (47, 1, False)]
    assert (
        rows_of(result.where("lines_removed > 0"), "doc_id lines_removed kept")
        == expected
    )
    assert_matches_sql(result, data_dir, DOCUMENT_QUALITY)


def test_preserves_extra_columns_and_uses_no_python_udfs(spark, odd, capsys):
    result = remove_frequent_lines(read_documents(spark, odd))
    assert "Kept" not in result.columns
    assert result.where(
        "`a.b` = 'extra' AND kept AND clean_text <=> text"
    ).count() == len(make_edge_case_documents())
    result.explain()
    assert not {"Python", "Arrow", "Pandas"} & set(
        re.findall("[A-Z][a-z]+", capsys.readouterr().out)
    )
