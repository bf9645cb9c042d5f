"""Test that token ledger totals match a full recount after updates, replayed batches and interrupted commits."""

from collections import Counter

from tallyloom.llm.queries import BYTE_TOKENIZER
from tallyloom.llm.rows import read_documents
from tallyloom.llm.token_ledger import (
    TABLE_SCHEMAS,
    TokenLedger,
    count_tokens,
    tokenizer_version,
)
from tallyloom.llm.tokenizing import get_tokenizer_path
from tests.helpers import crash_on_commit, create_df, ordered, rows_of
from tests.llm.corpora import reference_token_ids, read_rows


def test_initial_batch_totals_match_reference_counts(spark, corpus):
    rows = read_rows(corpus)
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    entries = {}
    counts = map(
        len, reference_token_ids(BYTE_TOKENIZER, [row["text"] for row in rows])
    )
    for i, (token_count, row) in enumerate(
        sorted(zip(counts, rows), key=lambda entry: entry[0])
    ):
        entries[(i,) if row["doc_id"] is None else row["doc_id"]] = (
            (row["source"], row["lang"]),
            token_count,
        )
    doc_counts = Counter(group for group, _ in entries.values())
    totals = Counter()
    for group, token_count in entries.values():
        totals[group] += token_count

    ledger = TokenLedger(spark)
    version = tokenizer_version(tokenizer_path)
    assert ledger.totals().isEmpty()
    assert ledger.commit(
        "load", count_tokens(read_documents(spark, corpus), tokenizer_path)
    )
    assert rows_of(ledger.totals()) == ordered(
        (*group, version, doc_counts[group], totals[group]) for group in totals
    )


def test_updates_and_deletes_are_applied_exactly_once(spark, target, either_plan):
    def commit(batch_id, counts=(), deleted=()) -> bool:
        deleted_df = create_df(spark, "doc_id long", [(doc_id,) for doc_id in deleted])
        return TokenLedger(spark, target).commit(
            batch_id,
            create_df(spark, TABLE_SCHEMAS["counts"], list(counts)),
            deleted_df,
        )

    def read_totals() -> list[tuple]:
        return rows_of(TokenLedger(spark, target).totals())

    initial_rows = [
        (1, "a", "en", 10, "v1"),
        (1, "a", "en", 7, "v2"),
        (2, "a", "en", 20, "v1"),
        (3, None, None, 5, "v1"),
    ]
    assert commit("load", initial_rows + initial_rows)
    initial_totals = [
        (None, None, "v1", 1, 5),
        ("a", "en", "v1", 2, 30),
        ("a", "en", "v2", 1, 7),
    ]
    change_batch = {
        "counts": [(1, "b", "de", 11, "v1"), (4, "a", "en", 99, "v1")],
        "deleted": [3, 3, 4, 404, None],
    }
    with crash_on_commit():
        commit("change", **change_batch)
    assert read_totals() == initial_totals

    with crash_on_commit(just_after=True):
        commit("change", **change_batch)
    assert not commit("change", **change_batch) and not commit("load", initial_rows)
    assert read_totals() == [
        ("a", "en", "v1", 1, 20),
        ("a", "en", "v2", 1, 7),
        ("b", "de", "v1", 1, 11),
    ]
    assert commit("again", [(3, "a", "en", 1, "v1")], deleted=[1])
    assert read_totals() == [("a", "en", "v1", 2, 21)]
