"""Small synthetic corpora for tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tallyloom.llm.tokenizing import get_tokenizer_path
from tests.helpers import create_df, ordered, rows_of

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "en": "th he ing er on wh ed ly",
    "de": "sch ung ei keit ü ß pf ie",
    "fr": "eau é oi aux ç ment è que",
    "es": "ción ñ os ll ez ía do ga",
}
# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = "row document page host Kept size score lang_pred digest group node start rank lot a.b a`b".split()


def generate_text(seed: int, num_words: int = 60, lang: str = "en") -> str:
    """Generate deterministic synthetic text from the syllables for ``lang``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=4)) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Build rows with nulls in every column, blank and very long texts, duplicates (text, row, ID) and extreme IDs."""
    base = [
        (n, generate_text(n, 40 + 9 * n, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(list(SYLLABLES) * 6)
    ]
    texts = [None, None, "", " \t\r\n", "12 34 !", "one", "ONE"]
    texts += ["a\u00a0b \u2028 😀 e\u0301\x00 <|endoftext|>", "x\n\nx\n"]
    texts += [
        generate_text(99, 30_000),
        "a" * 20_000,
        "ha " * 5_000,
        base[0][1],
        f" {base[0][1]}\n",
        f"{base[23][1]} more",
    ]
    return [
        *base,
        *((100 + n, text, "en", "s0") for n, text in enumerate(texts)),
        *[
            base[1],
            base[1],
            (100, None, "en", "s0"),
            (2, generate_text(200), None, None),
        ],
        *[
            (None, None, None, None),
            (None, generate_text(201), "en", "s1"),
            (None, base[3][1], "es", "é"),
        ],
        *[
            (-(2**63), generate_text(202), "en", ""),
            (2**63 - 1, generate_text(203), "en", None),
        ],
    ]


def write_documents(folder: Path, rows: list[tuple]) -> str:
    """Write the documents table as three Parquet files, with ``CONFLICTING_COLUMNS`` appended."""
    (folder / "documents.parquet").mkdir(parents=True)
    for part in range(3):
        table = pa.Table.from_pylist(
            [dict(zip(SCHEMA.names, row)) for row in rows[part::3]], SCHEMA
        )
        for name in CONFLICTING_COLUMNS:
            table = table.append_column(
                name, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, folder / "documents.parquet" / f"{part}.parquet")
    return str(folder)


def read_rows(folder: str) -> list[dict]:
    return pq.read_table(
        f"{folder}/documents.parquet", columns=SCHEMA.names
    ).to_pylist()


def documents(
    spark: SparkSession, texts: list[str | None], source: str = "web"
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_df(
        spark,
        "doc_id long, text string, source string",
        [(n, text, source) for n, text in enumerate(texts)],
    )


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    """Return the expected token IDs by encoding each full text directly with the tokenizer."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_matches_sql(actual: DataFrame, folder: str, query: str) -> None:
    with duckdb.connect() as conn:
        conn.register(
            "documents",
            pq.read_table(f"{folder}/documents.parquet", columns=SCHEMA.names),
        )
        expected = conn.sql(query)
        assert actual.columns == expected.columns
        assert rows_of(actual) == ordered(expected.fetchall())
