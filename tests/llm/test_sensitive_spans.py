"""Test secret and PII detection against reference Python regexes, plus credential linking and bootstrapping.

All credentials, addresses and numbers in this module are synthetic.
"""

import random
import re
from hashlib import sha256

import pytest

from tallyloom.llm.credentials import find_credentials
from tallyloom.llm.personal_data import BootstrapConfig, find_personal_data
from tallyloom.llm.queries import personal_data_spans, secret_spans
from tests.helpers import ordered, rows_of
from tests.llm.corpora import documents, generate_text, read_rows, write_documents


def extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match: re.Match) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
# Python's regex engine would take quadratic time to reject long texts that lack these characters.
REQUIRED_CHARACTERS = {"email": "@", "ip": "."}
FRAGMENTS = [
    *" \n.-+@_:=\"'()😀é٣ſ07",
    *"a@b.c x.y 1.2 255. 256. 000000000000001. 4111111111111111 +1 555 0123 AKIA ABCDEFG abcdef01".split(),
    *"token= Secret PASSWD api_key apikey= user=bob ://".split(),
]


def find_reference_spans(text: str, rules: dict, by_start: bool) -> list[str]:
    spans = [
        (match.start() if by_start else 0, f"{kind}:{match.start()}:{match.end()}")
        for kind, (pattern, is_valid) in rules.items()
        if REQUIRED_CHARACTERS.get(kind, "") in text
        for match in filter(is_valid, re.finditer(pattern, text))
    ]
    return [span for _, span in sorted(spans, key=lambda span: span[0])]


@pytest.fixture(scope="module")
def jumbled(tmp_path_factory) -> str:
    """Write a corpus of random match fragments, plus runs long enough to overflow a recursive matcher's stack."""
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(1500)]
    texts += [
        "7" * 100_000,
        "1 " * 50_000 + "1kg",
        "a@b" + ".c" * 50_000,
        "+1" + " " * 50_000,
    ]
    texts.append("é a@b.c 0123456789abcdef" * 10_000)
    return write_documents(
        tmp_path_factory.mktemp("jumbled"),
        [(n, text, None, None) for n, text in enumerate(texts)],
    )


@pytest.mark.parametrize("tables", ["sample", "odd", "empty", "jumbled"])
@pytest.mark.parametrize(
    ("query", "rules"),
    [
        (secret_spans, REFERENCE_SECRET_RULES),
        (personal_data_spans, REFERENCE_PII_RULES),
    ],
)
def test_base_spans_match_reference_regexes(spark, request, tables, query, rules):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for row in read_rows(data_dir):
        spans = find_reference_spans(
            row["text"] or "", rules, by_start=query is secret_spans
        )
        counts = [sum(span.startswith(f"{kind}:") for span in spans) for kind in rules]
        expected.append(
            (
                row["doc_id"],
                *counts,
                sha256(",".join(spans).encode()).hexdigest(),
                spans,
            )
        )
    assert ordered(expected) == ordered(
        (
            *row[:-1],
            [span for span in row.spans.split(",") if span.split(":")[0] in rules],
        )
        for row in query(spark, data_dir).collect()
    )


def extract_detected_spans(
    texts: list[str], findings_df
) -> list[list[tuple[str, str]]]:
    return [
        [(span.kind, texts[n][span.start : span.end]) for span in spans]
        for n, spans in rows_of(findings_df)
    ]


def test_weak_credential_parts_require_nearby_complement_in_same_scope(spark):
    access_key = "AKIA" + "MADEUP" * 3
    opaque_token = "MadeUp/4Test" * 3
    cases = {
        "user=bob\npwd=tiny1 host=db": [
            ("identifier", "user=bob"),
            ("secret", "pwd=tiny1"),
            ("endpoint", "host=db"),
        ],
        "😀 pg://bob:pw@db.test:5432/x": [
            ("identifier", "bob"),
            ("secret", "pw"),
            ("endpoint", "db.test:5432"),
        ],
        f"{access_key}, {opaque_token}": [
            ("access", access_key),
            ("opaque", opaque_token),
        ],
        f"https://api.test/v1 token={opaque_token}": [
            ("endpoint", "https://api.test"),
            ("assign", f"token={opaque_token}"),
        ],
        f"user=bob{' ' * 255}pwd=tiny1": [
            ("identifier", "user=bob"),
            ("secret", "pwd=tiny1"),
        ],
        f"user=bob{' ' * 256}pwd=tiny1": [],
        f"pwd=tiny1 and {opaque_token}": [],
        "user=bob at https://wiki.test": [],
        "user=bob\r\n \r\npwd=tiny1": [],
        "[one]\nuser=bob\n[two]\npwd=tiny1": [],
    }
    assert extract_detected_spans(
        list(cases), find_credentials(documents(spark, list(cases)))
    ) == list(cases.values())


def test_long_weak_credential_parts_are_not_truncated(spark):
    # These credentials are synthetic.
    access_key = "AKIA" + "MADEUP" * 3
    key = "MadeUp/4Ky" * 200
    password = "made-up😀!?" * 10_000
    username = "bob" * 200
    user_span = ("identifier", "user=bob")
    host_span = ("endpoint", "my-host:5432")
    cases = {
        f"{access_key}, {key}": [("access", access_key), ("opaque", key)],
        f"{key} user=bob": [("opaque", key), user_span],
        f"server: db\nclient-key-data: {key}==": [
            ("endpoint", "server: db"),
            ("opaque", f"{key}=="),
        ],
        f"pwd={password}{' ' * 255}user=bob": [
            ("secret", f"pwd={password}"),
            user_span,
        ],
        f"pwd={password}{' ' * 256}user=bob": [],
        f"user={username} pwd=tiny1": [
            ("identifier", f"user={username}"),
            ("secret", "pwd=tiny1"),
        ],
        f"pg://{username}:{password}@my-host:5432/x": [
            ("identifier", username),
            ("secret", password),
            host_span,
        ],
        f"user=bob {key}{access_key}": [("access", access_key)],
    }
    assert extract_detected_spans(
        list(cases), find_credentials(documents(spark, list(cases)))
    ) == list(cases.values())


def test_credential_parts_in_long_dump_link_to_nearest_complement(spark):
    dump_df = documents(spark, ["user=bob pwd=tiny1   \n" * 3000])
    for _, spans in rows_of(find_credentials(dump_df.union(dump_df))):
        assert [span.linked_to - span.start for span in spans] == [9, -9] * 3000


def test_bootstrapping_learns_patterns_iteratively_from_seeds(spark):
    seed_texts = [
        f"{generate_text(n, 3)} ring +1 555 010 {n:04} {generate_text(n + 50, 3)}"
        for n in range(40)
    ]
    known_cue_texts = [f"please ring 555-01{n:02}" for n in range(6)]
    new_cue_texts = [f"my hotline: 555-01{n:02}" for n in range(6)]
    noise_texts = [f"{word} 20250" for word in ["ring", *generate_text(7, 30).split()]]
    texts = [
        "Hotline 020/7946.0000",
        "invoice 555-0199",
        "ring ring",
        *known_cue_texts,
        *new_cue_texts,
        *noise_texts,
        *seed_texts,
    ]
    docs = documents(spark, texts)

    detected = extract_detected_spans(texts, result := find_personal_data(docs))
    assert detected[:4] == [
        [("contextual", "020/7946.0000")],
        [],
        [],
        [("contextual", "555-0100")],
    ]
    assert [[kind for kind, _ in spans] for spans in detected[15:]] == [[]] * len(
        noise_texts
    ) + [["phone"]] * len(seed_texts)
    (_, [second_pass_span]), _, _, (_, [first_pass_span]), *_ = rows_of(result)
    assert (
        second_pass_span.resembles == "phone"
        and second_pass_span.confidence < first_pass_span.confidence < 1
    )
    assert extract_detected_spans(
        texts, find_personal_data(docs, BootstrapConfig(iterations=1))
    )[:4] == [[], *detected[1:4]]


def test_detects_identifier_after_trusted_cue_regardless_of_frequency(spark):
    # These phone numbers are synthetic.
    numbers = [
        "555-0100",
        "555-0101",
        "555-0102",
        "555-0103",
        "555-0104",
        "555-0105",
    ] * 50
    known_cue_texts = [
        f"{generate_text(n + 100, 3)} ring {number} {generate_text(n + 500, 3)}"
        for n, number in enumerate(numbers)
    ]
    new_cue_texts = [
        *(f"my hotline: {number}" for number in numbers[:6]),
        "Hotline 020/7946.0000",
    ]
    noise_texts = ["ring 20250"] * 50 + [
        f"{word} 20250" for word in generate_text(7, 30).split()
    ]
    seed_texts = [
        f"{generate_text(n, 3)} ring +1 555 010 {n:04} {generate_text(n + 50, 3)}"
        for n in range(40)
    ]
    texts = [*known_cue_texts, *new_cue_texts, *noise_texts, *seed_texts]

    detected = extract_detected_spans(
        texts, find_personal_data(documents(spark, texts))
    )
    expected = [
        [("contextual", number)] for number in [*numbers, *numbers[:6], "020/7946.0000"]
    ]
    assert detected[: -len(seed_texts)] == expected + [[]] * len(noise_texts)
