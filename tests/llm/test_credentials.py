"""Tests for credential scanning and redaction. All keys, passwords and hosts are fake."""

import random
import re

import pytest
from pyspark.sql.functions import lit, size

from playtally.llm.credentials import (
    COMPLEMENTS,
    RULES,
    MASK,
    WEAK_RULES,
    redact_secrets,
    scan_secrets,
)
from tests.llm import corpus
from tests.support import to_multiset, get_final_plan

FAKE_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
FAKE_TOKEN = "madeUp0123456789" * 2
FAKE_HEX_SECRET = "0123456789abcdef" * 2
FRAGMENTS = [
    FAKE_ACCESS_KEY,
    FAKE_ACCESS_KEY[:-1],
    "AKIA",
    FAKE_TOKEN,
    FAKE_HEX_SECRET,
    FAKE_HEX_SECRET[:23],
    "token",
    "PassWord",
    "api_key",
    "apikey",
    "user",
    "pwd",
    "host",
    "=",
    ":",
    " = ",
    '"',
    "'",
    " ",
    " ",
    "\n",
    "\n\n",
    "\n[other]",
    "abc",
    "invented",
    "😀",
    "é",
    "https://db.example.test",
    "-" * 25 + " ",
    "!",
    "smtp://",
    "@",
]


def find_strong_matches(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    return spans + [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]


def find_credentials_brute_force(text: str, max_distance: int) -> list[tuple]:
    """Find credentials by comparing every weak match with every other match."""
    roles = {rule.name: rule.role for rule in RULES}
    strong = find_strong_matches(text)
    weak = [
        (rule.name, *match.span())
        for rule in WEAK_RULES
        for match in re.finditer(rule.pattern, text, re.A)
    ]
    boundaries = [
        match.start()
        for match in re.finditer(r"\n[ \t\r]*(?:\n|\[[^\]\n]{1,80}\])", text)
    ]

    def is_linked(span: tuple, other: tuple) -> bool:
        same_scope = not any(
            min(span[1], other[1]) <= boundary < max(span[1], other[1])
            for boundary in boundaries
        )
        within_distance = max(span[1] - other[2], other[1] - span[2]) <= max_distance
        return (
            roles[other[0]] in COMPLEMENTS[roles[span[0]]]
            and same_scope
            and within_distance
        )

    spans = strong + [
        span for span in weak if any(is_linked(span, other) for other in strong + weak)
    ]
    return sorted(spans, key=lambda span: (span[1], list(roles).index(span[0])))


def find_credentials_with_spark(
    spark, texts: list[str], max_distance: int = 200
) -> list[list[tuple]]:
    spans_by_doc = corpus.values(
        scan_secrets(corpus.create_numbered_documents(spark, texts), max_distance),
        "secrets",
    )
    return [
        [tuple(span.values()) for span in spans_by_doc[i]] for i in range(len(texts))
    ]


@pytest.fixture(scope="module")
def jumbles() -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 70))) for _ in range(1500)]


def test_scan_matches_brute_force(spark, jumbles):
    expected = [find_credentials_brute_force(text, 20) for text in jumbles]
    assert {kind for spans in expected for kind, *_ in spans} == {
        rule.name for rule in RULES
    }
    assert find_credentials_with_spark(spark, jumbles, 20) == expected


def test_weak_matches_require_nearby_complement_in_same_scope(spark):
    cases = {
        f"the build {FAKE_TOKEN} passed": [],
        "see https://docs.example.test and ask user: someone": [],
        f"{FAKE_ACCESS_KEY}\n{FAKE_TOKEN}": ["access", "linked_secret"],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_TOKEN}": ["access"],
        f"{FAKE_ACCESS_KEY}\n[profile other]\n{FAKE_TOKEN}": ["access"],
        f"{FAKE_ACCESS_KEY} {'word ' * 50}{FAKE_TOKEN}": ["access"],
        "host=db.example.test user=admin pwd=invented": [
            "linked_endpoint",
            "linked_identifier",
            "linked_secret",
        ],
        "token=token: swallowed": [],
    }
    assert [
        [kind for kind, *_ in spans]
        for spans in find_credentials_with_spark(spark, list(cases))
    ] == list(cases.values())


def test_linked_passwords_are_fully_redacted(spark):
    cases = {
        "postgres://bob:fakepw@db.test/x": "#/x",
        "use smtp://bob:fake@pw@db:25 today": "use # today",
        "user=bob password=ab!cd$ef host=db.test": "# # #",
        "user=bob password=abcdef!Tail99 host=db.test": "# # #",
        'user=bob db_password="made up; words", done': '# db_#", done',
        "ssh://git@db.test/x and https://db.test:8080/a@b": "ssh://git@db.test/x and https://db.test:8080/a@b",
    }
    redacted = corpus.values(
        redact_secrets(corpus.create_numbered_documents(spark, cases)), "text"
    )
    assert redacted == {
        doc_id: text.replace("#", MASK) for doc_id, text in enumerate(cases.values())
    }


def test_redaction_masks_merged_spans_and_preserves_other_text(spark, jumbles):
    def reference_redact(text: str) -> str:
        masked_positions = {
            pos
            for _, start, end in find_credentials_brute_force(text, 200)
            for pos in range(start, end)
        }
        return re.sub(
            "\0+",
            MASK,
            "".join(
                "\0" if pos in masked_positions else char
                for pos, char in enumerate(text)
            ),
        )

    redacted = redact_secrets(corpus.create_numbered_documents(spark, jumbles))
    assert corpus.values(redacted, "text") == dict(
        enumerate(map(reference_redact, jumbles))
    )
    assert not re.search("Python|Exchange", get_final_plan(redacted))


def test_scans_long_text_with_thousands_of_matches(spark):
    text = f"é {FAKE_ACCESS_KEY} {FAKE_TOKEN} token={FAKE_HEX_SECRET}\n" * 3000
    [spans] = find_credentials_with_spark(spark, [text])
    assert len(spans) >= 4 * 3000
    assert spans[-1] == ("hex", len(text) - 1 - len(FAKE_HEX_SECRET), len(text) - 1)


def test_redacts_many_secrets_regardless_of_block_boundaries(spark):
    gaps = [" " + "😀\n" * (line % 7) + " " * (line % 300) for line in range(40_000)]
    texts = [
        FAKE_HEX_SECRET.join(gaps),
        FAKE_HEX_SECRET + " " * (256 - 2 * len(FAKE_HEX_SECRET)) + FAKE_HEX_SECRET,
        f"{' ' * 256}{FAKE_HEX_SECRET * 20}{'é' * 600}",
    ]
    expected = [
        MASK.join(gaps),
        MASK + " " * (256 - 2 * len(FAKE_HEX_SECRET)) + MASK,
        f"{' ' * 256}{MASK}{'é' * 600}",
    ]
    assert corpus.values(
        redact_secrets(corpus.create_numbered_documents(spark, texts)), "text"
    ) == dict(enumerate(expected))


def test_handles_edge_case_rows(spark):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    )
    scanned = scan_secrets(docs.withColumn("secrets", lit(1)))
    assert to_multiset(scanned.select(size("secrets"))) == to_multiset(
        [(0,)] * docs.count()
    )
    assert to_multiset(redact_secrets(docs)) == to_multiset(docs)
    corpus.assert_preserves_conflicting_columns(scanned)
