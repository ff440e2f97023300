"""Tests for PII detection: seed matches against reference regexes, and bootstrapping against known results.

All addresses, numbers and credentials are synthetic test data.
"""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from motorbook.llm import queries
from motorbook.llm.identifiers import mentions
from motorbook.llm.personal_data import find_personal_data
from motorbook.operators import skew
from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import documents

FRAGMENTS = [
    *"@.-_+ ()a\né٣0",
    "a@b.c",
    "1.2.3.",
    "255",
    "256",
    "0000",
    "4111 1111 1111 1111",
    "+1 555 010 00",
]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_matches(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_seed_mentions_match_reference_regexes(text):
    assert [
        (mention.kind, mention.start, mention.end)
        for mention in mentions(text)
        if mention.kind
    ] == find_reference_matches(text)


@pytest.mark.parametrize(
    "run", ["a", "1", "1 ", "1.", "a@", "+1", "(", "a-", "token=a"]
)
def test_long_repetitive_input_avoids_quadratic_runtime(run):
    assert "x@y.z" in {mention.value for mention in mentions(run * 100_000 + "é x@y.z")}


TEXTS = [
    *[f"Please call me on +44 20 7946 0{number:03} today" for number in range(40)],
    *[f"Just call me on 555-01{number:02}." for number in range(6)],
    *[f"Reception: 555-01{number:02}" for number in range(6)],
    "Reception: 555 0199",
    "\U0001f697 and (555) 0199 again",
    *[f"see order {770000 + number}" for number in range(20)],
    *[f"see order +44 20 7946 0{number:03}" for number in range(3)],
    *["fax +44 20 7946 0000"] * 50,
    "fax 123456",
]


def test_bootstrapping_discovers_new_identifiers_and_patterns(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", 0)
    result = find_personal_data(documents(spark, TEXTS))
    discovered = collect_sorted_rows(
        result.identifiers.filter("generation > 0"), "value", "kind", "generation"
    )
    assert discovered == [
        *((f"55501{number:02}", "phone", 1) for number in range(6)),
        ("5550199", "phone", 2),
    ]
    confidence_by_pattern = dict(
        collect_sorted_rows(result.patterns, "pattern", "confidence")
    )
    assert (
        confidence_by_pattern["call me on <number>"]
        > confidence_by_pattern["reception : <number>"]
    )
    assert not {"see order <number>", "fax <number>"} & confidence_by_pattern.keys()

    redacted = {
        TEXTS[row.doc_id]: (row.text, row.n_chars)
        for row in result.redacted("n_chars").collect()
    }
    assert redacted["\U0001f697 and (555) 0199 again"] == (
        "\U0001f697 and [PHONE] again",
        19,
    )
    assert (
        redacted["see order 770001"] == ("see order 770001", 16)
        and redacted["fax 123456"][0] == "fax 123456"
    )


def test_custom_seeds_add_pii_type_and_overlapping_spans_are_redacted_once(spark):
    texts = [f"Member no. KX-{number}777" for number in range(5)]
    texts += ["write to 10.0.0.1@example.org, password=s3cretword", None]
    seeds = table(
        spark,
        [("member", f"KX-{number}777") for number in range(4)],
        "kind string, value string",
    )
    redacted = find_personal_data(documents(spark, texts), seeds).redacted()
    expected = [*["Member no. [MEMBER]"] * 5, "write to [IP], password=[SECRET]", None]
    assert collect_sorted_rows(redacted, "doc_id", "text") == list(enumerate(expected))


def test_trusted_patterns_and_custom_seeds_match_short_and_alphabetic_values(spark):
    names = ["Ada", "Bo", "Cy O'Neil", "Dee"]
    cases = [
        *[
            (f"password = madeup{number:04}", "password = [SECRET]")
            for number in range(9)
        ],
        *[
            (f"password = {value}", "password = [SECRET]")
            for value in ("swordfish", "ab1", "open")
        ],
        *[
            (f"{number} and madeup{number:04}", f"{number} and [SECRET]")
            for number in range(3)
        ],
        *[(f"Signed: {name}", "Signed: [NAME]") for name in [*names, "Eve"]],
        (
            "\U0001f697 met ADA, cy o'neil or Adam at 42.",
            "\U0001f697 met [NAME], [NAME] or Adam at [ROOM].",
        ),
        ("doors open and close and creak and jam",) * 2,
    ]
    seeds = table(
        spark,
        [*(("name", name) for name in names), ("room", "42")],
        "kind string, value string",
    )
    result = find_personal_data(documents(spark, [text for text, _ in cases]), seeds)
    assert collect_sorted_rows(result.redacted(), "doc_id", "text") == [
        (i, text) for i, (_, text) in enumerate(cases)
    ]
    discovered = collect_sorted_rows(
        result.identifiers.filter("generation > 0"), "value"
    )
    assert discovered == [("ab1",), ("eve",), ("open",), ("swordfish",)]


def test_sample_corpus_includes_reference_spans_and_clean_documents_have_none(
    spark, corpus, corpus_texts
):
    rows = collect_sorted_rows(queries.personal_data_spans(spark, corpus))
    assert [row[0] for row in rows] == list(corpus_texts)
    for key, *counts, digest, spans in rows:
        expected_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in find_reference_matches(corpus_texts[key])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_RULES
        ]
        assert digest == sha256(",".join(expected_spans).encode()).hexdigest() and set(
            expected_spans
        ) <= set(spans.split(","))
        assert not spans or re.search("[0-9@]", corpus_texts[key])
