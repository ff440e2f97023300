"""License detection by sentence matching, based on German, Manabe and Inoue, "A Sentence-Matching Method
for Automatic License Identification of Source Code Files" (2010).

Sentences containing legal keywords are normalised and mapped to the IDs of known license
sentences. Rules then match consecutive sequences of IDs. An unrecognised legal sentence breaks the
sequence, so a license with an added clause isn't mistaken for the standard one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from motorbook.llm import license_rules as known
from motorbook.llm.license_rules import (
    ALL_RIGHTS_RESERVED,
    RULES,
    LICENSE_CATEGORIES,
    LicenseRule,
)
from motorbook.llm.rows import to_valid_text
from motorbook.llm.workers import with_computed_columns

UNKNOWN = "unknown"

_FINDINGS_SCHEMA = "license string, terms string, licenses array<string>, license_sentences array<string>"


def _build_alternation(sentences: Mapping[str, str]) -> str:
    return "(?:" + "|".join(f"({pattern})" for pattern in sentences.values()) + r")\b"


_LEGAL_KEYWORDS = re.compile(
    known.LEGAL_KEYWORDS_PATTERN.replace(" ", r"\W+"), re.IGNORECASE
)
_SENTENCE_END = re.compile(r"(?<!\b[vV])(?<!\b[vV]er)[.!?]\s|\n[ \t\r#*/;-]*\n")
_NORMALISATION_RULES = [
    (re.compile(pattern), replacement)
    for pattern, replacement in known.NORMALISATION_RULES
]
_KNOWN_SENTENCE = regex.compile(
    rf"\b{_build_alternation(known.CLAUSE_SENTENCES)}|{known.NOTICE_PREFIX_PATTERN}{_build_alternation(known.NOTICE_SENTENCES)}"
)
_SENTENCE_IDS = [*known.CLAUSE_SENTENCES, *known.NOTICE_SENTENCES]
_RULES_BY_FIRST_SENTENCE = {
    sentence_id: [rule for rule in RULES if rule.sentences[0] == sentence_id]
    for sentence_id in [*_SENTENCE_IDS, UNKNOWN]
}


def normalise(sentence: str) -> str:
    """Case-fold a sentence, strip punctuation, comment markers and line breaks, and standardise its wording."""
    sentence = " ".join(
        re.findall(r"[^\W_]+", sentence.casefold().replace("©", " copyright "))
    )
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = pattern.sub(replacement, sentence)
    return sentence


def identify_sentences(text: str) -> Iterator[str]:
    for sentence in filter(_LEGAL_KEYWORDS.search, _SENTENCE_END.split(text)):
        yield from [
            _SENTENCE_IDS[match.lastindex - 1]
            for match in _KNOWN_SENTENCE.finditer(normalise(sentence))
        ] or [UNKNOWN]


def match_rules(sentence_ids: Sequence[str]) -> Iterator[LicenseRule]:
    """Yield the first matching rule at each position, from left to right. Matches don't overlap."""
    pos = 0
    while pos < len(sentence_ids):
        for rule in _RULES_BY_FIRST_SENTENCE[sentence_ids[pos]]:
            if tuple(sentence_ids[pos : pos + len(rule.sentences)]) == rule.sentences:
                yield rule
                pos += len(rule.sentences) - 1
                break
        pos += 1


def _detect_text_licenses(text: str) -> tuple[str | None, str, list[str], list[str]]:
    sentence_ids = list(identify_sentences(text))
    rules = list(match_rules(sentence_ids))
    rules = [rule for rule in rules if rule != ALL_RIGHTS_RESERVED] or rules
    if not rules:
        return None, UNKNOWN if sentence_ids else "none", [], sentence_ids
    strictest = max(rules, key=lambda rule: LICENSE_CATEGORIES.index(rule.terms))
    return (
        strictest.license,
        strictest.terms,
        list(dict.fromkeys(rule.license for rule in rules)),
        sentence_ids,
    )


def _scan(texts: pa.Array) -> dict[str, tuple]:
    candidate_texts = pc.if_else(
        pc.match_substring_regex(texts, _LEGAL_KEYWORDS.pattern, ignore_case=True),
        texts,
        "",
    )
    column_names = ("license", "terms", "licenses", "license_sentences")
    return dict(
        zip(column_names, zip(*map(_detect_text_licenses, candidate_texts.to_pylist())))
    )


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return ``docs`` with columns describing the licenses detected anywhere in each text.

    ``licenses`` lists them in order of appearance. ``license`` is the most restrictive (the first on
    ties) and ``terms`` is its category from ``LICENSE_CATEGORIES``. "All rights reserved" applies
    only if no license is granted. If no license is detected, ``license`` is null and ``terms`` is
    "unknown" when the text has legal sentences, or "none" otherwise. ``license_sentences`` lists
    the IDs of the legal sentences.

    Null or empty texts have no licenses. Rows, including duplicates, are scanned independently
    without a shuffle. Empty input yields empty output. Output columns overwrite existing columns
    of the same name.
    """
    return with_computed_columns(docs, to_valid_text(text), _scan, _FINDINGS_SCHEMA)
