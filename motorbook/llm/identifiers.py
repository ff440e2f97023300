"""Detect identifiers in text: seeds, recognised by their format, and candidates, which need context to confirm.

A value is *plain* if it is short or contains only letters. Any ordinary word qualifies, so plain
values are only reported when they match a requested context pattern or a supplied seed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Container, Iterator
from typing import NamedTuple


class Mention(NamedTuple):
    """An identifier occurrence: its code point offsets, kind (seeds only), normalised value and context patterns."""

    start: int
    end: int
    kind: str | None
    value: str
    patterns: list[str]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip_address(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card_number(text: str) -> bool:
    """Return whether the text has 13 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        13 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


class _SeedRule:
    """Finds the leftmost non-overlapping matches of a regex and keeps those that pass ``test``.

    ``run`` is the repeated character class the pattern starts with. If the pattern fails at the start of
    such a run, it fails throughout it, so matching only at run starts keeps the search linear on long runs.
    """

    def __init__(self, pattern: str, run: str = "", test: Callable[[str], bool] = bool):
        self._here, self._test = re.compile(pattern), test
        self._onward = re.compile(f"(?<!{run}){pattern}" if run else pattern)

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        pos = 0
        while match := self._here.match(text, pos) or self._onward.search(text, pos):
            start, pos = match.span(match.lastindex or 0)
            if self._test(text[start:pos]):
                yield start, pos


SEED_RULES = {
    "email": _SeedRule(
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
        run="[A-Za-z0-9._%+-]",
    ),
    "ip": _SeedRule(
        r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+", run="[0-9]", test=_is_ip_address
    ),
    "card": _SeedRule(r"[0-9](?:[ -]?[0-9])++", test=_is_card_number),
    "phone": _SeedRule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        test=lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
    "secret": _SeedRule(
        r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?(?=[A-Za-z_/+-]*+[0-9])([\w/+-]{8,})"""
    ),
}

# A text can only contain a seed or a candidate if it matches this pattern.
PREFILTER_PATTERN = "[0-9@]"

_CANDIDATE = re.compile(
    r"""(?<![\w.+@/-])(?:
        [+(]{0,2}[0-9](?:[ ().-]{0,2}[0-9]){5,30}+(?![\w@]|[.+/-]\w)  # digits in groups
      | [\w.+/-]*?[0-9@][\w.+@/-]*+                                   # a word with a digit or an at sign
    )""",
    re.VERBOSE,
)
_MIN_LENGTH = 6
_CONTEXT_CHARS, _CONTEXT_WORDS = 60, 3
_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]")
_WORD = re.compile(
    r"[0-9](?:[ ().-]{0,2}[0-9]){1,4}+(?![\w@]|[.+/-]\w)|[\w@](?:[\w.+@/-]*[\w@])?"
)


def _classify_shape(value: str) -> str:
    return (
        "address"
        if "@" in value
        else "code" if any(map(str.isalpha, value)) else "number"
    )


def normalise_identifier(value: str) -> str:
    """Return an identifier's canonical form, so that formatting variants compare equal."""
    return (
        re.sub(r"[ ()+-]", "", value)
        if _classify_shape(value) == "number"
        else value.lower()
    )


def _build_mention(text: str, start: int, end: int, kind: str | None) -> Mention:
    """Build a mention with its context patterns.

    Each pattern is the identifier's shape with either the one to three preceding words, or the
    preceding word and the following token.
    """
    before = _CONTEXT_TOKEN.findall(
        text[max(0, start - _CONTEXT_CHARS) : start].lower()
    )
    after = _CONTEXT_TOKEN.findall(text[end : end + _CONTEXT_CHARS].lower())[:1]
    word_indices = [i for i, token in enumerate(before) if token[0].isalpha()][
        -_CONTEXT_WORDS:
    ]
    patterns = [
        " ".join([*before[i:], f"<{_classify_shape(text[start:end])}>"])
        for i in word_indices
    ]
    patterns += [f"{pattern} {token}" for pattern in patterns[-1:] for token in after]
    return Mention(start, end, kind, normalise_identifier(text[start:end]), patterns)


def _build_coverage_mask(text: str, detected: list[Mention]) -> bytearray:
    """Return a mask with 1 for each code point covered by a mention."""
    mask = bytearray(len(text))
    for mention in detected:
        mask[mention.start : mention.end] = b"\1" * (mention.end - mention.start)
    return mask


def mentions(text: str) -> list[Mention]:
    """Return all seeds, plus the candidates that don't overlap a seed."""
    detected = [
        _build_mention(text, *span, kind)
        for kind, rule in SEED_RULES.items()
        for span in rule.spans(text)
    ]
    seed_mask = _build_coverage_mask(text, detected)
    for candidate in _CANDIDATE.finditer(text):
        start = candidate.start()
        end = candidate.start() + len(candidate.group().rstrip(".+/-"))
        if end - start >= _MIN_LENGTH and 1 not in seed_mask[start:end]:
            detected.append(_build_mention(text, start, end, None))
    return detected


def pattern_keys(pattern: str) -> list[str]:
    """Return the lookup keys for ``find_plain_mentions``.

    These are the pattern itself and, if its value can be alphabetic, the last word before the value.
    """
    before, is_code, _ = pattern.partition("<code>")
    return [pattern, *(re.findall(r"\w+", before)[-1:] if is_code else [])]


def find_plain_mentions(text: str, lookup_keys: Container[str]) -> list[Mention]:
    """Find words outside ``mentions`` that match a pattern whose ``pattern_keys`` are in ``lookup_keys``."""
    detected = []
    follows_trigger = False
    prev_start = 0
    for word in _WORD.finditer(text):
        start, value = word.start(), word.group().lower()
        if (
            follows_trigger
            or not value.isalpha()
            or start - prev_start > _CONTEXT_CHARS
        ):
            mention = _build_mention(text, start, word.end(), None)
            if patterns := [
                pattern for pattern in mention.patterns if pattern in lookup_keys
            ]:
                detected.append(mention._replace(patterns=patterns))
        follows_trigger = not value.isalpha() or value in lookup_keys
        prev_start = start
    mention_mask = _build_coverage_mask(text, mentions(text) if detected else [])
    return [
        mention
        for mention in detected
        if 1 not in mention_mask[mention.start : mention.end]
    ]


def value_keys(value: str) -> list[str]:
    """Return the lookup keys for ``find_verbatim_mentions``: each token prefix, and the full value plus a newline."""
    value = value.strip()
    return [
        *(value[: token.end()].lower() for token in _CONTEXT_TOKEN.finditer(value)),
        f"{value.lower()}\n",
    ]


def find_verbatim_mentions(text: str, lookup_keys: Container[str]) -> list[Mention]:
    """Find case-insensitive, whole-token matches of values whose ``value_keys`` are in ``lookup_keys``."""
    detected = []
    for first_token in _CONTEXT_TOKEN.finditer(text):
        last_token = first_token
        while (
            last_token
            and (prefix := text[first_token.start() : last_token.end()].lower())
            in lookup_keys
        ):
            if f"{prefix}\n" in lookup_keys:
                detected.append(
                    _build_mention(text, first_token.start(), last_token.end(), None)
                )
            last_token = _CONTEXT_TOKEN.search(text, last_token.end())
    seed_mask = _build_coverage_mask(
        text, [other for other in mentions(text) if other.kind] if detected else []
    )
    return [
        mention for mention in detected if 0 in seed_mask[mention.start : mention.end]
    ]
