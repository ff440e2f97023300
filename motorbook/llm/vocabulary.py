"""Load byte-level BPE tokenizer files and split text into pre-tokens.

Libraries disagree on the category and case of rare characters, depending on their Unicode version.
The regex fast path therefore only handles characters that are stable across versions. Words with any
other character fall back to the tokenizer's own normaliser and split rule. That rule must end a
pre-token wherever whitespace follows non-whitespace, as the common byte-level tokenizers do.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import Any

import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from motorbook.errors import MissingSettingError
from motorbook.files import Files
from motorbook.llm.merges import MergeList

# The characters with Unicode's White_Space property.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Latin, Cyrillic, general punctuation, kana, common ideographs and Hangul syllables. Their categories and
# case mappings are stable across Unicode versions, and none of them composes with another.
_SETTLED = re.compile(
    r"[\t-\r -\u017f\u0400-\u045f\u2010-\u2027\u3001\u3002\u3041-\u3094\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]*"
)

# Default split pattern for byte-level tokenizers, used unless the tokenizer file defines its own.
_BYTE_LEVEL_RULE = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SQUEEZE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

SLICE_CHARS = 4096
_WORD = re.compile(f"[{_SPACE}]*+[^{_SPACE}]+|[{_SPACE}]+")
_WHOLE_WORDS = re.compile(f"(?s).*[^{_SPACE}](?=[{_SPACE}])|")

# Maximum length of a pre-token that isn't a run of one character class: a contraction such as 'll.
_LONGEST_FIXED_PIECE = 3

# A special token id, a list of complete pre-tokens, or (chunk, ends_pre_token) pairs for a very long word.
Run = int | list[str] | Iterator[tuple[str, bool]]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingSettingError(
            "TOKENIZER_DIR must name the folder of the tokenizer files"
        )
    return f"{folder.rstrip('/')}/{name}"


def bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    code_points = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(code_points))
        for byte in range(256)
    ]


class _WordSplitter:
    """Splits a word into pre-tokens one slice at a time, using the tokenizer's own normaliser and split rule."""

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def pre_tokens(self, word: str) -> list[str]:
        return [part for part, _ in self.parts(word)]

    def parts(self, word: str) -> Iterator[tuple[str, bool]]:
        pos, pending = 0, ""
        while pos < len(word):
            end = _composition_boundary(word, pos + SLICE_CHARS)
            text = pending + (
                self._normalizer.normalize_str(word[pos:end])
                if self._normalizer
                else word[pos:end]
            )
            pos, pending = end, ""
            for _, (start, stop) in self._splitter.pre_tokenize_str(text):
                if pos >= len(word) or stop <= len(text) - _LONGEST_FIXED_PIECE:
                    yield text[start:stop], True
                    continue
                if stop - start > _LONGEST_FIXED_PIECE:
                    # Carrying over two characters is enough for the next slice to continue the run.
                    yield text[start : stop - 2], False
                    start = stop - 2
                pending = text[start:]
                break


class Vocabulary:
    """The tokens, merges and special tokens defined in a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        _require_supported(config)
        model = config["model"]
        alphabet = bytes_to_unicode()
        ids = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = MergeList(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            inner=[ids[char] for char in alphabet],
            final=[ids[char + self.word_end] for char in alphabet],
        )
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.spellings = {
            token_id: token for token, token_id in (ids | self.special).items()
        }
        self.has_decoder = config["decoder"] is not None
        self._specials = re.compile(
            "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
            or "(?!)"
        )
        self._rule = _compile_split_pattern(config)
        self._lowers = "Lowercase" in _get_steps_by_type(config["normalizer"])
        self._cutter = _WordSplitter(tokenizer)
        self._rare_words = BoundedCache(self._cutter.pre_tokens)

    @staticmethod
    def load(spark: SparkSession, path: str) -> Vocabulary:
        """Load a tokenizer file from a driver-local path or a URI that Spark can read. Executors don't need access."""
        return _get_cached_vocabulary(
            Files(spark).read_text(path)
            if "://" in path
            else Path(path).read_text("utf-8")
        )

    def contents(self, word_end: bytes) -> dict[int, bytes]:
        """Map each token id to its bytes, replacing the end-of-word suffix with ``word_end``."""
        char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())}
        id_to_bytes = {
            token_id: text.encode() for text, token_id in self.special.items()
        }
        for token_id, token in self.spellings.items():
            if token_id not in id_to_bytes:
                stem = token.removesuffix(self.word_end)
                id_to_bytes[token_id] = bytes(
                    map(char_to_byte.__getitem__, stem)
                ) + word_end * (stem != token)
        return id_to_bytes

    def runs(self, text: str) -> Iterator[Run]:
        """Yield the text's special tokens and normalised pre-tokens, one slice at a time."""
        pos = 0
        for special_match in self._specials.finditer(text):
            yield from self._plain_runs(text, pos, special_match.start())
            yield self.special[special_match.group()]
            pos = special_match.end()
        yield from self._plain_runs(text, pos, len(text))

    def _plain_runs(self, text: str, pos: int, end: int) -> Iterator[Run]:
        """Pre-tokenize ``text[pos:end]``. A word with its leading whitespace splits the same regardless of context."""
        while pos < end:
            stop = _SETTLED.match(text, pos, min(end, pos + SLICE_CHARS)).end()
            stop = (
                stop if stop == end else _WHOLE_WORDS.match(text, pos, stop + 1).end()
            )
            if stop > pos:
                yield self._rule.findall(
                    text[pos:stop].lower() if self._lowers else text[pos:stop]
                )
            else:
                stop = _WORD.match(text, pos, end).end()
                word = text[pos:stop]
                yield (
                    self._cutter.parts(word)
                    if len(word) > SLICE_CHARS
                    else self._rare_words[word]
                )
            pos = stop


_get_cached_vocabulary = lru_cache(maxsize=2)(Vocabulary)


def _get_steps_by_type(component: dict[str, Any] | None) -> dict[str, dict[str, Any]]:
    """Return the steps of a normaliser or pre-tokenizer, keyed by type."""
    steps = (
        component.get("normalizers", component.get("pretokenizers", [component]))
        if component
        else []
    )
    return {step["type"]: step for step in steps}


def _compile_split_pattern(config: dict[str, Any]) -> regex.Pattern:
    split_step = _get_steps_by_type(config["pre_tokenizer"]).get("Split")
    return regex.compile(
        split_step["pattern"]["Regex"] if split_step else _BYTE_LEVEL_RULE
    )


def _require_supported(config: dict[str, Any]) -> None:
    model = config["model"]
    pre_tokenizers = _get_steps_by_type(config["pre_tokenizer"])
    if model["type"] != "BPE" or pre_tokenizers.keys() - {"Split"} != {"ByteLevel"}:
        raise ValueError("only byte-level BPE tokenizers are supported")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    unsupported += ["add_prefix_space"] * pre_tokenizers["ByteLevel"][
        "add_prefix_space"
    ]
    unsupported += ["two split rules"] * (
        pre_tokenizers["ByteLevel"]["use_regex"] == ("Split" in pre_tokenizers)
    )
    for token in config["added_tokens"]:
        unsupported += [
            name
            for name in ("single_word", "lstrip", "rstrip", "normalized")
            if token[name]
        ]
    for step_type, step in _get_steps_by_type(config["normalizer"]).items():
        has_no_effect = step == _SQUEEZE_SPACES and _compile_split_pattern(
            config
        ).findall("a  b") == ["a", "b"]
        unsupported += (
            [] if step_type in ("NFC", "Lowercase") or has_no_effect else [step_type]
        )
    if unsupported:
        raise ValueError(f"unsupported tokenizer settings: {', '.join(unsupported)}")


def _composition_boundary(word: str, pos: int) -> int:
    """Return the next Unicode composition boundary, skipping marks and Hangul vowel or trailing consonant jamo."""
    while pos < len(word) and (
        unicodedata.category(word[pos]).startswith("M")
        or 0x1160 <= ord(word[pos]) < 0x1200
    ):
        pos += 1
    return pos


class BoundedCache(dict):
    """Caches a function's results for short string keys, and evicts all entries when full.

    The function must not reference the cache's owner. That reference cycle would retain about 50 MB
    in a reused worker long after its job has finished.
    """

    # The entry limit is just below the size at which a dict doubles its hash table.
    MOST_ENTRIES, LONGEST_KEY = 340_000, 40

    def __init__(self, function: Callable[[str], Any]):
        super().__init__()
        self._function = function

    def __missing__(self, key: str) -> Any:
        value = self._function(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self.MOST_ENTRIES:
                self.clear()
            self[key] = value
        return value
