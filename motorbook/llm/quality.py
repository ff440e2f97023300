"""Document quality scoring from text statistics: two heuristic rules, then boosted trees fitted on labelled examples."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from motorbook.llm.boosting import BoostingParams, TreeEnsemble, fit_ensemble
from motorbook.llm.rows import column, to_valid_text, unpack_rows, pack_rows
from motorbook.llm.words import TokenizedTexts, run_start_mask, mix64
from motorbook.llm.workers import with_computed_columns

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# Model features and their allowed effect on the score: increasing (1), decreasing (-1) or unconstrained (0).
MONOTONE_CONSTRAINTS = {
    "words": 0,
    "word_length": 0,
    "words_per_line": 0,
    "digit_share": 0,
    "letter_share": 1,
    "distinct_word_share": 1,
    "symbol_share": -1,
    "capital_share": -1,
    "top_word_share": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
}

_CHARACTER_CLASSES = {
    "n_symbols": SYMBOLS.__contains__,
    "n_letters": str.isalpha,
    "n_capitals": str.isupper,
    "n_digits": str.isdigit,
}
_QUALITY_RESULT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, quality_score double"
)

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class BaseRules:
    """Heuristic filters that reject a document regardless of its model score."""

    min_words: int = 20
    max_repeat_percent: int = 30

    def failed(self, stats: Statistics) -> np.ndarray:
        n_words = stats["n_words"]
        return (n_words < self.min_words) | (
            100 * stats["n_repeat_words"] > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class QualityModel:
    rules: BaseRules
    trees: TreeEnsemble
    examples: int


def _count_character_classes(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Count each text's characters by class, processing each distinct character and word only once."""
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    code_points = np.frombuffer(
        "".join(words.vocabulary.to_numpy(zero_copy_only=False)).encode("utf-32-le"),
        "<u4",
    )
    occurrences = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(occurrences)
    word_ids = np.repeat(np.arange(len(lengths)), lengths)
    counts = {"word_chars": words.totals(lengths[words.codes])}
    for name, predicate in _CHARACTER_CLASSES.items():
        in_class = np.zeros(len(occurrences), bool)
        in_class[distinct_code_points] = [
            predicate(chr(code_point)) for code_point in distinct_code_points
        ]
        counts[name] = words.totals(
            np.bincount(word_ids[in_class[code_points]], minlength=len(lengths))[
                words.codes
            ]
        )
    return counts


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    counts = np.zeros((2, len(texts)), np.int64)
    for text_id, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        lines = list(filter(bytes.strip, text.split(b"\n")))
        counts[:, text_id] = len(lines), len(lines) - len(set(lines))
    return {"n_lines": counts[0], "n_dup_lines": counts[1]}


def _compute_word_diversity(words: TokenizedTexts) -> dict[str, np.ndarray]:
    text_word_keys = np.sort(words.owners << 32 | words.codes)
    run_starts = np.flatnonzero(run_start_mask(text_word_keys))
    text_ids = text_word_keys[run_starts] >> 32
    top_word_counts = np.zeros(words.n_texts, np.int64)
    np.maximum.at(
        top_word_counts, text_ids, np.diff(run_starts, append=len(text_word_keys))
    )
    return {
        "n_distinct_words": np.bincount(text_ids, minlength=words.n_texts),
        "top_word_count": top_word_counts,
    }


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words covered by n-grams that occur more than once in the same text."""
    starts, hashes = words.windows(REPEAT_WINDOW)
    keys = (
        hashes ^ mix64(np.arange(words.n_texts, dtype=np.uint64))[words.owners[starts]]
    )
    sorted_keys = np.sort(keys)
    repeated_starts = starts[
        pc.is_in(keys, pa.array(sorted_keys[~run_start_mask(sorted_keys)])).to_numpy(
            zero_copy_only=False
        )
    ]
    covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return words.totals(covered)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts.of(texts)
    counts = {"n_words": words.counts, "n_repeat_words": _count_repeated_words(words)}
    return (
        counts
        | _count_character_classes(words)
        | _count_lines(texts)
        | _compute_word_diversity(words)
    )


def _build_feature_matrix(stats: Statistics) -> np.ndarray:
    def ratio(numerator: str, denominator: str) -> np.ndarray:
        return stats[numerator] / np.maximum(stats[denominator], 1)

    features = {
        "words": np.log1p(stats["n_words"]),
        "word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "digit_share": ratio("n_digits", "word_chars"),
        "letter_share": ratio("n_letters", "word_chars"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "n_letters"),
        "top_word_share": ratio("top_word_count", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
    }
    return np.column_stack([features[name] for name in MONOTONE_CONSTRAINTS])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    rules: BaseRules = BaseRules(),
    boosting: BoostingParams = BoostingParams(),
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit a boosted tree classifier on documents labelled good (1) or bad (0) in ``labels``.

    ``max_examples`` caps the training set, which also bounds the data broadcast and collected.
    Examples are sampled by ID hash, so training is deterministic. Documents that fail the base rules
    are excluded, since they are rejected regardless of score. Null IDs, null labels and IDs with
    conflicting labels are also excluded. A model fitted on no examples keeps every document that
    passes the base rules.
    """
    sampled_labels = (
        labels.select(
            column(doc_id).alias("id"), column(label).cast("int").alias("good")
        )
        .filter(col("id").isNotNull() & col("good").isin(0, 1))
        .groupBy("id")
        .agg(avg("good").alias("good"))
        .filter(col("good").isin(0, 1))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    labelled_docs = docs.select(
        column(doc_id).alias("id"), to_valid_text(text).alias("text")
    ).join(broadcast(sampled_labels), "id")

    def extract_features(texts: pa.Array):
        stats = compute_text_statistics(texts)
        return {
            "features": list(_build_feature_matrix(stats)),
            "failed": rules.failed(stats),
        }

    examples = (
        with_computed_columns(
            labelled_docs,
            col("text"),
            extract_features,
            "features array<double>, failed boolean",
        )
        .filter(~col("failed"))
        .select("id", "features", "good")
        .distinct()
        .orderBy(xxhash64("id", "features"))
        .take(max_examples)
    )
    features = np.array([example.features for example in examples]).reshape(
        -1, len(MONOTONE_CONSTRAINTS)
    )
    targets = np.array([example.good for example in examples])
    return QualityModel(
        rules,
        fit_ensemble(features, targets, list(MONOTONE_CONSTRAINTS.values()), boosting),
        len(examples),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return ``docs`` with statistics over each full text, a quality score and filter flags.

    ``word_chars`` counts the code points in words and ``n_symbols`` counts those in ``SYMBOLS``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by repeated 8-grams. ``kept`` is true unless ``base_failed`` is true or
    ``quality_score`` is below ``min_score``.

    Null or empty texts have no words and fail the base rules. Rows, including duplicates, are scored
    independently without a shuffle. Empty input yields empty output. Output columns overwrite
    existing columns of the same name.
    """

    def score_batch(texts: pa.Array):
        stats = compute_text_statistics(texts)
        failed = model.rules.failed(stats)
        score = model.trees.probability(_build_feature_matrix(stats))
        return stats | {
            "base_failed": failed,
            "kept": ~failed & (score >= min_score),
            "quality_score": score,
        }

    return with_computed_columns(
        docs, to_valid_text(text), score_batch, _QUALITY_RESULT_SCHEMA
    )


def drop_low_quality_documents(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with only their original columns."""
    return unpack_rows(
        score_quality(pack_rows(docs, text=column(text)), model, min_score).filter(
            "kept"
        )
    )
