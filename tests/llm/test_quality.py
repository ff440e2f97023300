"""Tests for text statistics against a Python reference, and for boosted-tree monotonicity and held-out accuracy."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from motorbook.llm import queries
from motorbook.llm.boosting import fit_ensemble
from motorbook.llm.quality import (
    fit_quality_model,
    score_quality,
    compute_text_statistics,
)
from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import documents, prose, split_words

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FRAGMENTS = [
    "a ",
    "a a a a a ",
    "b c d e ",
    "\n",
    "\r\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "#|é",
    "\U0001f697",
    "\0",
]


def by_plain_python(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_text_statistics_are_independent_of_other_rows_in_batch(texts):
    counts = compute_text_statistics(pa.array(texts * 2))
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS))) == list(
        map(by_plain_python, texts * 2)
    )


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(1)
    features = rng.uniform(-1, 1, (3000, 3))
    labels = (
        features[:, 0]
        + np.sin(9 * features[:, 0])
        - features[:, 1]
        + np.cos(5 * features[:, 2])
        > 0
    )

    def compute_deltas(model, feature_index):
        sweeps = np.repeat(features[:30, None], 100, axis=1)
        sweeps[:, :, feature_index] = np.linspace(-2, 2, 100)
        return np.diff(model.probability(sweeps.reshape(-1, 3)).reshape(30, 100))

    unconstrained, constrained = (
        fit_ensemble(features, labels * 1.0, constraints)
        for constraints in ([0, 0, 0], [1, -1, 0])
    )
    assert (
        (unconstrained.probability(features) > 0.5) == labels
    ).mean() > 0.95 and compute_deltas(unconstrained, 0).min() < -0.1
    assert (
        compute_deltas(constrained, 0).min() >= -1e-12
        and compute_deltas(constrained, 1).max() <= 1e-12
    )
    assert compute_deltas(constrained, 0).max() > 0.1
    assert (
        compute_deltas(constrained, 2).min()
        < -0.05
        < 0.05
        < compute_deltas(constrained, 2).max()
    )


def test_falls_back_to_heuristic_rules_without_usable_labels(spark):
    def make_repetitive_text(n_filler_words):
        return f"{prose(1, 15)} {prose(2, n_filler_words)} {prose(1, 15)}"

    docs = documents(
        spark,
        [
            prose(1, 19),
            prose(1, 20),
            make_repetitive_text(70),
            make_repetitive_text(69),
        ],
    )
    model = fit_quality_model(
        docs,
        table(spark, [(0, 0), (1, 0), (1, 1), (2, None)], "doc_id bigint, quality int"),
    )
    actual = collect_sorted_rows(
        score_quality(docs, model), "doc_id", "base_failed", "kept"
    )
    assert model.examples == 0 and actual == [
        (0, True, False),
        (1, False, True),
        (2, False, True),
        (3, True, False),
    ]


def test_model_classifies_held_out_documents_accurately(spark, samples):
    docs, labels = (
        queries.read_table(spark, f"{samples}/sf0.1", name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.filter("doc_id % 2 = 0"), max_examples=1500)
    holdout_df = score_quality(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), model
    ).filter("NOT base_failed")
    keep_rates = dict(
        holdout_df.selectExpr("quality", "double(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert model.examples <= 1500 and keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_sample_corpus_statistics_match_reference(spark, corpus, corpus_texts):
    scored_df = queries.quality_verdicts(spark, corpus)
    assert collect_sorted_rows(scored_df, "doc_id", *COUNT_COLUMNS) == [
        (key, *by_plain_python(text)) for key, text in corpus_texts.items()
    ]
