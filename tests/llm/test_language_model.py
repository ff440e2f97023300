"""Test the Bloom filter language model against a reference model with exact n-gram counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from motorbook.llm import language_model, queries
from motorbook.llm.count_filter import CountFilter, build_shard
from motorbook.llm.language_model import fit_language_model, score_texts
from motorbook.llm.words import mix64
from tests.builders import collect_sorted_rows
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, split_words

END, START = object(), object()


def tokenize(text):
    return [*split_words((text or "").encode().lower().decode()), END]


def chatter(seed):
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(40):
        word_ids.append((word_ids[-1] * 2 + rng.randrange(2)) % 101)
    return " ".join(f"W{word_id}" for word_id in word_ids)


def test_count_filter_never_underestimates_and_rarely_overestimates():
    keys, absent_keys = np.sort(
        mix64(np.arange(40_000, dtype=np.uint64)).reshape(2, -1)
    )
    counts = np.random.default_rng(1).zipf(1.5, len(keys))
    shard = build_shard(0, keys, counts, keys % 2 == 1)
    count_filter = CountFilter.of([shard], 1, len(shard["cells"]))
    level_errors = count_filter.levels(keys) - np.array(
        [int(count).bit_length() for count in counts]
    )
    assert (
        level_errors.min() == 0
        and (level_errors > 0).mean() < 0.03
        and (count_filter.levels(absent_keys) > 0).mean() < 0.03
    )
    assert (count_filter.exact(keys) == np.where(keys % 2 == 1, counts, 0)).all()


@pytest.mark.parametrize("order", [1, 3])
def test_scores_approximate_exact_model_and_match_without_broadcast(
    spark, monkeypatch, order
):
    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_SHARD", 20_000)
    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_BUNDLE", 300)
    training = [*map(chatter, range(300)), None]
    held_out = [*map(chatter, range(300, 320)), "w0 never seen"]
    ngram_counts = Counter()
    context_counts = Counter()

    def extract_ngrams(text):
        padded = [START] * order + tokenize(text)
        return [
            [tuple(padded[i - n : i + 1]) for n in range(order)]
            for i in range(order, len(padded))
        ]

    for ngram in (
        ngram
        for text in training
        for token_ngrams in extract_ngrams(text)
        for ngram in token_ngrams
    ):
        ngram_counts[ngram] += 1
        context_counts[ngram[:-1]] += 1

    def compute_exact_score(text):
        log_prob = 0.0
        for unigram, *higher_order_ngrams in extract_ngrams(text):
            prob = (ngram_counts[unigram] + 0.5) / (
                context_counts[()] + 0.5 * (102 + 1)
            )
            for ngram in higher_order_ngrams:
                unseen_mass = 5 * (1 + context_counts[ngram[:-1]]) ** math.log(
                    102, context_counts[()]
                )
                prob = (ngram_counts[ngram] + unseen_mass * prob) / (
                    context_counts[ngram[:-1]] + unseen_mass
                )
            log_prob += math.log10(prob)
        return log_prob

    model = fit_language_model(documents(spark, training), order, smoothing=5)
    scored_df = score_texts(documents(spark, held_out), model)
    for doc_id, n_tokens, score in collect_sorted_rows(
        scored_df, "doc_id", "n_tokens", "score"
    ):
        assert score == pytest.approx(
            compute_exact_score(held_out[doc_id]), abs=0.1 * n_tokens
        )
    assert model.shards > 2
    assert_rows_equal(
        score_texts(documents(spark, held_out), model, broadcast_limit=0), scored_df
    )


@pytest.mark.parametrize("training", [[], ["a b c", None, "b c " * 3000]])
@pytest.mark.parametrize(
    "texts",
    [[], [None, "", " ", "a b", "a b", "é B c " * 20_000, *map(chatter, range(40))]],
)
def test_edge_case_scores_match_without_broadcast(
    spark, monkeypatch, configure, training, texts
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    monkeypatch.setattr(language_model, "_MODEL_BYTES_PER_DESK", 150)
    monkeypatch.setattr(language_model, "_BUNDLES_PER_DESK", 3)
    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_SHARD", 2_000)
    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_BUNDLE", 300)
    model = fit_language_model(documents(spark, training))
    docs_df = documents(spark, texts).selectExpr(
        "*", "'x' AS bundle", "'y' AS number", "'z' AS size", "'old' AS score"
    )
    assert_rows_equal(
        score_texts(docs_df.union(docs_df), model, broadcast_limit=0),
        score_texts(docs_df.union(docs_df), model),
    )


def test_held_out_texts_score_higher_than_shuffled_texts(spark):
    ordered = [chatter(seed) for seed in range(500, 510)]
    shuffled = [" ".join(random.Random(1).sample(text.split(), 41)) for text in ordered]
    model = fit_language_model(documents(spark, map(chatter, range(500))))
    scored_df = score_texts(documents(spark, ordered + shuffled), model)
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert 0 > min(scores[:10]) > max(scores[10:]) + 20


def test_empty_model_has_no_known_tokens_and_scores_zero(spark):
    scored_df = score_texts(
        documents(spark, ["a b"]), fit_language_model(documents(spark, []))
    )
    assert collect_sorted_rows(
        scored_df, "n_tokens", "n_known", "base_score", "score"
    ) == [(3, 0, 0.0, 0.0)]


def test_baseline_is_exact_and_model_outperforms_it_on_held_out_documents(
    spark, corpus, corpus_texts
):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in corpus_texts
    }
    unigram_counts = Counter(
        token
        for doc_id, text in corpus_texts.items()
        if not held_out[doc_id]
        for token in tokenize(text)
    )
    rows = collect_sorted_rows(queries.language_model_scores(spark, corpus))
    total_tokens = unigram_counts.total()
    assert [row[0] for row in rows] == list(corpus_texts)
    for doc_id, *metrics, score in rows:
        token_counts = [
            unigram_counts[token] for token in tokenize(corpus_texts[doc_id])
        ]
        baseline = sum(
            math.log10((count + 0.5) / (total_tokens + 0.5 * (len(unigram_counts) + 1)))
            for count in token_counts
        )
        assert metrics == [
            held_out[doc_id],
            len(token_counts),
            len(token_counts) - token_counts.count(0),
            total_tokens,
            pytest.approx(baseline, rel=1e-11),
        ]
        assert -math.inf < score < 0
    gains = [
        score - base_score
        for _, is_held_out, *_, base_score, score in rows
        if is_held_out
    ]
    assert sum(gain > 0 for gain in gains) > 0.9 * len(gains)
