"""Test the LSH forest against a brute-force all-pairs comparison."""

import logging
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from motorbook.llm import queries
from motorbook.llm.jaccard_join import (
    BlockSize,
    drop_near_duplicates,
    link_similar_documents,
)
from motorbook.llm.lsh_forest import (
    DIGITS,
    SIMILARITY_BANDS,
    LshForest,
    common_prefix_length,
)
from motorbook.llm.words import TokenizedTexts
from motorbook.operators import skew
from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import documents, replace_words, prose, split_words


def shingles(text):
    words = split_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_jaccard_join(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    similarities = defaultdict(list)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        small, large = sorted((shingle_sets[left_id], shingle_sets[right_id]), key=len)
        if (
            small
            and 5 * len(small) >= 4 * len(large)
            and 9 * len(small & large) >= 4 * (len(small) + len(large))
        ):
            for doc_id in (left_id, right_id):
                similarities[doc_id].append(len(small & large) / len(small | large))
            clusters.update(
                dict.fromkeys(merged := clusters[left_id] | clusters[right_id], merged)
            )
    return [
        (
            doc_id,
            min(clusters[doc_id]),
            len(similarities[doc_id]),
            max(similarities[doc_id], default=None),
        )
        for doc_id in texts
    ]


def test_finds_all_links_in_multi_block_skewed_cluster_and_long_chain(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr("motorbook.llm.jaccard_join._EDGES_PER_TASK", 500)
    rng = random.Random(3)
    cluster_text = prose(1, 100)
    chain_text = prose(2, 100)
    texts = [
        replace_words(cluster_text, *rng.sample(range(100), rng.randrange(4)))
        for _ in range(300)
    ]
    texts += [replace_words(chain_text, *range(0, end, 5)) for end in range(0, 100, 10)]
    texts += [
        *map(prose, range(10, 60)),
        None,
        "",
        "",
        "two words",
        "two\n words",
        "two words more",
    ]
    rng.shuffle(texts)
    with caplog.at_level(logging.INFO, "motorbook.llm"):
        linked_df = link_similar_documents(
            documents(spark, texts), block=BlockSize(texts=40)
        )
    assert collect_sorted_rows(
        linked_df, "doc_id", "class_id", "n_links", "best_similarity"
    ) == brute_force_jaccard_join(dict(enumerate(texts)))
    prefix_lengths = [
        record.args[1] for record in caplog.records if "share a prefix" in record.msg
    ]
    assert (
        prefix_lengths[0] == DIGITS > prefix_lengths[-1] >= LshForest().shortest_prefix
    )


def test_finds_isolated_low_similarity_pairs_despite_large_high_similarity_cluster(
    spark,
):
    full_texts = [prose(seed, 104) for seed in range(9000)]
    truncated_texts = [
        " ".join(text.split()[: 84 + i % 3]) for i, text in enumerate(full_texts)
    ]
    full_labels, truncated_labels = (
        LshForest().labels(TokenizedTexts.of(pa.array(group)))
        for group in (full_texts, truncated_texts)
    )
    non_colliding_indices = np.flatnonzero(
        (full_labels != truncated_labels).all(axis=1)
    )
    texts = [
        group[i]
        for i in non_colliding_indices
        for group in (full_texts, truncated_texts)
    ]
    texts += [f"{prose(9000, 150)} ending{i}" for i in range(200)]
    expected = brute_force_jaccard_join(dict(enumerate(texts)))
    assert {row[-1] for row in expected} >= {0.8, 0.81, 0.82}
    linked_df = link_similar_documents(documents(spark, texts))
    assert (
        collect_sorted_rows(
            linked_df, "doc_id", "class_id", "n_links", "best_similarity"
        )
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = prose(4, 104).split()
    linked_df = link_similar_documents(
        documents(
            spark, [" ".join(tokens) for tokens in (words, words[:84], words[21:])]
        )
    )
    assert collect_sorted_rows(linked_df, "doc_id", "class_id", "best_similarity") == [
        (0, 0, 0.8),
        (1, 0, 0.8),
        (2, 2, None),
    ]


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    first, second, third = (prose(seed, 100) for seed in range(3))
    rows = [
        (None, first),
        (7, replace_words(first, 0)),
        (7, replace_words(first, 0)),
        (9, first),
        (None, second),
        (None, second),
    ]
    rows += [(7, third), (1, None), (1, None)]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows, "doc_id bigint, text string")
    )
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == sorted(
        [rows[1], rows[4], *rows[6:]], key=str
    )


def test_prefix_collision_rate_matches_theoretical_probability():
    texts = [
        text
        for seed in range(200)
        for text in (prose(seed, 104), " ".join(prose(seed, 104).split()[:84]))
    ]
    labels = LshForest().labels(TokenizedTexts.of(pa.array(texts)))
    prefix_lengths = common_prefix_length(labels[::2] ^ labels[1::2])
    assert [(prefix_lengths >= depth).mean() for depth in (1, 2, 4)] == pytest.approx(
        [0.8, 0.64, 0.41], abs=0.02
    )
    assert (
        prefix_lengths.max(axis=1).min() >= 5
        and common_prefix_length(labels[2:] ^ labels[:-2]).max() < 3
    )


def test_lower_similarity_requires_shorter_prefixes():
    low_similarity_counts, high_similarity_counts = (
        10**6 * np.eye(SIMILARITY_BANDS)[[0, -1]]
    )
    assert (
        LshForest().prefix_for(low_similarity_counts, DIGITS),
        LshForest().prefix_for(high_similarity_counts, DIGITS),
    ) == (4, DIGITS)
    with pytest.raises(ValueError, match="enough trees"):
        LshForest(threshold=0.1, trees=4)


def test_matches_brute_force_on_sample_corpus(spark, corpus, corpus_texts):
    assert collect_sorted_rows(
        queries.near_duplicates(spark, corpus)
    ) == brute_force_jaccard_join(corpus_texts)
