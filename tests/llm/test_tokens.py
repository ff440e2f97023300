"""Tests for token counting, encoding and decoding: parity with the tokenizers library, and exact round trips."""

import json
import pickle
import random
import weakref
from functools import cache
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from motorbook.llm import queries, vocabulary
from motorbook.llm.merges import MergeList, MergeStream
from motorbook.llm.queries import COUNTING_TOKENIZER, ENCODING_TOKENIZER
from motorbook.llm.token_counts import TokenCounter, whole_tokens
from motorbook.llm.token_streams import Decoder, Encoder, decode_tokens, encode_texts
from motorbook.llm.vocabulary import Vocabulary, bytes_to_unicode, tokenizer_path
from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import documents

TOKENIZER_FILES = [COUNTING_TOKENIZER, ENCODING_TOKENIZER]
FRAGMENTS = [
    *[
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "᠎",
        "​",
        "\0",
        "'",
        "'s",
        "'ll",
        "'RE",
    ],
    *[
        "a",
        "the",
        "r",
        "e",
        "l",
        "ΟΔΟΣ",
        "İ",
        "ß",
        "é",
        "̣́",
        "ᄀ",
        "ᅡ",
        "ᆨ",
        "中文",
        "7",
    ],
    *[
        "2024",
        "½",
        "!",
        "...",
        "\U0001f697",
        "\U00016d43",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=40).map(
    "".join
)


@cache
def loaded(name):
    return Vocabulary(Path(tokenizer_path(name)).read_text()), Tokenizer.from_file(
        tokenizer_path(name)
    )


get_decoder = cache(Decoder)


def assert_matches_reference_tokenizer(name, text):
    vocab, reference = loaded(name)
    expected = reference.encode(text, add_special_tokens=False).ids
    ids = Encoder(vocab).encode(text)
    assert ids.tolist() == expected and TokenCounter(vocab).count(text) == len(expected)
    assert get_decoder(vocab).decode(ids) == reference.decode(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("slice_chars", [1, 5, 4096])
@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=250, deadline=None, database=None, derandomize=True)
@given(text=TEXTS)
def test_token_ids_match_reference_for_any_slice_size(name, slice_chars, text):
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(vocabulary, "SLICE_CHARS", slice_chars)
        assert_matches_reference_tokenizer(name, text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", "-=.!'", "01", " \n", "é中", "ab 'sll\n"]
)
def test_token_ids_match_reference_for_very_long_words(name, alphabet):
    assert_matches_reference_tokenizer(
        name, "".join(random.Random(1).choices(alphabet, k=20_000)) + "x"
    )


def test_streaming_merges_match_batch_with_bounded_lookahead():
    rng = random.Random(2)
    for _ in range(300):
        pairs = []
        while len(pairs) < 8:
            if (
                pair := (rng.randrange(3 + len(pairs)), rng.randrange(3 + len(pairs)))
            ) not in pairs:
                pairs.append(pair)
        merges = MergeList(
            [(*pair, 3 + rank) for rank, pair in enumerate(pairs)], range(3), range(3)
        )
        data = bytes(rng.choices(range(3), k=200))
        stream = MergeStream(merges)
        streamed = []
        for byte in data:
            streamed += stream.feed(bytes([byte]), False)
            assert len(stream.pending) <= 2 * merges.lookahead + 2
        assert streamed + stream.feed(b"", True) == merges.apply(list(data))


def test_lookahead_equals_merge_chain_length():
    chain = MergeList([(3, 4, 5), (2, 3, 6), (1, 2, 7), (0, 1, 8)], range(5), range(5))
    assert (
        chain.apply([0, 1, 2, 3]),
        chain.apply([0, 1, 2, 3, 4]),
        chain.lookahead,
    ) == ([8, 6], [0, 7, 5], 4)
    with pytest.raises(ValueError, match="out of earlier ones"):
        MergeList([(2, 0, 3), (0, 1, 2)], range(2), range(2))


def test_unreachable_vocab_entry_is_not_counted_as_single_token():
    config = json.loads(Path(tokenizer_path(COUNTING_TOKENIZER)).read_text()) | {
        "added_tokens": []
    }
    entries = [*bytes_to_unicode(), "bc", "ab", "abc"]
    config["model"] |= {
        "vocab": dict(zip(entries, range(259))),
        "merges": [["b", "c"], ["a", "b"], ["ab", "c"]],
    }
    vocab = Vocabulary(json.dumps(config))
    assert {"ab", "bc", "abc"} & whole_tokens(vocab) == {"ab", "bc"} and TokenCounter(
        vocab
    ).count("abc") == 2


def test_streaming_decoder_buffers_incomplete_multibyte_characters():
    vocab, reference = loaded(COUNTING_TOKENIZER)
    ids = Encoder(vocab).encode("\U0001f697").tolist()
    assert list(Decoder(vocab).stream(zip(ids))) == [""] * (len(ids) - 1) + [
        "\U0001f697",
        "",
    ]
    assert "".join(Decoder(vocab).stream([ids[:-1], ids[1:]])) == reference.decode(
        ids[:-1] + ids[1:]
    )


def test_byte_level_round_trip_is_lossless(spark):
    texts = [None, "", " Two\r\n\nlines <|endoftext|>é\U0001f697 "]
    path = tokenizer_path(COUNTING_TOKENIZER)
    decoded = decode_tokens(encode_texts(documents(spark, texts), path), path)
    assert collect_sorted_rows(decoded, "doc_id", "decoded") == [
        (i, text or "") for i, text in enumerate(texts)
    ]


def test_readable_decoding_skips_null_and_unknown_ids_and_replaces_end_of_word_markers(
    spark,
):
    ids = loaded(ENCODING_TOKENIZER)[1].encode("Caféx  Bar").ids
    token_ids_df = table(
        spark, [(0, None), (1, [None, -1, *ids, 10**6])], "id int, token_ids array<int>"
    )
    decoded = decode_tokens(
        token_ids_df, tokenizer_path(ENCODING_TOKENIZER), readable=True
    )
    assert collect_sorted_rows(decoded, "id", "decoded") == [(0, ""), (1, "caféx bar ")]


def test_corpus_token_counts_match_reference(spark, corpus, corpus_texts):
    counts = {
        key: len(loaded(COUNTING_TOKENIZER)[1].encode(text).ids)
        for key, text in corpus_texts.items()
    }
    expected = [
        (key, len(corpus_texts[key].encode()), count, count > 1024)
        for key, count in counts.items()
    ]
    assert collect_sorted_rows(queries.token_counts(spark, corpus)) == expected


def test_corpus_encoding_and_decoding_match_reference(spark, corpus, corpus_texts):
    reference = loaded(ENCODING_TOKENIZER)[1]
    expected = []
    for key, text in corpus_texts.items():
        ids = reference.encode(text, add_special_tokens=False).ids
        outputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                key,
                len(ids),
                *(sha256(output.encode()).hexdigest() for output in outputs),
            )
        )
    assert collect_sorted_rows(queries.token_round_trips(spark, corpus)) == expected


@pytest.mark.parametrize("kind", [Encoder, TokenCounter])
def test_deserialized_tokenizer_is_freed_as_soon_as_unreferenced(kind):
    vocab = loaded(ENCODING_TOKENIZER)[0]
    deserialized = pickle.loads(pickle.dumps([vocab, kind(vocab)]))
    weak_refs = list(map(weakref.ref, deserialized))
    deserialized.clear()
    assert [ref() for ref in weak_refs] == [None, None]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_full_cache_does_not_affect_results(name, monkeypatch):
    monkeypatch.setattr(vocabulary.BoundedCache, "MOST_ENTRIES", 2)
    assert_matches_reference_tokenizer(name, " ".join(FRAGMENTS * 3))
