"""Edge cases for all document operators: nulls, empty and long texts, duplicates, name collisions and empty input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import create_map, lit

from motorbook.llm.jaccard_join import link_similar_documents
from motorbook.llm.language_model import fit_language_model, score_texts
from motorbook.llm.licenses import scan_licenses
from motorbook.llm.mixing import cyclic_weights, mix_sources
from motorbook.llm.personal_data import find_personal_data
from motorbook.llm.quality import fit_quality_model, score_quality
from motorbook.llm.queries import COUNTING_TOKENIZER, ENCODING_TOKENIZER
from motorbook.llm.token_counts import count_tokens
from motorbook.llm.token_streams import encode_and_decode
from motorbook.llm.vocabulary import tokenizer_path
from tests.builders import table
from tests.llm.corpora import DOCUMENT_SCHEMA, prose

LONG = f"{prose(1, 400_000)} {'x' * 100_000} {'7' * 100_000}\nReleased under the MIT License. Mail made.up@example.org"
ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \n\t", "en", "a", 3),
    (4, LONG, "en", "b", len(LONG)),
    (5, prose(2), "en", "a", 1),
    (5, prose(2), "en", "a", 1),
    (5, prose(3), "en", None, 1),
    (None, prose(2), "en", "b", 1),
]
INTERNAL_COLUMN_NAMES = [
    "row",
    "key",
    "id",
    "number",
    "_salt",
    "_slice",
    "a.b",
    "back`tick",
]


def judged(docs):
    labels = table(
        docs.sparkSession, [(None, 1), (5, None), (4, 1)], "doc_id bigint, quality int"
    )
    return score_quality(docs, fit_quality_model(docs, labels))


# Each entry is (operator, result column, expected value for null or empty text, predicate on the result for LONG).
OPERATORS = {
    "jaccard join": (
        link_similar_documents,
        "n_links",
        0,
        lambda n_links: n_links == 0,
    ),
    "token counts": (
        lambda docs: count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER)),
        "n_tokens",
        0,
        lambda n_tokens: n_tokens > 400_000,
    ),
    "licences": (scan_licenses, "terms", "none", lambda terms: terms == "permissive"),
    "mixing": (
        lambda docs: mix_sources(
            docs, cyclic_weights(docs, [1]), budget_share=2, max_repeats=2
        ).accounts(),
        "taken",
        0,
        lambda sampled_tokens: sampled_tokens == 2 * 400_009,
    ),
    "bpe": (
        lambda docs: encode_and_decode(docs, tokenizer_path(ENCODING_TOKENIZER)),
        "decoded",
        "",
        lambda decoded: decoded.endswith("org</w>"),
    ),
    "quality": (judged, "kept", False, bool),
    "language model": (
        lambda docs: score_texts(docs, fit_language_model(docs)),
        "n_tokens",
        1,
        lambda n_tokens: n_tokens == 400_010,
    ),
    "language model at its shards": (
        lambda docs: score_texts(docs, fit_language_model(docs), broadcast_limit=0),
        "n_known",
        1,
        lambda n_known: n_known == 400_010,
    ),
    "personal data": (
        lambda docs: find_personal_data(docs).spans(),
        "spans",
        [],
        lambda spans: [(span["kind"], span["end"]) for span in spans]
        == [("email", len(LONG))],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since each is too small to saturate the cores."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]

    def run_case(name, filled):
        operator, result_col, _, _ = OPERATORS[name]
        extra_cols = [
            lit(col_name).alias(col_name)
            for col_name in [*INTERNAL_COLUMN_NAMES, result_col.upper()]
        ]
        docs = table(spark, ROWS if filled else [], DOCUMENT_SCHEMA)
        return operator(
            docs.select("*", *extra_cols, create_map(lit(1), lit(2)).alias("tags"))
        ).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            (case["name"], case["filled"]): pool.submit(run_case, **case)
            for case in cases
        }


@pytest.mark.parametrize("filled", [True, False], ids=["odd rows", "no rows"])
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_input_and_handles_edge_cases(outcomes, name, filled):
    _, result_col, expected_for_empty, check_long_text = OPERATORS[name]
    output = outcomes[name, filled].result()
    rows = output.to_pylist()
    assert (
        result_col in output.column_names
        and result_col.upper() not in output.column_names
    )
    assert Counter(tuple(row.values())[:5] for row in rows) == Counter(
        ROWS if filled else []
    )
    assert all(
        row[col_name] == col_name and row["tags"] == [(1, 2)]
        for row in rows
        for col_name in INTERNAL_COLUMN_NAMES
    )
    assert all(
        row[result_col] == expected_for_empty for row in rows if row["doc_id"] in (1, 2)
    )
    assert all(check_long_text(row[result_col]) for row in rows if row["doc_id"] == 4)


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    malformed_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert (
        encode_and_decode(malformed_df, tokenizer_path(COUNTING_TOKENIZER))
        .select("decoded")
        .first()[0]
        == "a�b"
    )
