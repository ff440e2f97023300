"""End-to-end pipeline tests with injected duplicates, PII and low-quality text. Texts and addresses are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from motorbook.llm.queries import ENCODING_TOKENIZER
from motorbook.llm.vocabulary import tokenizer_path
from motorbook.scratch import materialize
from tests.builders import table
from tests.llm.corpora import DOCUMENT_SCHEMA, replace_words, prose, split_words

CLEAN = {key: prose(key, 100) for key in range(60)} | {
    60: prose(60, 30_000),
    None: prose(61, 100),
}
PII_DOCS = {70: f"{prose(70)} ada@example.org {prose(71)}"}
DUPLICATES = {80: CLEAN[0], 81: replace_words(CLEAN[1], 50), 82: PII_DOCS[70]}
LOW_QUALITY = {key: prose(key, 100).replace(" ", "$$$ ") for key in range(100, 140)} | {
    140: None,
    141: "",
    142: "too short",
}
LABELS = [(key, 1) for key in range(30)] + [(key, 0) for key in range(100, 120)]
EXTRA_COLUMNS = ["kept", "spans", "class_id", "size", "row", "key", "token_ids"]


def write_tables(spark, data_dir, rows, labels):
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    texts = [*(CLEAN | PII_DOCS | DUPLICATES | LOW_QUALITY).items(), (2, CLEAN[2])]
    rows = [
        (key, text, None, ["a", "b", None][(key or 0) % 3], len(text or ""))
        for key, text in texts
    ]
    data_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), rows, LABELS)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumns(
        dict.fromkeys(EXTRA_COLUMNS, lit("extra"))
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        stage_outputs[name] = docs.collect()
    return stage_outputs


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_all_stages_except_last_preserve_input_columns(stages):
    for rows in list(stages.values())[:-1]:
        assert list(rows[0].asDict()) == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            *EXTRA_COLUMNS,
        ]
        assert {row[col_name] for row in rows for col_name in EXTRA_COLUMNS} == {
            "extra"
        }


def test_filters_low_quality_documents_then_deduplicates(stages):
    assert ids(stages["quality"]) == Counter([*CLEAN, *PII_DOCS, *DUPLICATES, 2])
    assert ids(stages["near_duplicates"]) == Counter([*CLEAN, *PII_DOCS])


def test_redacts_pii_and_leaves_other_texts_unchanged(stages):
    expected = CLEAN | {70: PII_DOCS[70].replace("ada@example.org", "[EMAIL]")}
    assert {row.doc_id: row.text for row in stages["personal_data"]} == expected
    assert all(row.n_chars == len(row.text) for row in stages["personal_data"])


def test_upsamples_complete_documents_and_tokenizes_all_rows(stages):
    mixed = stages["mixing"]
    reference = Tokenizer.from_file(tokenizer_path(ENCODING_TOKENIZER))
    assert set(mixed) <= set(stages["personal_data"]) and set(ids(mixed).values()) == {
        1,
        2,
    }
    for small_source in ("b", None):
        words_before, words_after = (
            sum(
                len(split_words(row.text)) for row in rows if row.source == small_source
            )
            for rows in (stages["personal_data"], mixed)
        )
        assert words_after == 2 * words_before
    encoded = Counter((row.doc_id, *row.token_ids) for row in stages["tokenizing"])
    assert encoded == Counter(
        (row.doc_id, *reference.encode(row.text).ids) for row in mixed
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
