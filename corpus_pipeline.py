"""Build a tokenized training mix from raw documents.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
corpus tables. Its result is written to Parquet, so losing an executor recomputes at most part of one stage.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from motorbook.llm.jaccard_join import drop_near_duplicates
from motorbook.llm.personal_data import find_personal_data
from motorbook.llm.quality import fit_quality_model, drop_low_quality_documents
from motorbook.llm.queries import (
    ENCODING_TOKENIZER,
    read_table,
    token_digests,
    training_mix,
)
from motorbook.llm.token_streams import encode_and_decode
from motorbook.llm.vocabulary import tokenizer_path
from motorbook.scratch import materialize
from motorbook.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the heuristic rules or by a quality model fitted on the ``labels`` table."""
    return drop_low_quality_documents(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data by the name of its kind. No document is dropped."""
    return find_personal_data(docs).redacted(length="n_chars")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample and interleave whole documents to match each source's target weight."""
    return training_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and decoded text for a loader to verify."""
    encoded_df = encode_and_decode(docs, tokenizer_path(ENCODING_TOKENIZER))
    return encoded_df.select("doc_id", *token_digests(), "lang", "source", "token_ids")


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_weights),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized training mix."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session("corpus"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
