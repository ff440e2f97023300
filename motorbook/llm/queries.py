"""Queries that run each operator on a folder of Parquet tables, using the corpus build settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
)

from motorbook.llm.identifiers import SEED_RULES
from motorbook.llm.jaccard_join import link_similar_documents
from motorbook.llm.language_model import fit_language_model, score_texts
from motorbook.llm.licenses import scan_licenses
from motorbook.llm.mixing import MixPlan, cyclic_weights, mix_sources, word_count
from motorbook.llm.personal_data import find_personal_data
from motorbook.llm.quality import fit_quality_model, score_quality
from motorbook.llm.rows import to_valid_text
from motorbook.llm.threshold_search import quantise, top_inner_products
from motorbook.llm.token_counts import count_tokens
from motorbook.llm.token_streams import encode_and_decode
from motorbook.llm.vocabulary import tokenizer_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
AUDITED_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five inner-product neighbours of every 50th embedding, quantised in steps of 1/256."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 256).alias("embedding")
    )
    return top_inner_products(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.steps, other.steps)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    with_counts = count_tokens(
        read_table(spark, folder, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    n_bytes = octet_length(to_valid_text("text")).cast("bigint").alias("n_bytes")
    return with_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of the token ids and decoded text."""
    return [
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, and return digests of the results."""
    round_trips = encode_and_decode(
        read_table(spark, folder, "documents"), tokenizer_path(ENCODING_TOKENIZER)
    )
    return round_trips.select("doc_id", *token_digests())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and the tree model fitted on the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_quality(
        docs, fit_quality_model(docs, read_table(spark, folder, "labels"))
    ).drop("text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return link_similar_documents(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).drop("text")


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences declared in each document, with the supporting sentences."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    list_cols = [
        array_join(name, ",").alias(name) for name in ("licenses", "license_sentences")
    ]
    return scanned.select("doc_id", "license", "terms", *list_cols)


def training_mix(docs: DataFrame, size: Column | None = None) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return mix_sources(
        docs,
        cyclic_weights(docs, (3, 1, 2)),
        budget_share=1.5,
        max_repeats=2,
        size=size,
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    sizes = read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count().alias("size")
    )
    allocations = training_mix(sizes, col("size")).accounts()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a bigram model trained on the corpus with a 20% holdout."""
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", held_out.alias("held_out")
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    train_tokens = lit(model.estimator.tokens).cast("bigint").alias("train_tokens")
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind and then by start."""

    def to_sortable_entry(span: Column) -> Column:
        text = concat_ws(":", span["kind"], span["start"], span["end"]).alias("text")
        return struct(
            array_position(lit(list(SEED_RULES)), span["kind"]), span["start"], text
        )

    return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's personal data: counts and a digest of the well-formed identifiers, and a list of all spans."""
    with_spans = find_personal_data(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).spans()

    def filter_seed_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["seed"] & span["kind"].isin(*kinds))

    return with_spans.select(
        "doc_id",
        *(
            F.size(filter_seed_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in AUDITED_KINDS
        ),
        sha2(_format_spans(filter_seed_spans(*AUDITED_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )
