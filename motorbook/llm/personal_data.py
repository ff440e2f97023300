"""Finding personal data by bootstrapping, after Brin's DIPRE (1998) and Agichtein and Gravano's Snowball (2000).

Identifiers with a telling form are the seeds. Every identifier-like string is linked to the lexical
patterns that it stands in, and trust then spreads over that graph: a pattern is as reliable as
the distinct strings that it extracts, and a string as the best pattern that extracts it. So where
"call me on" usually precedes a well-formed phone number, a local number after those words is found
too, wherever else it occurs, and may teach further patterns.

Short and letters-only values look like any other word. A further pass over all texts lists them
wherever they stand in a trusted pattern, and the pattern must keep its trust with them counted in.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from motorbook.llm.identifiers import (
    PREFILTER_PATTERN,
    Mention,
    mentions,
    normalise_identifier,
    pattern_keys,
    find_plain_mentions,
    value_keys,
    find_verbatim_mentions,
)
from motorbook.llm.rows import text_join_key, to_valid_text, unpack_rows, pack_rows
from motorbook.llm.sieve import MembershipFilter
from motorbook.llm.workers import with_computed_columns
from motorbook.operators.skew import LookupTable, salted_join
from motorbook.scratch import materialize, materialize_with_metrics
from motorbook.session import map_concurrently

_MENTIONS_SCHEMA = "mentions array<struct<start: int, end: int, kind: string, value: string, patterns: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, seed: boolean, confidence: double>>"


@dataclass(frozen=True)
class PatternThresholds:
    """Minimum support (known identifiers of one kind) and confidence for a pattern to be trusted.

    A pattern's confidence is the sum of those identifiers' confidences divided by (number of
    extracted values + 1). Confidence therefore decays with each generation, which limits semantic
    drift from the seeds.
    """

    min_support: int = 3
    min_confidence: float = 0.6


@dataclass(frozen=True)
class PersonalDataResult:
    """PII detection results for a corpus.

    ``patterns`` holds the trusted patterns with their ``kind``, ``support`` and ``confidence``. ``identifiers``
    holds each known ``value`` with its ``kind``, ``confidence`` and ``generation`` (0 for seeds).
    """

    patterns: DataFrame
    identifiers: DataFrame
    _marked: DataFrame
    _text: str

    def spans(self) -> DataFrame:
        """Return the documents with a ``spans`` column, sorted by ``start``.

        Offsets are in code points and ``end`` is exclusive. Each span has a ``kind``, a ``confidence``
        and a ``seed`` flag that is true if it was detected by format alone.
        """
        return unpack_rows(
            self._marked, spans=coalesce("spans", array().cast(_SPANS_TYPE))
        )

    def redacted(self, length: str | None = None) -> DataFrame:
        """Return the documents with each span replaced by a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans are merged and use the first span's kind. ``length`` optionally names a
        character count column to update. Rows without spans are unchanged.
        """
        texts = self._marked.withColumn("text", col("row")[self._text])
        redaction_input = when(
            isnotnull("spans"), struct(to_valid_text("text").alias("text"), "spans")
        )
        redacted_docs = with_computed_columns(
            texts, redaction_input, _redact, "redacted string"
        )
        updates = {self._text: col("redacted"), length: F.length("redacted")}
        column_names = self._marked.select("row.*").columns
        return redacted_docs.select(
            *(
                coalesce(updates.get(name, lit(None)), redacted_docs.row[name]).alias(
                    name
                )
                for name in column_names
            )
        )


def _redact(work: pa.Array) -> dict[str, list[str | None]]:
    def redact_text(text: str, spans: list[dict]) -> str:
        parts, pos = [], 0
        for span in spans:
            if span["start"] >= pos:
                parts += [text[pos : span["start"]], f"[{span['kind'].upper()}]"]
            pos = max(pos, span["end"])
        return "".join([*parts, text[pos:]])

    return {
        "redacted": [record and redact_text(**record) for record in work.to_pylist()]
    }


def _extract_mentions(
    docs: DataFrame, text: str, extractor: Callable[[str], list[Mention]]
) -> DataFrame:
    """Apply ``extractor`` to each text and return the mentions, deduplicated across identical texts."""
    texts = docs.select(
        text_join_key(text).alias("key"), to_valid_text(text).alias("text")
    )
    extracted = with_computed_columns(
        texts,
        col("text"),
        lambda batch: {"mentions": list(map(extractor, batch.to_pylist()))},
        _MENTIONS_SCHEMA,
    )
    return materialize(extracted.select("key", inline("mentions")).distinct())


def _normalise_seeds(user_seeds: DataFrame) -> DataFrame:
    """Return the user-supplied seeds with their original ``spelling`` and normalised ``value``."""

    def normalise_batch(batch: pa.Array) -> dict[str, list[str]]:
        return {
            "value": [
                normalise_identifier(spelling.strip()) for spelling in batch.to_pylist()
            ]
        }

    raw_seeds = user_seeds.select(
        "kind", col("value").cast("string").alias("spelling")
    ).dropna()
    return materialize(
        with_computed_columns(
            raw_seeds, col("spelling"), normalise_batch, "value string"
        )
    )


def _find_seed_mentions(docs: DataFrame, text: str, user_seeds: DataFrame) -> DataFrame:
    """Find mentions of the user-supplied seeds in all texts, regardless of format."""
    seed_filter = MembershipFilter(user_seeds.select("spelling"), value_keys)
    candidates = _extract_mentions(
        docs, text, lambda doc_text: find_verbatim_mentions(doc_text, seed_filter)
    )
    return salted_join(
        candidates, user_seeds.select("value").distinct(), ["value"], "semi"
    )


def _build_seeds(mentions_df: DataFrame, user_seeds: DataFrame | None) -> DataFrame:
    seeds = mentions_df.select("kind", "value").dropna()
    if user_seeds is not None:
        seeds = seeds.union(user_seeds.select("kind", "value"))
    identifiers = seeds.groupBy("value").agg(F.max("kind").alias("kind"))
    return identifiers.withColumns({"confidence": lit(1.0), "generation": lit(0)})


def _build_pattern_graph(
    mentions_df: DataFrame, thresholds: PatternThresholds
) -> DataFrame:
    """Build the pattern-value edge list, dropping patterns too rare to reach the minimum support."""
    occurrences = mentions_df.select(explode("patterns").alias("pattern"), "value")
    edges = occurrences.distinct()
    value_counts = edges.groupBy("pattern").agg(count("*").alias("extracted"))
    return salted_join(
        edges,
        value_counts.filter(col("extracted") >= thresholds.min_support),
        ["pattern"],
        probe=occurrences,
    )


def _select_trusted_patterns(
    graph: DataFrame, identifiers: DataFrame, thresholds: PatternThresholds
) -> DataFrame:
    confidence = F.round(F.sum("confidence") / (first("extracted") + 1), 9)
    return materialize(
        salted_join(graph, identifiers, ["value"])
        .groupBy("pattern", "kind")
        .agg(count("*").alias("support"), confidence.alias("confidence"))
        .filter(
            (col("support") >= thresholds.min_support)
            & (col("confidence") >= thresholds.min_confidence)
        )
    )


def _find_new_identifiers(
    extracted: DataFrame, identifiers: DataFrame, generation: int
) -> DataFrame:
    """Return extracted values not yet in ``identifiers``, each with the kind and confidence of its best pattern."""
    return (
        extracted.groupBy("value")
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .join(identifiers, "value", "anti")
        .select("value", "best.*", lit(generation).alias("generation"))
    )


def _bootstrap(
    graph: DataFrame, identifiers: DataFrame, thresholds: PatternThresholds
) -> tuple[DataFrame, DataFrame, int]:
    """Iterate to convergence and return the trusted patterns, known identifiers and first generation with no new ones."""
    generation = 0
    while True:
        generation += 1
        patterns = _select_trusted_patterns(graph, identifiers, thresholds)
        extracted = salted_join(graph, patterns, ["pattern"])
        new_identifiers, metrics = materialize_with_metrics(
            _find_new_identifiers(extracted, identifiers, generation), rows=count("*")
        )
        if not metrics["rows"]:
            return patterns, identifiers, generation
        identifiers = identifiers.unionByName(new_identifiers)


def _extract_plain_values(
    docs: DataFrame,
    text: str,
    mentions_df: DataFrame,
    candidate_patterns: DataFrame,
    identifiers: DataFrame,
    thresholds: PatternThresholds,
) -> tuple[DataFrame, DataFrame]:
    """Rescore ``candidate_patterns`` with plain values included, and return those still trusted and the spans they extract."""
    distinct_patterns = candidate_patterns.select("pattern").distinct()
    if pattern_filter := MembershipFilter(distinct_patterns, pattern_keys):
        plain_df = _extract_mentions(
            docs, text, lambda doc_text: find_plain_mentions(doc_text, pattern_filter)
        )
        is_mention_prefix = (
            (plain_df.key == mentions_df.key)
            & (plain_df.start == mentions_df.start)
            & (plain_df.end <= mentions_df.end)
        )
        mentions_df = mentions_df.unionByName(
            plain_df.join(mentions_df, is_mention_prefix, "anti")
        )
    span_columns = ("key", "start", "end", "value")
    occurrences = mentions_df.select(
        *span_columns,
        isnotnull("kind").alias("seed"),
        explode("patterns").alias("pattern"),
    )
    occurrences = materialize(
        LookupTable(distinct_patterns, ["pattern"]).attach(occurrences)
    )
    patterns = _select_trusted_patterns(
        materialize(
            _build_pattern_graph(
                occurrences.withColumn("patterns", array("pattern")), thresholds
            )
        ),
        identifiers,
        thresholds,
    )
    extracted = LookupTable(patterns, ["pattern"]).attach(
        occurrences.filter(~col("seed"))
    )
    return patterns, extracted.select(*span_columns, "kind", "confidence")


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    thresholds: PatternThresholds = PatternThresholds(),
    text: str = "text",
) -> PersonalDataResult:
    """Scan each full text for email and IP addresses, card and phone numbers, credentials and similar identifiers.

    ``seeds`` optionally supplies known identifiers, such as customer numbers, as ``kind`` and ``value``
    columns. They can have any kind or format and are matched case-insensitively as whole words.

    A short or letters-only value discovered by a pattern may be an ordinary word elsewhere, as in
    "password = open". Such values are flagged only where a trusted pattern extracts them and are not
    used to learn new patterns. The same applies to values extracted by a pattern supported only by
    short or letters-only seeds.

    Null or empty texts have no spans, and nulls are preserved. All rows are returned, but duplicate
    texts and repeated values count only once towards a pattern's support. Ties between kinds go to
    the name that sorts last. Empty input yields empty output, and an existing ``spans`` column
    is overwritten.
    """
    user_seeds = None if seeds is None else _normalise_seeds(seeds)
    mentions_df = _extract_mentions(
        docs.filter(to_valid_text(text).rlike(PREFILTER_PATTERN)), text, mentions
    )
    graph, identifiers = map_concurrently(
        docs.sparkSession,
        (
            _build_pattern_graph(mentions_df, thresholds),
            _build_seeds(mentions_df, user_seeds),
        ),
        materialize,
    )
    patterns, identifiers, generation = _bootstrap(graph, identifiers, thresholds)

    candidate_patterns = patterns
    if user_seeds is not None:
        mentions_df = materialize(
            mentions_df.unionByName(_find_seed_mentions(docs, text, user_seeds))
        )
        candidate_patterns = _select_trusted_patterns(
            _build_pattern_graph(mentions_df, thresholds), identifiers, thresholds
        )
    plain_value_patterns, extracted = _extract_plain_values(
        docs, text, mentions_df, candidate_patterns, identifiers, thresholds
    )
    patterns = patterns.unionByName(
        plain_value_patterns.join(patterns, ["pattern", "kind"], "anti")
    )

    format_matches = mentions_df.filter(isnotnull("kind")).withColumns(
        {"seed": lit(True), "confidence": lit(1.0)}
    )
    candidates = mentions_df.filter(isnull("kind")).select(
        "key", "start", "end", "value"
    )
    context_matches = (
        salted_join(candidates, identifiers, ["value"])
        .unionByName(extracted, allowMissingColumns=True)
        .groupBy("key", "start")
        .agg(
            F.max(
                struct(
                    "end", isnotnull("generation").alias("known"), "confidence", "kind"
                )
            ).alias("best")
        )
        .select("key", "start", "best.*", lit(False).alias("seed"))
    )
    identifiers = identifiers.unionByName(
        _find_new_identifiers(extracted, identifiers, generation)
    )
    span = struct("start", "end", "kind", "seed", "confidence").alias("span")
    spans = format_matches.select("key", span).union(
        context_matches.select("key", span)
    )
    spans_by_text = LookupTable(
        spans.groupBy("key").agg(sort_array(collect_list("span")).alias("spans")),
        ["key"],
    )
    return PersonalDataResult(
        patterns,
        identifiers,
        spans_by_text.attach(pack_rows(docs, key=text_join_key(text)), "left"),
        text,
    )
