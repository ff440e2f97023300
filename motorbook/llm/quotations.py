"""Thread email and forum messages into chat conversations by matching quoted text.

Quoted lines have one ``>`` per nesting level. Each paragraph is unwrapped and split into sentences,
which are hashed ignoring case, whitespace and punctuation. A quotation therefore matches its source
even if it was trimmed or rewrapped. Only DataFrame expressions, joins and aggregations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from motorbook.functions.columns import evaluate_once, integer_divide
from motorbook.llm.reply_trees import traverse_depth_first
from motorbook.llm.rows import column, to_valid_text
from motorbook.operators.ordered import GlobalRanking, with_window_measures, running_max
from motorbook.operators.skew import salted_join
from motorbook.scratch import materialize

_QUOTE_PREFIX = r"^[ \t]*+>[> \t]*+"
_ATTRIBUTION = r"(?i)\b(wrote|writes|schrieb|a écrit|escribió) ?:\s*$"
_SENTENCE_END = r"[.!?]\s|[。！？]"


def _lines(text: Column) -> Column:
    """Parse each line into its quote ``level`` and ``body``. Inside code fences, ``>`` is not a quote marker."""

    def parse_section(section: Column, index: Column) -> Column:
        def parse_line(line: Column) -> Column:
            prefix = when(
                index % 2 == 0, regexp_extract(line, _QUOTE_PREFIX, 0)
            ).otherwise("")
            level = length(translate(prefix, " \t", ""))
            return struct(
                level.alias("level"), substr(line, length(prefix) + 1).alias("body")
            )

        return transform(split(section, r"\r?\n"), parse_line)

    return flatten(
        transform(split(concat(lit("\n"), text), r"\r?\n(?=```)"), parse_section)
    )


def _strip_attributions(lines: Column) -> Column:
    """Remove attribution lines, such as "On Monday, Ada wrote:", that introduce a deeper quote level."""

    def is_content(line: Column, index: Column) -> Column:
        next_level = greatest(
            *(get(lines, index + offset)["level"] for offset in (1, 2)), lit(0)
        )
        return ~((next_level > line["level"]) & line["body"].rlike(_ATTRIBUTION))

    return F.filter(lines, is_content)


def _extract_unquoted_text(lines: Column) -> Column:
    """Join the unquoted lines, dropping any blank line that directly follows a quotation."""

    def should_keep(line: Column, index: Column) -> Column:
        after_quote = zeroifnull(get(lines, index - 1)["level"]) > 0
        return (line["level"] == 0) & ~(after_quote & (trim(line["body"]) == ""))

    return btrim(array_join(F.filter(lines, should_keep)["body"], "\n"), lit("\n"))


def _group_paragraphs(lines: Column) -> Column:
    """Group consecutive non-blank lines with the same quote level into ``level:text`` paragraphs."""

    def add_prefix(line: Column, index: Column) -> Column:
        is_continuation = (get(lines, index - 1)["level"] == line["level"]) & (
            trim(line["body"]) != ""
        )
        prefix = when(is_continuation, " ").otherwise(
            concat(lit("\n"), line["level"].cast("string"), lit(":"))
        )
        return concat(prefix, line["body"])

    return array_remove(split(array_join(transform(lines, add_prefix), ""), "\n"), "")


def _parse_messages(messages: DataFrame) -> DataFrame:
    with_lines = messages.withColumn("lines", evaluate_once(_lines(col("text")))).drop(
        "text"
    )
    return with_lines.withColumn(
        "lines", evaluate_once(_strip_attributions(col("lines")))
    )


def _extract_passages(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per sentence, with its forum-scoped hash, quote level and length."""
    parts = split("paragraph", ":", 2)
    normalised = lower(regexp_replace("sentence", r"[^\p{L}\p{N}]+", ""))
    return (
        messages.select(
            "forum", "node", explode(_group_paragraphs(col("lines"))).alias("paragraph")
        )
        .withColumn("level", parts[0].cast("int"))
        .select(
            "forum",
            "node",
            "level",
            explode(split(parts[1], _SENTENCE_END)).alias("sentence"),
        )
        .select("forum", "node", "level", evaluate_once(normalised).alias("letters"))
        .select(
            "node",
            "level",
            xxhash64("forum", "letters").alias("passage"),
            length("letters").alias("length"),
        )
        .filter(col("length") > 0)
    )


def _find_parents(passages: DataFrame, min_share: float) -> DataFrame:
    """Return each reply's ``parent`` and the ``quote_level`` at which the parent is quoted.

    Each quoted passage is matched to the latest earlier message that contains it unquoted. This as-of
    join uses a running maximum per passage, so a common greeting can't cause a many-to-many blowup.
    """
    flagged = passages.withColumn("own", col("level") == 0)
    latest_source = running_max(when(col("own"), col("node")))
    matched = with_window_measures(
        flagged, ["passage"], ["node", "own"], probe=passages, parent=latest_source
    )
    candidates = (
        matched.filter(~col("own"))
        .groupBy("node", "level", "parent")
        .agg(F.sum("length").alias("length"))
    )
    share = col("length") / F.sum("length").over(Window.partitionBy("node", "level"))
    best_match = F.max(struct(-col("level"), "length", "parent", "level"))
    return (
        candidates.withColumn("share", share)
        .filter(isnotnull("parent") & (col("share") >= min_share))
        .groupBy("node")
        .agg(
            best_match["parent"].alias("parent"),
            best_match["level"].alias("quote_level"),
        )
    )


def link_quotations(
    messages: DataFrame,
    min_share: float = 0.25,
    forum: str = "forum",
    sent: str = "sent",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Thread messages into conversations and strip their quoted text.

    A message's parent is the earlier message in its ``forum`` that it quotes most at the outermost
    level, with ties going to the latest. The parent must account for at least ``min_share`` of the
    text at that level. If none does because the original is missing, the next deeper level is used.
    A message with no parent starts a conversation. ``sent`` can be any column that orders the
    messages, such as a timestamp or sequence number.

    The result has ``forum``, ``sent``, ``role``, ``text``, a numeric ``message`` id, the ids of the
    parent (``reply_to``) and root (``conversation``), the parent's ``reply_to_sent`` and
    ``quote_level``, and the zero-based ``position`` (in depth-first reply order) and ``depth``.

    Null forums form one group, a null ``sent`` sorts last, and null text is treated as empty. Ties on
    ``sent`` are ordered by ascending length, since a reply is longer than a message it quotes in full.
    Rows are deduplicated, other columns are ignored, and empty input returns no rows.
    """
    input_cols = {
        "forum": column(forum),
        "sent": column(sent),
        "role": column(role),
        "text": to_valid_text(text),
    }
    deduplicated = messages.select(
        *(expr.alias(name) for name, expr in input_cols.items())
    ).distinct()
    sort_keys = [
        "forum",
        asc_nulls_last("sent"),
        length("text"),
        xxhash64("text"),
        "role",
    ]
    numbered = GlobalRanking(deduplicated, sort_keys).with_place("node")

    parents = _find_parents(
        materialize(_extract_passages(_parse_messages(numbered))), min_share
    )
    links = materialize(numbered.select("node").join(parents, "node", "left"))
    parent_lookup = numbered.select(
        col("node").alias("parent"), col("sent").alias("reply_to_sent")
    )
    return (
        _parse_messages(numbered)
        .select(
            "node",
            "forum",
            "sent",
            "role",
            _extract_unquoted_text(col("lines")).alias("text"),
        )
        .join(
            salted_join(links.filter(isnotnull("parent")), parent_lookup, ["parent"]),
            "node",
            "left",
        )
        .join(traverse_depth_first(links.select("node", "parent")), "node")
        .withColumnsRenamed(
            {"node": "message", "parent": "reply_to", "root": "conversation"}
        )
        .select(
            *input_cols,
            "message",
            "reply_to",
            "reply_to_sent",
            "quote_level",
            "conversation",
            "position",
            "depth",
        )
    )


def format_chats(messages: DataFrame, turns_per_part: int = 64) -> DataFrame:
    """Format the conversations from ``link_quotations`` as ChatML ``text``, in reply order.

    Long conversations are split across rows, numbered by ``part``, so a whole conversation never has
    to fit in memory. ``first_sent`` is the ``sent`` value of the part's first message. A null role is
    written as "unknown", and ChatML markers inside a message are escaped.
    """

    def escape(value: Column) -> Column:
        return replace(value, lit("<|im_"), lit("< |im_"))

    role = escape(coalesce(col("role").cast("string"), lit("unknown")))
    turn = concat(
        lit("<|im_start|>"), role, lit("\n"), escape(col("text")), lit("<|im_end|>\n")
    )
    turns = sort_array(collect_list(struct("position", turn.alias("turn"))))
    return messages.groupBy(
        "forum",
        "conversation",
        integer_divide(col("position"), turns_per_part).alias("part"),
    ).agg(
        min_by("sent", "position").alias("first_sent"),
        count("*").alias("n_turns"),
        array_join(turns["turn"], "").alias("text"),
    )
