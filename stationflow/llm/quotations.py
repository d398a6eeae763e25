"""Reconstruct conversation threads from messages that quote each other, using only Spark SQL.

Lines starting with ``>`` are quotations, and each marker adds one nesting level. A message's parent is the message
whose unquoted text it quotes at the shallowest level. No stage collects a whole conversation, or all replies to one
message, into a single task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    flatten,
    format_string,
    get,
    inline,
    isnull,
    least,
    length,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from stationflow.llm.runtime import materialize_with_cleanup, let, or_empty
from stationflow.operators import ordered
from stationflow.operators.joins import look_up
from stationflow.sources.workspace import materialize

# ChatML template with placeholders for the role and the text.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_MARKS = r"^[ \t>]*>"
_ATTRIBUTION_LINE = r"(?i)\b(wrote|writes|schrieb\b.*|a écrit|escribió)\s*:\s*$"
_SENTENCE_END = r"(?<=[.!?])\s+|\n\s*\n"
_NON_ALPHANUMERIC = r"[^\p{L}\p{N}]+"
_BEFORE_CODE_FENCE = r"\r?\n(?=```)"


def build_conversations(
    messages: DataFrame,
    template: str = CHAT_TEMPLATE,
    min_share: float = 0.25,
    excerpt_words: int = 4,
) -> DataFrame:
    """Compute the reply order of ``conv_id, turn, role, text`` rows and strip quotations. Other columns are ignored.

    Returns one row per message with its unquoted ``text``, that text ``formatted`` with ``template``, and:

    - ``reply_to`` and ``quote_level``: the parent's turn and the level it is quoted at; null if no quotation matches.
    - ``depth``: the distance from the root of its reply tree.
    - ``position``: the zero-based index in its conversation, in depth-first order with siblings sorted by turn.

    Quotations are matched on whole lines or sentences, which tolerates omitted ones, rewrapping, and differences in
    case and punctuation. Unmatched quotations, such as partial sentences, fall back to shingles of ``excerpt_words``
    words. Candidate originals are earlier turns of the same conversation; if several contain the same passage, the
    latest is used. A match is discarded as coincidental if it covers less than ``min_share`` of the quotation and also
    omits more than that fraction of the original. Attribution lines such as "Ann wrote:" are stripped along with the
    quotation that follows. Fenced code blocks are never treated as quotations.

    Duplicate rows are removed. Rows with a null ``conv_id`` form one conversation, null turns sort last, and ties on
    turn are broken arbitrarily but deterministically. Null text is treated as empty, and a null role is formatted as
    ``unknown``. Text is never truncated, and empty input produces empty output.
    """
    parsed = materialize_with_cleanup(
        messages.sparkSession, "messages", lambda: _parse(messages)
    )
    tree = materialize_with_cleanup(
        parsed.sparkSession,
        "tree",
        lambda: _link_to_parents(parsed, min_share, excerpt_words),
    )
    positions = materialize_with_cleanup(
        parsed.sparkSession, "places", lambda: _compute_reply_order(tree)
    )
    formatted = format_string(template, coalesce("role", lit("unknown")), "text").alias(
        "formatted"
    )
    return parsed.join(positions, "id").select(
        "conv_id",
        "position",
        "turn",
        "reply_to",
        "quote_level",
        "depth",
        "role",
        "text",
        formatted,
    )


def _parse(messages: DataFrame) -> DataFrame:
    """Parse each distinct message into an ``id``, sort key ``at``, unquoted ``text``, and text by quote ``levels``."""

    def parse_line(line: Column, is_code: Column) -> Column:
        quote_prefix = when(is_code, "").otherwise(
            regexp_extract(line, _QUOTE_MARKS, 0)
        )
        text = when(is_code, line).otherwise(regexp_replace(line, _QUOTE_MARKS, ""))
        return struct(
            length(translate(quote_prefix, " \t", "")).alias("level"),
            text.alias("text"),
        )

    def parse_block(block: Column, index: Column) -> Column:
        is_code = (index % 2 == 1) & (index < size("blocks") - 1)
        return transform(split(block, r"\r?\n"), lambda line: parse_line(line, is_code))

    def is_content(line: Column, index: Column) -> Column:
        next_line = get("raw", index + 1)
        next_is_blank = (trim(next_line["text"]) == "") & (
            next_line["level"] <= line["level"]
        )
        precedes_quote = (
            zeroifnull(
                when(next_is_blank, get("raw", index + 2)).otherwise(next_line)["level"]
            )
            > line["level"]
        )
        return ~(precedes_quote & line["text"].rlike(_ATTRIBUTION_LINE))

    def text_at_level(level: Column) -> Column:
        return array_join(
            transform("lines", lambda line: when(line["level"] == level, line["text"])),
            "\n",
        )

    def build_level_struct(level: Column) -> Column:
        return struct(level.alias("level"), text_at_level(level).alias("said"))

    return (
        messages.select("conv_id", "turn", "role", or_empty("text").alias("text"))
        .distinct()
        .withColumn("blocks", split(concat(lit("\n"), "text"), _BEFORE_CODE_FENCE))
        .withColumn("raw", flatten(transform("blocks", parse_block)))
        .withColumn("lines", F.filter("raw", is_content))
        .select(
            monotonically_increasing_id().alias("id"),
            xxhash64("conv_id").alias("thread"),
            struct(
                isnull("turn").alias("undated"),
                "turn",
                xxhash64("role", "text").alias("tie"),
            ).alias("at"),
            "conv_id",
            "turn",
            "role",
            btrim(text_at_level(lit(0)), lit("\n")).alias("text"),
            transform(array_distinct("lines.level"), build_level_struct).alias(
                "levels"
            ),
        )
    )


def _normalised_passages() -> Column:
    """Split ``said`` into normalised lines (to match partial quotes) and sentences (to match rewrapped quotes)."""
    passages = array_union(split("said", "\n"), split("said", _SENTENCE_END))
    return transform(
        passages, lambda passage: regexp_replace(lower(passage), _NON_ALPHANUMERIC, "")
    )


def _word_shingles(width: int) -> Column:
    """Return all shingles of ``width`` consecutive words in ``said``."""

    def build_shingles(words: Column) -> Column:
        starts = when(size(words) >= width, sequence(lit(0), size(words) - width))
        return transform(
            starts,
            lambda start: concat_ws(
                " ", *(get(words, start + i) for i in range(width))
            ),
        )

    return let(
        array_remove(split(lower("said"), _NON_ALPHANUMERIC), ""), build_shingles
    )


def _hash_passages(levels: DataFrame, passages: Column) -> DataFrame:
    """Return one row per message, level and distinct ``passage`` hash, with its length and the level's total length."""
    return (
        levels.withColumn("wordings", array_remove(array_distinct(passages), ""))
        .withColumn("level_chars", length(array_join("wordings", "")))
        .withColumn("wording", explode_outer("wordings"))
        .filter(col("wording").isNotNull())
        .withColumns(
            {
                "passage": xxhash64("wording"),
                "chars": length("wording"),
                "own": col("level") == 0,
            }
        )
        .drop("said", "wordings", "wording")
    )


def _match_quotes_to_originals(passages: DataFrame, min_share: float) -> DataFrame:
    """Find the originals for each quote level. An as-of join limits each passage to one original, however common."""
    original = ordered.previous(when(col("own"), struct("at", "id", "level_chars")))
    min_chars = least(
        min_share * col("level_chars"), (1 - min_share) * col("original.level_chars")
    )
    passages = materialize(passages, "passages")
    return (
        ordered.scan(
            passages, ["thread", "passage"], ["at", "own", "level"], original=original
        )
        .filter(~col("own") & col("original").isNotNull())
        .groupBy("id", "level", "level_chars", "original")
        .agg(F.sum("chars").alias("chars"))
        .filter(col("chars") >= min_chars)
    )


def _quoted_excerpts(levels: DataFrame, unmatched: DataFrame, width: int) -> DataFrame:
    """Return the hashed shingles of ``unmatched`` quotations, plus any matching shingles from unquoted text."""
    quotations = levels.join(unmatched, ["id", "level"], "semi")
    quoted = materialize(_hash_passages(quotations, _word_shingles(width)), "excerpts")
    originals = look_up(
        levels.filter(col("level") == 0),
        quoted.select("thread").distinct(),
        "thread",
        "semi",
    )
    join_keys = quoted.select("thread", "passage").distinct()
    return look_up(
        _hash_passages(originals, _word_shingles(width)),
        join_keys,
        join_keys.columns,
        "semi",
    ).unionByName(quoted)


def _link_to_parents(
    parsed: DataFrame, min_share: float, excerpt_words: int
) -> DataFrame:
    """Find each message's ``parent``. Shingles are hashed only where they could improve on the shallowest match."""
    spark = parsed.sparkSession
    levels = parsed.select("id", "thread", "at", inline("levels"))
    candidates = materialize_with_cleanup(
        spark,
        "matches",
        lambda: _match_quotes_to_originals(
            _hash_passages(levels, _normalised_passages()), min_share
        ),
    )
    quotations = parsed.select(
        "id", "thread", explode("levels.level").alias("level")
    ).filter(col("level") > 0)
    is_resolved = (col("quoted.id") == col("found.id")) & (
        col("quoted.level") >= col("found.level")
    )
    unmatched = materialize(
        quotations.alias("quoted").join(candidates.alias("found"), is_resolved, "anti"),
        "unmatched",
    )
    if not unmatched.isEmpty():
        candidates = candidates.unionByName(
            _match_quotes_to_originals(
                _quoted_excerpts(levels, unmatched, excerpt_words), min_share
            )
        )

    best_matches = candidates.groupBy("id").agg(
        F.max(struct(-col("level"), "chars", "original", "level")).alias("best")
    )
    return parsed.join(best_matches, "id", "left").select(
        "id",
        "thread",
        "at",
        coalesce("best.original.id", lit(-1)).alias("parent"),
        col("best.original.at.turn").alias("reply_to"),
        col("best.level").alias("quote_level"),
    )


def _compute_reply_order(tree: DataFrame) -> DataFrame:
    """Number each forest in depth-first order by list ranking its Euler tour (Tarjan and Vishkin, 1985).

    Step ``2 * id`` enters a message and ``2 * id + 1`` exits it. Each pointer-jumping pass doubles the number of steps
    covered by a step's prefix sum. No two steps ever share a predecessor, so the joins have no hot keys.
    """
    tree = ordered.scan(
        tree, ["thread", "parent"], ["at"], sibling=ordered.previous(col("id"))
    )
    tree = materialize(tree, "siblings")
    last_replies = tree.groupBy(col("parent").alias("id")).agg(
        max_by("id", "at").alias("last_reply")
    )
    tour = tree.join(last_replies, "id", "left").selectExpr("""stack(2,
            2 * id,     coalesce(2 * sibling + 1, 2 * nullif(parent, -1)), 1L, 0L,
            2 * id + 1, coalesce(2 * last_reply + 1, 2 * id),              0L, 1L
        ) as (step, before, entered, exited)""")
    tour, finished = materialize(tour, "walk"), []
    while not (unfinished := tour.filter(col("before").isNotNull())).isEmpty():
        steps = reduce(DataFrame.unionByName, finished, tour)
        predecessors = steps.select(
            col("step").alias("before"),
            struct("before", "entered", "exited").alias("earlier"),
        )
        sums = {
            name: col(name) + col("earlier")[name] for name in ("entered", "exited")
        }
        jumped = unfinished.join(predecessors, "before").withColumns(
            sums | {"before": col("earlier.before")}
        )
        finished.append(tour.filter(col("before").isNull()))
        tour = materialize(jumped.drop("earlier"), "walk")
    return tree.join(
        reduce(DataFrame.unionByName, finished, tour), col("step") == 2 * col("id")
    ).selectExpr(
        "id",
        "reply_to",
        "quote_level",
        "entered - 1 as position",
        "entered - exited - 1 as depth",
    )
