"""Reconstruct conversation threads from quoted replies, as in mail archives and forums, and strip the quotes.

Messages have a ``message_id`` of any sortable type that increases over time, a ``role`` and a ``text``. Quoted lines
start with one ``>`` per level. Passages are normalised and hashed, and each quoted passage is joined to the latest
earlier message that contains it unquoted. This as-of join runs as an ordered scan over range partitions, so a passage
shared by millions of messages does not cause a join explosion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks.llm.columns import bind_once
from reelworks.llm.ordered import preceding_rows_window, with_range_partition_id
from reelworks.scratch import materialize, eager_shuffle_cleanup

_QUOTE_PREFIX_PATTERN = r"^[ \t]*>[> \t]*"
_ATTRIBUTION_PATTERN = r"(?i)(wrote|writes|schrieb|a écrit|escribió) ?:\s*$"
_TURN_START = "<|im_start|>"
_TURN_END = "<|im_end|>"
_JUMPS_PER_PASS = 3


def link_replies(messages: DataFrame) -> DataFrame:
    """Assign each message to a conversation and strip its quoted text.

    The output columns are ``conversation_id``, ``turn``, ``message_id``, ``replies_to``, ``role`` and ``text``.

    A message's parent is the source of its shallowest matched quote, with ties broken by the rarest, then the longest
    passage. The first reply to a message continues its conversation, so every turn replies to the previous one. Later
    replies start new conversations, with ``replies_to`` identifying the branch point. A conversation uses the id of its
    first message, and turns are numbered from 0.

    Duplicate rows are deduplicated. Distinct messages that share an id are all kept, in a deterministic order, and null
    ids sort first. A null or empty text yields a single-message conversation with empty text. Other columns are ignored.
    """
    node_key = F.struct(
        "message_id", F.xxhash64("role", "text", F.isnull("role")).alias("checksum")
    ).alias("node")
    levels = messages.select(
        node_key, "role", _levels(F.coalesce(F.col("text"), F.lit(""))).alias("levels")
    )
    unquoted_text = F.col("levels")[0]["text"].alias("text")
    passages = _extract_passages(F.col("levels")).alias("passages")
    with eager_shuffle_cleanup(messages.sparkSession):
        parsed = materialize(levels.select("node", "role", unquoted_text, passages))
        parents = materialize(
            _find_parents_by_quotes(parsed.select("node", F.inline("passages")))
        )
        positions = _resolve_chain_positions(
            parents.groupBy("parent").agg(F.min("node").alias("node"))
        )

    distinct_messages = parsed.drop("passages").distinct()
    linked_messages = distinct_messages.join(
        parents.join(positions, "node", "left"), "node", "left"
    )
    return linked_messages.select(
        F.coalesce("head", "node")["message_id"].alias("conversation_id"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.col("node.message_id"),
        F.col("parent.message_id").alias("replies_to"),
        "role",
        "text",
    )


def format_conversations(
    linked_messages: DataFrame, turns_per_part: int = 512
) -> DataFrame:
    """Format the output of ``link_replies`` as chat transcripts, in parts of at most ``turns_per_part`` turns.

    Returns one row per ``conversation_id`` and zero-based ``part``, with ``n_turns``, the ``message_ids`` in reply order
    and the ``chat`` in ChatML. A null role is written as ``unknown``. Turn markers inside a message are escaped by
    inserting a space.
    """

    def escape_markers(value: Column) -> Column:
        return F.replace(value, F.lit("<|im_"), F.lit("<| im_"))

    role = F.coalesce(F.col("role"), F.lit("unknown"))
    formatted_turn = F.concat(
        F.lit(_TURN_START),
        escape_markers(role),
        F.lit("\n"),
        escape_markers(F.col("text")),
        F.lit(f"{_TURN_END}\n"),
    )
    turns = F.sort_array(
        F.collect_list(F.struct("turn", "message_id", formatted_turn.alias("shown")))
    )
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    return (
        linked_messages.groupBy("conversation_id", part)
        .agg(turns.alias("turns"))
        .select(
            "conversation_id",
            "part",
            F.size("turns").alias("n_turns"),
            F.col("turns.message_id").alias("message_ids"),
            F.array_join("turns.shown", "").alias("chat"),
        )
    )


def _levels(text: Column) -> Column:
    """Return the ``text`` at each quote ``depth`` in ascending order, starting with the unquoted text at depth 0.

    Attribution lines that introduce a deeper quote, such as "Sam wrote:", are dropped.
    """

    def parse_line(line: Column) -> Column:
        def split_prefix(prefix: Column) -> Column:
            depth = F.length(prefix) - F.length(F.replace(prefix, F.lit(">")))
            return F.struct(
                depth.alias("depth"), F.substr(line, F.length(prefix) + 1).alias("text")
            )

        return bind_once(F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), split_prefix)

    def drop_attributions(lines: Column) -> Column:
        def is_content(line: Column, i: Column) -> Column:
            next_index = F.when(F.get(lines, i + 1)["text"] == "", i + 2).otherwise(
                i + 1
            )
            is_attribution = (F.get(lines, next_index)["depth"] > line["depth"]) & line[
                "text"
            ].rlike(_ATTRIBUTION_PATTERN)
            return ~F.coalesce(is_attribution, F.lit(False))

        return F.filter(lines, is_content)

    def group_by_depth(lines: Column) -> Column:
        def build_level(depth: Column) -> Column:
            level_text = F.array_join(
                F.filter(lines, lambda line: line["depth"] == depth)["text"], "\n"
            )
            return F.struct(
                depth.alias("depth"), F.btrim(level_text, F.lit("\n")).alias("text")
            )

        return F.transform(
            F.sort_array(F.array_union(F.array(F.lit(0)), lines["depth"])), build_level
        )

    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    return bind_once(
        bind_once(F.transform(lines, parse_line), drop_attributions), group_by_depth
    )


def _extract_passages(levels: Column) -> Column:
    """Return an array of ``depth``, ``passage`` (a hash) and ``length`` structs, ignoring case, punctuation and spacing.

    Line passages match trimmed quotes, and paragraph passages match rewrapped quotes. Each level is also concatenated
    with the next deeper one to distinguish identical short answers to different questions.
    """

    def normalise(level: Column) -> Column:
        return level.withField(
            "text", F.regexp_replace(F.lower(level["text"]), r"[^\p{L}\p{N}\n]+", "")
        )

    def extract_from_level(level: Column, next_level: Column) -> Column:
        def build_passage(span: Column) -> Column:
            depth = level["depth"].alias("depth")
            return F.struct(
                depth, F.xxhash64(span).alias("passage"), F.length(span).alias("length")
            )

        with_context = F.concat(level["text"], F.lit(">"), next_level["text"])
        spans = F.concat(
            F.split(level["text"], "\n"),
            F.split(level["text"], "\n\n"),
            F.array(with_context),
        )
        unwrapped = F.array_distinct(
            F.transform(spans, lambda span: F.replace(span, F.lit("\n")))
        )
        return F.transform(
            F.filter(unwrapped, lambda span: (span != "") & ~span.startswith(">")),
            build_passage,
        )

    def extract_from_all_levels(normalised: Column) -> Column:
        return F.flatten(
            F.transform(
                normalised,
                lambda level, i: extract_from_level(level, F.get(normalised, i + 1)),
            )
        )

    return bind_once(F.transform(levels, normalise), extract_from_all_levels)


def _find_parents_by_quotes(passages: DataFrame) -> DataFrame:
    """Return the ``parent`` of each ``node`` that quotes an earlier message.

    A message's quotes sort before its unquoted passages, so it cannot be its own parent.
    """
    sort_keys = ["node", F.desc("depth")]
    partitioned = with_range_partition_id(passages, ["passage", *sort_keys]).withColumn(
        "writer", F.when(F.col("depth") == 0, F.col("node"))
    )
    range_stats = partitioned.groupBy("passage", "range").agg(
        F.max("writer").alias("last"), F.count("writer").alias("count")
    )
    cross_range_stats = range_stats.select(
        "passage",
        "range",
        F.max("last")
        .over(preceding_rows_window(["passage"], ["range"]))
        .alias("carried"),
        F.sum("count").over(Window.partitionBy("passage")).alias("writers"),
    )
    latest_source = F.coalesce(
        F.max("writer").over(preceding_rows_window(["passage", "range"], sort_keys)),
        "carried",
    )
    with_parent = partitioned.join(cross_range_stats, ["passage", "range"]).withColumn(
        "parent", latest_source
    )
    ranking_key = F.struct(-F.col("depth"), -F.col("writers"), "length", "parent")
    matched_quotes = with_parent.filter("depth > 0 AND parent IS NOT NULL")
    return matched_quotes.groupBy("node").agg(
        F.max(ranking_key)["parent"].alias("parent")
    )


def _resolve_chain_positions(edges: DataFrame) -> DataFrame:
    """Return each node's ``head`` and ``turn`` (distance from the head), given chains of ``node``-``parent`` edges.

    Pointer jumping keeps the number of passes logarithmic in the longest chain. Resolved pointers no longer join on
    their head, and unresolved ones all target different nodes, so even a very long conversation creates no hot key.
    """
    pointers = edges.selectExpr(
        "node", "parent AS head", "1L AS turn", "false AS arrived"
    )
    while True:
        pointers = materialize(pointers)
        resolved = pointers.filter("arrived")
        pending = pointers.filter("NOT arrived")
        if pending.isEmpty():
            return resolved.drop("arrived")
        next_hops = pointers.toDF("via", "further", "more", "ends")
        for _ in range(_JUMPS_PER_PASS):
            joined = pending.withColumn("via", F.expr("if(arrived, node, head)")).join(
                next_hops, "via", "left"
            )
            pending = joined.selectExpr(
                "node",
                "if(arrived, head, coalesce(further, head)) AS head",
                "if(arrived, turn, turn + coalesce(more, 0)) AS turn",
                "arrived OR coalesce(ends, true) AS arrived",
            )
        pointers = resolved.union(pending)
