"""Build chat transcripts from messages that quote each other, such as emails and forum posts.

Quoted text identifies the message being replied to. Lines starting with ``>`` are quotes, and the
number of markers is the quote depth. Lines and sentences are hashed ignoring case, whitespace and
punctuation, so truncated or rewrapped quotes still match. Only built-in Spark functions are used,
and a long conversation is never loaded into a single task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.rows import join_by_id, text_or_empty
from tallyhouse.operators.sequences import SlicedSequences
from tallyhouse.operators.skew import SkewProfile, measure_skew
from tallyhouse.workspace import ScratchSpace, materialize

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_PREFIX = r"^[ \t]*+>[> \t]*+"
_ATTRIBUTION = r"(?dm)^.*\bwrote:[ \t]*+\n(?=\s*+>)"
_QUOTED_LINE = r"(?dm)^[ \t]*+>.*+\n?"
_BLANK_LINE = r"\n[ \t]*+(?=\n)"
_IGNORED_CHARS = r"[^\p{L}\p{N}\n.!?]+"


def thread_messages(messages: DataFrame) -> DataFrame:
    """Strip quotes from each message and assign it a reply thread and position.

    A message's parent is the one that contributed the most text to its shallowest matched quote in
    the conversation. A passage written in several messages is attributed to the latest preceding
    one. If no quote matches, the parent is the previous message. The first reply continues its
    parent's thread and later replies start new threads, so within a thread every message replies to
    its predecessor.

    Returns ``conv_id``, ``thread`` (the key of its first message), a zero-based ``position``,
    ``turn``, ``reply_to`` (a turn), ``quote_depth`` (null without a quote), ``role`` and ``text``.
    Attribution lines such as "Sam wrote:" are removed along with the quote they introduce.

    Null text is treated as empty, and a null ``conv_id`` as a separate conversation. Null turns
    sort last. Duplicate rows count as one message and get identical results. Distinct messages with
    the same turn are ordered by content hash. Empty input gives empty output.
    """
    text = F.regexp_replace(text_or_empty(), r"\r\n?", "\n")
    content_hash = F.xxhash64(F.isnull("role"), "role", text_or_empty()).alias(
        "content"
    )
    message_key = F.struct(
        "conv_id", F.isnull("turn").alias("last"), "turn", content_hash
    )
    keyed_messages = messages.select(
        message_key.alias("message"),
        "role",
        F.regexp_replace(text, _ATTRIBUTION, "").alias("text"),
    )
    skew = measure_skew(messages, ["conv_id"])
    with ScratchSpace() as scratch:
        # A passage can only be a hot key if its conversation is one.
        if skew.lanes:
            quoted_parents = _find_quoted_parents(
                scratch.store(_extract_passages(keyed_messages), "passages")
            )
        else:
            quoted_parents = _find_quoted_parents(
                _extract_passages(keyed_messages), SkewProfile()
            )
        keys = scratch.store(
            keyed_messages.select("message.conv_id", "message").distinct(), "messages"
        )
        conversations = SlicedSequences.cut_hot_keys(
            keys, ["conv_id"], ["message"], skew
        )
        with_previous = conversations.with_previous("message")
        replies = with_previous.join(quoted_parents, "message", "left").select(
            "message",
            F.coalesce("origin", "previous.message").alias("parent"),
            "quote_depth",
        )
        positions = _assign_thread_positions(scratch.store(replies, "replies"))

    unquoted_text = F.btrim(F.regexp_replace("text", _QUOTED_LINE, ""), F.lit(" \t\n"))
    joined = join_by_id(
        keyed_messages.withColumn("text", unquoted_text),
        positions,
        "inner",
        on="message",
    )
    return joined.select(
        "message.conv_id",
        "thread",
        "position",
        "message.turn",
        "reply_to",
        "quote_depth",
        "role",
        "text",
    )


def _extract_passages(messages: DataFrame) -> DataFrame:
    """Return the hash and ``length`` of each line and sentence, per message and quote ``depth``."""

    def parse_line(line: Column) -> Column:
        prefix = F.regexp_extract(line, _QUOTE_PREFIX, 0)
        depth = F.length(F.translate(prefix, " \t", "")).alias("depth")
        return F.struct(depth, F.regexp_replace(line, _QUOTE_PREFIX, "").alias("body"))

    def get_body_at_depth(line: Column) -> Column:
        return F.when(line["depth"] == F.col("depth"), line["body"]).otherwise("")

    lines = F.regexp_replace(
        F.array_join(F.transform("lines", get_body_at_depth), "\n"), _BLANK_LINE, "."
    )
    normalized = F.lower(
        F.regexp_replace(F.regexp_replace(lines, _IGNORED_CHARS, ""), "[!?]", ".")
    )
    passages = F.array_union(
        F.split(F.replace("level", F.lit(".")), "\n"),
        F.split(F.replace("level", F.lit("\n")), r"\."),
    )
    return (
        messages.select(
            "message", F.transform(F.split("text", "\n"), parse_line).alias("lines")
        )
        .withColumn("depth", F.explode_outer(F.array_distinct("lines.depth")))
        .select("message", "depth", normalized.alias("level"))
        .select("message", "depth", F.explode_outer(passages).alias("piece"))
        .filter(F.col("piece") != "")
        .select(
            "message.conv_id",
            F.xxhash64("piece").alias("passage"),
            F.length("piece").alias("length"),
            "message",
            "depth",
        )
    )


def _find_quoted_parents(
    passages: DataFrame, skew: SkewProfile | None = None
) -> DataFrame:
    """Match quoted passages to their latest preceding source and pick one ``origin`` per message.

    A running aggregate over each passage's original and quoted occurrences avoids a pairwise join.
    """
    occurrences = passages.withColumn("own", F.col("depth") == 0)
    history = SlicedSequences.cut_hot_keys(
        occurrences, ["conv_id", "passage"], ["message", "own"], skew
    )
    best_match = F.max(
        F.struct((-F.col("depth")).alias("height"), "length", "origin")
    ).alias("best")
    return (
        history.with_running(F.max, origin=F.when(F.col("own"), F.col("message")))
        .filter(~F.col("own") & F.isnotnull("origin"))
        .groupBy("message", "depth", "origin")
        .agg(F.sum("length").alias("length"))
        .groupBy("message")
        .agg(best_match)
        .select("message", "best.origin", (-F.col("best.height")).alias("quote_depth"))
    )


def _assign_thread_positions(replies: DataFrame) -> DataFrame:
    """Compute each message's ``thread`` and ``position`` by pointer jumping.

    Each iteration doubles the pointer distance. Resolved messages are excluded from later
    iterations, so one long thread does not cause short threads to be reprocessed.
    """
    first_replies = (
        replies.filter(F.isnotnull("parent"))
        .groupBy(F.col("parent").alias("thread"))
        .agg(F.min("message").alias("message"))
    )
    initial_state = replies.join(first_replies, "message", "left").select(
        "message",
        F.col("parent.turn").alias("reply_to"),
        "quote_depth",
        F.coalesce("thread", "message").alias("thread"),
        F.isnotnull("thread").cast("bigint").alias("position"),
        F.isnull("thread").alias("placed"),
        F.lit(True).alias("moved"),
    )
    with ScratchSpace() as scratch:
        states = [scratch.store(initial_state, "threads")]
        while not states[-1].filter(~F.col("placed")).isEmpty():
            states.append(scratch.store(_jump_pointers(states[-1]), "threads"))
        resolved = reduce(DataFrame.unionByName, states).filter(
            F.col("placed") & F.col("moved")
        )
        return materialize(resolved.drop("placed", "moved"), "threads")


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Advance each unresolved message's pointer to its target's target.

    Resolved targets are carried forward with ``moved`` set to false; no other resolved message is
    reachable in later iterations. Within a thread, no two messages point to the same target.
    """
    unresolved = state.filter(~F.col("placed"))
    targets = state.select(
        F.col("message").alias("thread"),
        F.struct("thread", "position", "placed").alias("target"),
    )
    advanced = unresolved.join(targets, "thread").withColumns(
        {
            "thread": F.col("target.thread"),
            "position": F.col("position") + F.col("target.position"),
            "placed": F.col("target.placed"),
        }
    )
    target_keys = unresolved.select(F.col("thread").alias("message"))
    resolved_targets = state.filter("placed").join(target_keys, "message", "left_semi")
    return advanced.drop("target").unionByName(
        resolved_targets.withColumn("moved", F.lit(False))
    )


def build_transcripts(
    threaded: DataFrame, template: str = CHAT_TEMPLATE, messages_per_part: int = 256
) -> DataFrame:
    """Render each thread from :func:`thread_messages` as ``text``, splitting long ones into parts.

    ``template`` is formatted with each message's role ("unknown" if null) and text. Each row also
    has ``conv_id``, the thread's ``first_turn``, a zero-based ``part``, ``reply_to`` (the turn the
    part replies to), its comma-separated ``turns``, ``n_messages``, and ``n_quoting`` (messages
    whose parent was identified by a quote). Duplicate messages appear once.
    """
    rendered = F.format_string(
        template, F.coalesce("role", F.lit("unknown")), "text"
    ).alias("text")
    turn = F.coalesce(F.col("turn").cast("string"), F.lit("")).alias("turn")
    entry = F.struct("position", turn, "reply_to", "quote_depth", rendered)
    return (
        threaded.groupBy(
            "thread", F.floor(F.col("position") / messages_per_part).alias("part")
        )
        .agg(F.sort_array(F.collect_set(entry)).alias("entries"))
        .select(
            "thread.conv_id",
            F.col("thread.turn").alias("first_turn"),
            "part",
            F.col("entries")[0]["reply_to"].alias("reply_to"),
            F.array_join("entries.turn", ",").alias("turns"),
            F.size("entries").cast("bigint").alias("n_messages"),
            F.size(F.array_compact("entries.quote_depth"))
            .cast("bigint")
            .alias("n_quoting"),
            F.array_join("entries.text", "").alias("text"),
        )
    )
