"""Quotation linking: who answers whom, read from quoted passages.

Messages quote earlier ones with ``>`` marks, nested once per reply.  Each run
of lines with one nesting level is a passage.  Its normalised text is hashed
and joined to the message that first wrote the same passage as its own.  A
quote of only a part of a message is found by its paragraphs and lines.  The
innermost link makes the reply tree, and the quotes can go: what they said
stands in the messages they came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegrove.session import materialize

# Up to three blanks may stand before each mark, one after the last.  The marks
# are matched possessively, which keeps long runs of them off the Java stack.
MARKS = r"^(?: {0,3}>)++ ?"


def with_passages(messages: DataFrame, text_col: str) -> DataFrame:
    """Replace a text by ``parts``: its runs of lines with one quote level.

    ``parts`` is array<struct<level, text>>.  Level 0 is the message's own
    writing.  Lines are kept without their marks.  Lines and run starts are
    columns of their own, so each is worked out once for a message and not once
    for every line of it.
    """
    def line(raw: Column) -> Column:
        marks = F.regexp_extract(raw, MARKS, 0)
        return F.struct(
            (F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))).alias("level"),
            F.regexp_replace(raw, MARKS, "").alias("text"))

    lines, starts = F.col("_lines"), F.col("_starts")
    return messages.withColumn(
        "_lines", F.transform(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"), line)
    ).withColumn(
        "_starts", F.filter(F.transform(lines, lambda x, i: F.when(
            (i == 0) | (x["level"] != F.get(lines, F.greatest(i - 1, F.lit(0)))["level"]), i)),
            lambda i: i.isNotNull())
    ).withColumn(
        "parts", F.transform(starts, lambda start, k: F.struct(
            F.get(lines, start)["level"].alias("level"),
            F.array_join(F.transform(
                F.slice(lines, start + 1, F.coalesce(F.get(starts, k + 1), F.size(lines)) - start),
                lambda x: x["text"]), "\n").alias("text")))
    ).drop(text_col, "_lines", "_starts")


def _plain(text: Column) -> Column:
    return F.trim(F.lower(F.regexp_replace(text, r"\s+", " ")))


def _pieces(text: Column, border: str) -> Column:
    """Hashes of the paragraphs or lines of a passage."""
    return F.array_distinct(F.transform(
        F.filter(F.transform(F.split(text, border), _plain), lambda x: x != ""), lambda x: F.xxhash64(x)))


def _partial_links(parts: DataFrame, linked: DataFrame) -> DataFrame:
    """Quotes that repeat no whole passage, linked by their paragraphs, else by their lines.

    Each piece belongs to the message that wrote it first.  The latest of these
    is the answered one, as it alone can hold all pieces.
    """
    left = materialize(parts.where("level > 0").join(linked, ["conv", "turn", "level", "hash"], "left_anti"),
                       "partial-quotes")
    if left.isEmpty():
        return linked
    pieces = F.explode(F.array_distinct(F.concat("paragraphs", "lines"))).alias("piece")
    written = parts.where("level = 0").join(left.select("conv").distinct(), "conv", "left_semi") \
        .select("conv", "turn", pieces).groupBy("conv", "piece").agg(F.min("turn").alias("origin"))
    quoted = left.select("conv", "turn", "level", "hash", "paragraphs", pieces) \
        .withColumn("paragraph", F.array_contains("paragraphs", F.col("piece")))
    found = quoted.join(written, ["conv", "piece"]).where("origin < turn").groupBy("conv", "turn", "level", "hash") \
        .agg(F.max(F.struct("paragraph", "origin"))["origin"].alias("origin"))
    return linked.union(found.select(linked.columns))


def link_quotes(messages: DataFrame, conversation: str = "conv_id", order: str = "turn",
                text_col: str = "text") -> DataFrame:
    """Each message without its quotes, and its place in the reply tree.

    Returns the conversation and order columns, ``reply_to`` (the order value
    of the answered message, NULL for none), ``thread`` (that of the tree's
    first message), ``depth``, ``n_quotes``, ``n_linked`` and ``own_text``.
    Sorting by conversation, thread, depth and order puts every reply after
    what it answers.  A passage that several messages wrote belongs to the
    first.  Quotes that match no whole passage link by paragraph, then by line.
    Quotes of unknown text count but do not link.  NULL texts are
    empty; repeated rows stay and share one place.  Messages without a
    conversation or order value are threads of their own.
    """
    split = materialize(
        with_passages(messages.select(F.col(conversation).alias("conv"), F.col(order).alias("turn"),
                                      F.col(text_col).alias("text")), "text")
        .select("conv", "turn",
                F.array_join(F.transform(F.filter("parts", lambda p: p["level"] == 0), lambda p: p["text"]), "\n")
                .alias("own_text"),
                F.transform("parts", lambda p: F.struct(
                    p["level"].alias("level"),
                    _plain(p["text"]).alias("plain"),
                    _pieces(p["text"], r"\n\s*\n").alias("paragraphs"), _pieces(p["text"], "\n").alias("lines"))).alias("parts"))
        .withColumn("parts", F.transform(
            F.filter("parts", lambda p: p["plain"] != ""),
            lambda p: F.struct(p["level"].alias("level"), F.sha2(p["plain"], 256).alias("hash"),
                               p["paragraphs"].alias("paragraphs"), p["lines"].alias("lines")))),
        "message-passages")
    parts = split.select("conv", "turn", F.explode("parts").alias("p")).select("conv", "turn", "p.*")
    written = materialize(
        parts.where("level = 0").groupBy("conv", "hash").agg(F.min("turn").alias("origin")), "written-passages")
    linked = materialize(
        parts.where("level > 0").join(written, ["conv", "hash"]).where("origin < turn")
        .select("conv", "turn", "level", "hash", "origin"), "linked-quotes")
    replies = materialize(
        _partial_links(parts, linked)
        .groupBy("conv", "turn").agg(
            F.max(F.struct(-F.col("level"), "origin"))["origin"].alias("reply_to"),
            F.count_distinct("level", "hash").alias("n_linked")), "replies")
    # Follow the replies upwards in doubling steps.  A reply whose thread is known
    # leaves the search, so a round costs only what deeper replies are left.
    parents = replies.select("conv", F.col("turn").alias("reply_to"), F.lit(False).alias("top"))
    steps = materialize(replies.join(parents, ["conv", "reply_to"], "left").select(
        "conv", "turn", F.col("reply_to").alias("thread"), F.lit(1).alias("depth"),
        F.coalesce("top", F.lit(True)).alias("top")), "reply-steps")
    climb, left = steps.where("top"), steps.where("not top")
    while not left.isEmpty():
        above = climb.union(left).select("conv", F.col("turn").alias("thread"), F.col("thread").alias("next"),
                                         F.col("depth").alias("more"), "top")
        steps = materialize(left.drop("top").join(above, ["conv", "thread"]).select(
            "conv", "turn", F.col("next").alias("thread"), (F.col("depth") + F.col("more")).alias("depth"), "top"),
            "reply-steps")
        climb, left = climb.union(steps.where("top")), steps.where("not top")
    tree = materialize(replies.join(climb.drop("top"), ["conv", "turn"]), "reply-tree")
    return split.join(tree, ["conv", "turn"], "left").select(
        F.col("conv").alias(conversation), F.col("turn").alias(order), "reply_to",
        F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"),
        F.size(F.filter("parts", lambda p: p["level"] > 0)).alias("n_quotes"),
        F.coalesce("n_linked", F.lit(0)).cast("long").alias("n_linked"), "own_text")
