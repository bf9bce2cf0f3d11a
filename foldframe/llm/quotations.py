"""Rebuilding conversations from messages that quote one another.

A message's lines are split into passages by quote level. Passages are compared by the hash of
their normalised words, so wrapped lines, quote marks and case make no difference. A reply belongs
to the latest earlier message that wrote its least deeply quoted passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldframe.llm.tables import PLACE_BITS, in_order, running_totals, saved
from foldframe.llm.words import bound

MARKS = r"^[\s>]*"
#: Lines by which mail programs announce a quotation.
ANNOUNCEMENT = r"^(On|Am|Le|El)\s.*\s(wrote|schrieb.*|a écrit|escribió)\s?:\s*$"


def quote_level(line: Column) -> Column:
    """Number of quote marks before a line's text."""
    return bound(F.regexp_extract(line, MARKS, 0), lambda marks: F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit(""))))


def text_lines(text: Column) -> Column:
    """Lines with their quote level, without announcements of quotations."""
    lines = F.split(F.coalesce(text, F.lit("")), "\r?\n")
    return F.transform(F.filter(lines, lambda x: ~x.rlike(ANNOUNCEMENT)), lambda x: F.struct(quote_level(x).alias("level"), x.alias("line")))


def passages(lines: Column) -> Column:
    """Level, hash and context of each passage: lines of one level between blank lines or other levels.

    The context of what a message says is all that it quotes; that of what it quotes is the next
    level. So a whole quotation has the context of its original.
    """

    def normal(line: Column) -> Column:
        return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"\s+", " "))

    def joined(lines: Column) -> Column:
        def piece(x: Column, i: Column) -> Column:
            before = F.get(lines, i - 1)
            starts = before.isNull() | (before["level"] != x["level"]) | (normal(before["line"]) == "")
            return F.concat(F.when(starts, F.concat(F.lit("\n"), x["level"].cast("string"), F.lit(":"))).otherwise(" "), normal(x["line"]))

        return F.array_join(F.transform(lines, piece), "")

    found = F.transform(
        F.split(bound(lines, joined), "\n"),
        lambda p: F.struct(
            F.substring_index(p, ":", 1).try_cast("int").alias("level"),
            F.trim(F.regexp_replace(p, r"^\d*:", "")).alias("words"),
        ),
    )
    hashed = F.transform(F.filter(found, lambda p: p["words"] != ""), lambda p: F.struct(p["level"], F.xxhash64(p["words"]).alias("hash")))

    def with_context(all_found: Column) -> Column:
        def at(level: int) -> Column:
            return F.xxhash64(F.transform(F.filter(all_found, lambda p: p["level"] == level), lambda p: p["hash"]))

        return bound(F.array(at(1), at(2)), lambda c: F.transform(all_found, lambda p: F.struct(p["level"], p["hash"], F.get(c, p["level"]).alias("context"))))

    return bound(hashed, with_context)


def own_text(lines: Column) -> Column:
    """The text without quoted lines and without the blank lines around them."""
    own = F.transform(F.filter(lines, lambda x: x["level"] == 0), lambda x: x["line"])
    return F.regexp_replace(F.array_join(own, "\n"), r"^(\s*\n)+|\s+$", "")


def earlier_writers(keyed: DataFrame) -> DataFrame:
    """Add ``writer`` and ``times`` to rows of ``message_id``, ``level``, ``loose`` and ``key``.

    ``writer`` is the latest earlier message that has the key at level 0, ``times`` how often
    earlier ones have it there. Rows are sorted by key and message, and each partition hands on
    what it has of a key to the next, so a line that half of all messages share stays spread out.
    """
    wrote = F.col("level") == 0
    latest, times = F.when(wrote, F.col("message_id")), F.count_if(wrote)
    # What a message quotes stands before what it writes, so none finds itself.
    placed = in_order(keyed, [F.col("loose"), F.col("key"), F.col("message_id"), wrote], "passages").withColumn("part", F.shiftright("at", PLACE_BITS))
    group = ["part", "loose", "key"]
    ahead = Window.partitionBy("loose", "key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (
        placed.groupBy(*group)
        .agg(F.max(latest).alias("latest"), times.alias("times"))
        .select(*group, F.max("latest").over(ahead).alias("writer_ahead"), F.sum("times").over(ahead).alias("times_ahead"))
        .where("writer_ahead is not null")  # at most one row per partition, its first key
    )
    inside = Window.partitionBy(*group).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        placed.withColumns({"writer": F.last(latest, ignorenulls=True).over(inside), "times": times.over(inside)})
        .join(F.broadcast(handed_on), group, "left")
        .withColumns({"writer": F.coalesce("writer", "writer_ahead"), "times": F.col("times") + F.coalesce("times_ahead", F.lit(0))})
        .drop("at", "part", "writer_ahead", "times_ahead")
    )


def reply_links(found: DataFrame) -> DataFrame:
    """``message_id`` and ``reply_to`` from passages (``message_id``, ``level``, ``hash``, ``context``).

    Each passage is looked up with its context and, failing that, without. Of several passages at
    the least level, the one that earlier messages wrote least often decides, then the latest. A
    message replies to earlier ones only.
    """
    lookups = {0: F.xxhash64("hash", "context"), 1: F.col("hash")}
    keys = F.array(*[F.struct(F.lit(loose).alias("loose"), key.alias("key")) for loose, key in lookups.items()])
    keyed = found.where("message_id is not null").select("message_id", "level", F.explode(keys).alias("k")).select("message_id", "level", "k.*")
    quoted = earlier_writers(keyed).where("level > 0 and writer is not null")
    best = F.min(F.struct("level", "times", -F.col("writer"), "writer")).alias("best")
    return quoted.groupBy("message_id").agg(best).select("message_id", F.col("best.writer").alias("reply_to"))


def conversation_roots(links: DataFrame) -> DataFrame:
    """``message_id``, ``root`` and ``depth`` of every reply.

    Each pass doubles the steps taken upwards; a reply that has reached its first message rests.
    """
    paths = saved(links.select("message_id", F.col("reply_to").alias("root"), F.lit(1).alias("depth"), F.lit(False).alias("done")), "paths")
    while not paths.where("not done").isEmpty():
        above = paths.select(F.col("message_id").alias("next"), F.col("root").alias("next_root"), F.col("depth").alias("more"))
        longer = paths.where("not done").join(above, F.col("root") == F.col("next"), "left")
        moved = longer.select(
            "message_id",
            F.coalesce("next_root", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNull().alias("done"),
        )
        paths = saved(paths.where("done").unionByName(moved), "paths")
    return paths.drop("done")


def link_quotations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Every message with its place in its conversation and without what it quotes.

    Ids must rise with time. Returns ``message_id``, ``conversation_id`` (its first message),
    ``reply_to``, ``depth`` (replies up to the first message), ``place`` (from 0; every message
    follows the one it replies to) and ``text``. A message that quotes nothing known begins a
    conversation, as do null and empty texts. A passage that several messages wrote is taken from
    the latest of them before the reply. Repeated rows are all returned, next to one another. Other columns are not read.
    """
    lines = text_lines(F.col("text"))
    parsed = messages.select(F.col(id_col).cast("long").alias("message_id"), F.col(text_col).alias("text")).select(
        "message_id", bound(lines, lambda x: F.struct(own_text(x).alias("text"), passages(x).alias("passages"))).alias("parsed")
    )
    parsed = saved(parsed.select("message_id", "parsed.*"), "messages")
    links = saved(reply_links(parsed.select("message_id", F.explode("passages").alias("p")).select("message_id", "p.*")), "replies")
    replies = links.join(conversation_roots(links), "message_id")
    placed = in_order(
        parsed.drop("passages")
        .join(replies, "message_id", "left")
        .select(
            "message_id", F.coalesce("root", "message_id").alias("conversation_id"), "reply_to", F.coalesce("depth", F.lit(0)).alias("depth"), "text"
        ),
        [F.col("conversation_id"), F.col("depth"), F.col("message_id")],
        "conversations",
    )
    counted = running_totals(placed.withColumn("one", F.lit(1)), "one")
    first = counted.groupBy(F.col("conversation_id").alias("of")).agg(F.min("row_before").alias("first_row"))
    return counted.join(first, F.col("conversation_id").eqNullSafe(F.col("of"))).select(
        "message_id", "conversation_id", "reply_to", "depth", (F.col("row_before") - F.col("first_row")).alias("place"), "text"
    )
