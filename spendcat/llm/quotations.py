"""Conversations from messages that quote each other.

Lines that begin with `>` repeat an earlier message, one level deeper for every further mark. Each quoted
paragraph is looked up among the paragraphs that were written earlier in the same thread, and so are its
sentences and lines, as people quote parts. That tells which message a reply answers, and the quotes
themselves can go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 4  # shorter sentences and lines are common to many messages
MARKS = r"^[\x20\t]*(?:>[\x20\t]*)*"


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[\s\p{Z}]+", " "))


def with_passages(messages: DataFrame, text: str = "text") -> DataFrame:
    """Adds `passages`, (level, part, hash) of every paragraph and of its sentences and lines, which are its parts,
    and `own_text`, the lines that quote nothing.

    A paragraph ends at an empty line or where the quote level changes. Case and white space do not count. Parts
    have four words or more."""
    lines = F.split(F.coalesce(F.col(text), F.lit("")), r"\r?\n", -1)
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))
    parsed = F.transform(lines, lambda l: F.struct(level(l).alias("level"), F.regexp_replace(l, MARKS, "").alias("line")))
    messages = messages.withColumn("_lines", parsed).withColumn("own_text", lines)
    own = F.filter("own_text", lambda l: ~l.rlike(r"^[\x20\t]*>"))
    here, before = (lambda i: F.get("_lines", i)), (lambda i: F.get("_lines", i - 1))
    begins = lambda i: (i == 0) | (here(i)["level"] != before(i)["level"]) | (F.trim(before(i)["line"]) == "")
    places = F.sequence(F.lit(0), F.size("_lines") - 1)
    messages = messages.withColumn("own_text", F.trim(F.array_join(own, "\n"), F.lit(" \t\r\n"))).withColumn("_starts", F.filter(places, begins))
    length = lambda start, i: F.coalesce(F.get("_starts", i + 1), F.size("_lines")) - start
    paragraph = lambda s, i: F.array_join(F.transform(F.slice("_lines", s + 1, length(s, i)), lambda l: l["line"]), " ")
    passages = F.transform("_starts", lambda s, i: F.struct(here(s)["level"].alias("level"), _normal(paragraph(s, i)).alias("said")))
    piece = lambda level, said, part: F.struct(level.alias("level"), F.lit(part).alias("part"), said.alias("said"))
    sentences = F.flatten(F.transform("_whole", lambda p: F.transform(F.split(p["said"], r"(?<=[.!?])\s"), lambda s: piece(p["level"], s, True))))
    own_lines = F.transform("_lines", lambda l: piece(l["level"], _normal(l["line"]), True))
    parts = F.filter(F.concat(sentences, own_lines), lambda p: F.size(F.split(p["said"], " ")) >= LEAST_WORDS)
    whole = F.transform(F.filter("_whole", lambda p: p["said"] != ""), lambda p: piece(p["level"], p["said"], False))
    hashed = F.transform(F.concat(whole, parts), lambda p: F.struct(p["level"], p["part"], F.xxhash64(p["said"]).alias("hash")))
    messages = messages.withColumn("_whole", passages)
    hashed = F.array_distinct(hashed)
    return messages.withColumn("passages", hashed).drop("_lines", "_starts", "_whole")


def link_replies(messages: DataFrame) -> DataFrame:
    """(message_id, reply_to) for every message that quotes an earlier one of its thread.

    A passage belongs to the first message of the thread that wrote it, a quoted paragraph to the first that wrote
    it as a paragraph, if there is one. Of several quoted messages the least
    deeply quoted one is answered, of those one with a whole paragraph in common, and of those the latest."""
    said = messages.select("thread_id", "message_id", "position", F.inline_outer("passages"))
    order = F.struct("position", "message_id")
    first = said.where("level = 0").groupBy("thread_id", "hash").agg(
        F.min(order).alias("origin"), F.min(F.when(~F.col("part"), order)).alias("whole_origin")
    )
    quoted = said.where("level > 0").join(first.repartition("hash", "origin"), ["thread_id", "hash"]).where(F.col("origin") < order)
    whole = ~F.col("part") & F.coalesce(F.col("whole_origin") < order, F.lit(False))
    quoted = quoted.withColumns({"whole": whole, "origin": F.when(whole, F.col("whole_origin")).otherwise(F.col("origin"))})
    answered = F.min_by("origin", F.struct("level", ~F.col("whole"), -F.col("origin.position"), -F.xxhash64("origin.message_id")))
    return quoted.groupBy("message_id").agg(answered["message_id"].alias("reply_to"))


def build_conversations(messages: DataFrame) -> DataFrame:
    """(thread_id, position, message_id, reply_to, text) of every message, sorted so that each thread stands
    together and every reply behind the message it answers.

    `messages` has thread_id, message_id (unique), position in the thread and text. `text` comes back without
    quotes; it is empty for null texts and for mere quotes. Messages without a thread or position are never
    linked. Links do not leave a thread, and a thread of any length is sorted by many tasks."""
    parsed = with_passages(messages.select("thread_id", "message_id", "position", "text"))
    joined = parsed.join(link_replies(parsed), "message_id", "left")
    threads = joined.select("thread_id", "position", "message_id", "reply_to", F.col("own_text").alias("text"))
    return threads.orderBy("thread_id", "position", "message_id")
