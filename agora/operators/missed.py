"""Chat messages that came while a member of the room was offline.

A member's time offline is a list of spans of the log. The messages of a room are numbered
once, and a span is worth the number at its end less that at its begin, so no message is
ever paired with the members who missed it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.operators.chat import log_rows
from agora.operators.earlier import with_earlier
from agora.operators.iterate import cut_lineage

# Bounds before the first and behind the last entry of the log.
START, END = -(1 << 60), 1 << 60
PIECE = 100_000  # entries of the log that are sorted at a time


def _piece(order: str) -> Column:
    return F.floor(F.col(order) / F.lit(PIECE))


def offline_spans(actions: DataFrame) -> DataFrame:
    """``(user_id, begin, end)``: when users who ever connect are offline, between two log entries.

    A user is offline before the first connect, and from the closing of their current
    socket to their next connect. Closing a socket that a later connect replaced is no end.
    """
    events = log_rows(actions, "connect", "disconnect").where("socket_id IS NOT NULL")
    closing = F.col("action") == "disconnect"
    # Looking back from the end of the log, the last value met is the next one in time.
    events = events.where(closing | F.col("user_id").isNotNull()).select(
        "socket_id", F.when(~closing, F.col("user_id")).alias("user_id"), (-F.col("seq")).alias("back"),
        F.when(closing, F.col("seq")).alias("closed"))
    connects = (with_earlier(events, ["socket_id"], "back", _piece("back"), last=["closed"])
                .where("user_id IS NOT NULL")
                .select("user_id", "back", (-F.col("back")).alias("opened"), F.col("closed_before").alias("begin")))
    gaps = (with_earlier(connects, ["user_id"], "back", _piece("back"), last=["opened"])
            .select("user_id", "begin", F.coalesce("opened_before", F.lit(END)).alias("end"))
            .where(F.col("begin") < F.col("end")))
    return gaps.unionByName(connects.groupBy("user_id").agg(F.lit(START).alias("begin"), F.min("opened").alias("end")))


def _without_own(spans: DataFrame, messages: DataFrame) -> DataFrame:
    """Cut the spans of (room_id, user_id) at the user's own messages in the room."""
    member = ["room_id", "user_id"]
    own = (messages.select("room_id", F.col("sender_id").alias("user_id"), F.col("seq").alias("at"))
           .join(spans.select(*member).distinct(), member, "left_semi").withColumn("offline", F.lit(None).cast("boolean")))
    points = (spans.select(*member, F.col("begin").alias("at"), F.lit(True).alias("offline"))
              .unionByName(spans.select(*member, F.col("end").alias("at"), F.lit(False).alias("offline")))
              .unionByName(own).withColumn("point", F.col("at")))
    return (with_earlier(points, member, "at", _piece("at"), last=["offline", "point"])
            .where("offline_before").select(*member, F.col("point_before").alias("begin"), F.col("at").alias("end")))


def missed_messages(messages: DataFrame, members: DataFrame, actions: DataFrame) -> DataFrame:
    """What each member of a room missed: their number, and the last one.

    messages: (seq, room_id, sender_id, username, content), one row a seq of the log.
    Returns ``(user_id, room_id, missed, last_seq, last_sender, last_content)`` for members
    who missed anything. Own messages are never missed; those without a sender are somebody
    else's. Users who never connect miss everything.
    """
    rooms = messages.groupBy("room_id").agg(F.count(F.lit(1)).alias("all"), F.max("seq").alias("newest"))
    spans = (members.select("room_id", "user_id").distinct().join(rooms, "room_id", "left_semi")
             .join(offline_spans(actions), "user_id", "left")
             .select("room_id", "user_id", F.coalesce("begin", F.lit(START)).alias("begin"),
                     F.coalesce("end", F.lit(END)).alias("end")))
    spans = cut_lineage(_without_own(spans, messages))
    # A span holds the messages between its bounds: those before its end less those up to its begin.
    ends = spans.where(F.col("end") < END).select(
        "room_id", "user_id", "begin", F.lit(1).alias("sign"), (2 * F.col("end") - 1).alias("at"))
    begins = spans.where(F.col("begin") > START).select(
        "room_id", "user_id", F.lit(None).cast("bigint").alias("begin"), F.lit(-1).alias("sign"),
        (2 * F.col("begin") + 1).alias("at"))
    sent = messages.select("room_id", (2 * F.col("seq")).alias("at"), "seq", F.lit(1).alias("one"))
    counted = (with_earlier(ends.unionByName(begins).unionByName(sent, allowMissingColumns=True), ["room_id"], "at",
                            _piece("at"), last=["seq"], total=["one"])
               .where("sign IS NOT NULL")
               .select("room_id", "user_id", "begin", (F.col("sign") * F.col("one_before")).alias("n"),
                       F.col("seq_before").alias("newest")))
    # Spans that are open at the end of the log need no place among the messages.
    still = (spans.where(F.col("end") == END).join(rooms, "room_id")
             .select("room_id", "user_id", "begin", F.col("all").alias("n"), "newest"))
    found = (counted.unionByName(still).groupBy("user_id", "room_id")
             .agg(F.sum("n").alias("missed"),
                  F.max(F.when(F.col("newest") > F.col("begin"), F.col("newest"))).alias("last_seq"))
             .where("missed > 0"))
    last = messages.select(F.col("seq").alias("last_seq"), F.col("username").alias("last_sender"),
                           F.col("content").alias("last_content"))
    return found.join(last, "last_seq").select("user_id", "room_id", "missed", "last_seq", "last_sender", "last_content")
