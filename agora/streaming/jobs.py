"""Structured Streaming jobs: incoming posts, chat messages, presence, notifications and
newest message per room.

Sources are file streams over the stored topic and socket logs (the same code accepts a
Kafka source of the same columns). All jobs write to a table store. What a micro-batch
changes becomes current together with the batch's number, so a batch that is run again
after a crash, wherever it broke off, neither loses nor repeats rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.text import leading_int
from agora.operators import chat
from agora.operators.changes import ensure_users
from agora.operators.ids import assign_ids
from agora.operators.iterate import cut_lineage
from agora.sources.sinks import result_location
from agora.sources.store import Changes, TableStore, TablesChanged
from agora.sources.tables import SCHEMAS
from agora.streaming.posts import incoming_posts

Step = Callable[[Changes, DataFrame], None]
RECORD = ["topic", "kafka_partition", "kafka_offset"]
APPLIED = "socket events applied"


def table_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Stream the Parquet files of table ``name`` in folder ``base``.

    Files or folders named ``<name>*.parquet`` are the table; those that
    arrive later are picked up by the next trigger.
    """
    return spark.readStream.schema(SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}*.parquet")


def read_post_stream(spark: SparkSession, bootstrap_servers: str,
                     topics: tuple[str, ...] = ("FederatedPosts", "Bluesky-Kafka")) -> DataFrame:
    """Both post topics from Kafka, from the earliest offset, with the columns
    of the stored topic log (topic, kafka_partition, kafka_offset, kafka_ts,
    value). Needs the Spark Kafka connector on the classpath."""
    raw = (spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers)
                .option("subscribe", ",".join(topics))
                .option("startingOffsets", "earliest")
                .load())
    return raw.select("topic", F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_ts"),
                      F.col("value").cast("string").alias("value"))


def open_store(spark: SparkSession, base: str, store: str | None) -> TableStore:
    """The tables in folder ``store``; by default those that belong to the snapshot folder ``base``."""
    name = f"social_tables-{hashlib.sha1(base.rstrip('/').encode()).hexdigest()[:12]}"
    return TableStore.open(spark, store or result_location(spark, name), base)


def run_stream(rows: DataFrame, store: TableStore, job: str, step: Step, mode: str = "append") -> None:
    """Apply ``step`` to every micro-batch of ``rows`` that has arrived, once each.

    The stream's own progress lies in the store's folder, so that the two belong together.
    A batch during which another job has changed the tables is applied again to the new ones.
    """
    mark = f"{job} batch"

    def batch(df: DataFrame, batch_id: int) -> None:
        while (t := store.begin()).marks.get(mark, -1) < batch_id:
            step(t, df)
            t.marks[mark] = batch_id
            with suppress(TablesChanged):
                t.commit()

    (rows.writeStream.outputMode(mode).foreachBatch(batch).option("checkpointLocation", f"{store.root}/streams/{job}")
     .trigger(availableNow=True).start().awaitTermination())


def unseen(t: Changes, name: str, rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key is not in table ``name`` yet.

    The last key column rises over the stream. Only stored rows in the range of the new
    ones are read; Spark skips the files of all earlier batches by their statistics.
    """
    if name not in t.paths:
        return rows
    low, high = rows.agg(F.min(key[-1]), F.max(key[-1])).first()
    return rows.join(t[name].where(F.col(key[-1]).between(low, high)).select(key), key, "left_anti")


def add_posts(t: Changes, records: DataFrame) -> None:
    """Append incoming posts to ``posts``, new source accounts to ``users``, and what is not a post to ``rejected_records``."""
    good, bad = incoming_posts(records)
    t.append("rejected_records", bad)
    fresh = cut_lineage(unseen(t, "incoming_posts", good, RECORD))
    created, accounts = ensure_users(t.users, fresh.select(F.col("source").alias("username")), t.largest("users", "user_id"))
    t.append("users", created)
    ordered = fresh.withColumn("_k", F.struct(*RECORD))
    stored = t.append("incoming_posts", assign_ids(ordered, "_k", t.largest("posts", "post_id"), "post_id")
                      .join(accounts.withColumnRenamed("username", "source"), "source")
                      .select(*RECORD, "post_id", "user_id", "image_url", "text_content",
                              F.lit(None).cast("string").alias("hashtags"), "source"))
    t.append("posts", stored)


def ingest_post_stream(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Read both post topics from the earliest record and append the posts to the post table.

    Posts belong to the account of their source, which is created if there is none. Echoes
    of our own posts and malformed records are kept apart with a reason. Returns the stored
    posts with the records they came from.
    """
    tables = open_store(spark, base, store)
    run_stream(table_stream(spark, base, "post_stream"), tables, "posts", add_posts)
    return tables.current().incoming_posts


def chat_messages(actions: DataFrame, users: DataFrame, dedupe: bool = True):
    """Socket messages to store (lenient room id, sender name) and rejects."""
    msgs = actions.where(F.col("action") == "send_message")
    if dedupe:
        msgs = msgs.dropDuplicates(["seq"])
    names = users.select(F.col("user_id").alias("sender_id"), F.col("username").alias("name"))
    x = (msgs.select("seq", leading_int("room_ref").alias("room_id"),
                     F.col("user_id").alias("sender_id"), F.col("body").alias("content"),
                     F.col("ts").alias("sent_at"))
             .join(names, "sender_id", "left"))
    good = x.where(F.col("room_id").isNotNull()).select(
        "seq", "room_id", "sender_id",
        F.coalesce("name", F.lit("Unknown User")).alias("username"), "content", "sent_at")
    bad = x.where(F.col("room_id").isNull()).select("seq", F.lit("bad_room_ref").alias("reason"))
    return good, bad


def add_messages(t: Changes, actions: DataFrame) -> None:
    """Append socket messages to ``chat_messages``, and those without a room to ``rejected_messages``."""
    good, bad = chat_messages(actions, t.users)
    t.append("rejected_messages", bad)
    fresh = unseen(t, "socket_messages", good, ["seq"])
    stored = t.append("socket_messages", assign_ids(fresh, "seq", t.largest("chat_messages", "message_id"), "message_id"))
    t.append("chat_messages", stored)


def store_chat_messages(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Append chat messages sent over sockets to the message table; returns them with the sender's name."""
    tables = open_store(spark, base, store)
    run_stream(table_stream(spark, base, "user_actions"), tables, "messages", add_messages)
    return tables.current().socket_messages.select("seq", "room_id", "sender_id", "username", "content", "sent_at")


def follow_sockets(slack: int) -> Step:
    """Apply socket events and invites in the order of ``seq``, whatever order they arrive in.

    Events wait in ``waiting_events`` until the newest one is ``slack`` further on, so that
    those which arrive late can still take their place. What is applied leaves one row in
    ``open_sockets`` for every user online; closed sockets leave nothing, so the state does
    not grow with the log. An event that comes later than that counts as delivered again.
    """
    def step(t: Changes, actions: DataFrame) -> None:
        applied = t.marks.get(APPLIED, -1)
        new = (chat.log_rows(actions, "connect", "disconnect", "send_invite", "invite_to_group")
               .where(F.col("seq") > applied)
               .select("seq", "action", "user_id", "socket_id", "target_id", "room_ref"))
        waiting = cut_lineage((t.waiting_events.unionByName(new) if "waiting_events" in t.paths else new)
                              .dropDuplicates(["seq"]))
        due = (waiting.agg(F.max("seq")).first()[0] or 0) - slack
        if due > applied:
            known = _with_open_sockets(t, waiting.where(F.col("seq") <= due))
            t.append("invite_notifications", chat.notify_receivers(known, t.users))
            t.put("open_sockets", chat.open_connects(known))
            t.marks[APPLIED] = due
            waiting = waiting.where(F.col("seq") > due)
        t.put("waiting_events", waiting)
        t.put("online_users", chat.presence(_with_open_sockets(t, waiting)))
    return step


def _with_open_sockets(t: Changes, events: DataFrame) -> DataFrame:
    """Events after the connects that are still in force."""
    if "open_sockets" not in t.paths:
        return events
    return events.unionByName(t.open_sockets.withColumn("action", F.lit("connect")), allowMissingColumns=True)


def _run_sockets(spark: SparkSession, base: str, store: str | None, slack: int):
    tables = open_store(spark, base, store)
    run_stream(table_stream(spark, base, "user_actions"), tables, "sockets", follow_sockets(slack))
    return tables.current()


def presence_stream(spark: SparkSession, base: str, store: str | None = None, slack: int = 1_000_000) -> DataFrame:
    """Maintain the ``online_users`` table from the socket log stream. See ``follow_sockets`` for ``slack``."""
    return _run_sockets(spark, base, store, slack).online_users


def notification_stream(spark: SparkSession, base: str, store: str | None = None, slack: int = 1_000_000) -> DataFrame:
    """Notifications of invites to receivers who are online at the invite.

    Those of waiting invites, which a late event could still change, are computed when the
    result is read.
    """
    t = _run_sockets(spark, base, store, slack)
    waiting = chat.notify_receivers(_with_open_sockets(t, t.waiting_events), t.users)
    return t.invite_notifications.unionByName(waiting) if "invite_notifications" in t.paths else waiting


def latest_messages_stream(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Keep each room's newest stored message (latest time, then seq) current."""
    tables = open_store(spark, base, store)
    # Redelivered copies are identical, so the newest-message state absorbs
    # them without a de-duplication state.
    good, _ = chat_messages(table_stream(spark, base, "user_actions"), tables.current().users, dedupe=False)
    latest = (good.groupBy("room_id")
                  .agg(F.max_by(F.struct("seq", "sender_id", "username", "content", "sent_at"),
                                F.struct("sent_at", "seq")).alias("m"))
                  .select("room_id", "m.*"))
    run_stream(latest, tables, "latest_messages", lambda t, rooms: t.put("room_latest", rooms), "complete")
    return tables.current().room_latest
