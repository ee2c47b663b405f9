"""Chat requests replayed in the order of the log: invitations, acceptances and departures.

Whether an invite counts depends on who is in which room at that moment, and so on every
earlier acceptance and departure. Instead of one long loop over the log, all requests are
judged at once against the memberships that follow from the acceptances known so far. That
gives new acceptances, and the requests are judged again until nothing changes. A request
depends on earlier ones only, so each round settles at least the next link of every chain,
and the result is that of a replay one by one. Most logs settle in two or three rounds.

Member sets are compared by their size and two sums of 64-bit hashes, never as lists, and
running totals of busy rooms are added up in pieces of the log.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.text import leading_int
from agora.operators.chat import invites, log_rows
from agora.operators.ids import assign_ids
from agora.operators.iterate import cut_lineage, shuffle_partitions

PIECES = 1024  # ranges of the log in which totals of a room are added up
_SET = ["size", "hash_1", "hash_2"]
_FATES = "seq bigint, sender_id bigint, receiver_id bigint, room_id bigint, outcome string, answer bigint"


class ChatReplay(NamedTuple):
    """The chat tables after a replay."""

    members: DataFrame  # room_id, user_id, joined_at
    rooms: DataFrame  # room_id, room_name, is_group_chat
    deleted: DataFrame  # room_id of rooms that were left empty
    pending: DataFrame  # sender_id, receiver_id, room_id, seq of invites without an answer
    rejected: DataFrame  # seq, reason


def _member_set(user: Column, times: Column | int = 1) -> list[Column]:
    """What a user adds to the size and the hash sums of a member set."""
    return [(times * F.lit(1)).cast("decimal(38,0)").alias("size"),
            *[(times * F.xxhash64(user, F.lit(c)).cast("decimal(20,0)")).cast("decimal(38,0)").alias(c) for c in _SET[1:]]]


def _running_sets(rows: DataFrame) -> DataFrame:
    """Member set of each room after every row: sums over all earlier rows of the room, piece by piece."""
    inside = Window.partitionBy("room_id", "piece").orderBy("seq", "user_id").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("room_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (rows.groupBy("room_id", "piece").agg(*[F.sum(c).cast("decimal(38,0)").alias(c) for c in _SET])
              .select("room_id", "piece", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in _SET]))
    return (rows.withColumns({c: F.sum(c).over(inside) for c in _SET}).join(pieces, ["room_id", "piece"])
            .withColumns({c: (F.col(c) + F.col(f"_{c}")).cast("decimal(38,0)") for c in _SET})
            .drop(*[f"_{c}" for c in _SET]))


def _until(changes: DataFrame) -> DataFrame:
    """Adds ``until``, the ``seq`` of the room's next change."""
    inside = Window.partitionBy("room_id", "piece").orderBy("seq", "user_id")
    later = Window.partitionBy("room_id").orderBy("piece")
    pieces = (changes.groupBy("room_id", "piece").agg(F.min("seq").alias("first"))
              .select("room_id", "piece", F.lead("first").over(later).alias("_next")))
    return (changes.withColumn("until", F.lead("seq").over(inside)).join(pieces, ["room_id", "piece"])
            .withColumn("until", F.coalesce("until", "_next", F.lit((1 << 63) - 1))).drop("_next"))


def _fates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What becomes of each invite and answer of rows sorted by sender, receiver and ``seq``.

    One invite is pending for a sender and receiver at a time; it is all that is kept.
    """
    pair = held = None
    for batch in batches:
        out: list[tuple] = []
        for seq, sender, receiver, room, kind in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if pair != (sender, receiver):
                if held:
                    out.append((held[0], *pair, held[1], "pending", None))
                pair, held = (sender, receiver), None
            if kind == "invite":
                if held:
                    out.append((seq, *pair, room, "already_pending", None))
                else:
                    held = (seq, room)
            elif kind == "accept":
                if held:
                    out.append((held[0], *pair, held[1], "accepted", seq))
                else:
                    out.append((seq, *pair, None, "no_pending_invite", None))
                held = None
            elif held and held[1] == room:
                out.append((held[0], *pair, room, "room_deleted", None))
                held = None
        if out:
            yield _fate_rows(out)
    if held:
        yield _fate_rows([(held[0], *pair, held[1], "pending", None)])


def _fate_rows(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in _FATES.split(", ")]
    types = [pa.string() if name == "outcome" else pa.int64() for name in names]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


class _Log:
    """The requests and what never changes while they are judged."""

    def __init__(self, actions: DataFrame, members: DataFrame, rooms: DataFrame):
        self.invites = cut_lineage(invites(actions).drop("action"))
        self.accepts = cut_lineage(log_rows(actions, "accept_invite").select(
            "seq", F.col("target_id").alias("sender_id"), F.col("user_id").alias("receiver_id"), "ts"))
        self.leaves = cut_lineage(log_rows(actions, "leave_chat").select(
            "seq", leading_int("room_ref").alias("room_id"), "user_id"))
        self.members = (members.where("room_id IS NOT NULL AND user_id IS NOT NULL")
                        .groupBy("room_id", "user_id").agg(F.min("joined_at").alias("joined_at")))
        self.sets = cut_lineage(self.members.select("room_id", *_member_set(F.col("user_id")))
                                .groupBy("room_id").agg(*[F.sum(c).cast("decimal(38,0)").alias(c) for c in _SET]))
        # Who is asked about: both users of each invite to a room, and those who leave.
        invited = self.invites.where("room_id IS NOT NULL")
        self.asked = (invited.select("room_id", F.col("receiver_id").alias("user_id"), "seq", F.lit("receiver").alias("kind"))
                      .union(invited.select("room_id", "sender_id", "seq", F.lit("sender")))
                      .where("user_id IS NOT NULL"))
        keys = self.asked.select("room_id", "user_id").union(self.leaves.select("room_id", "user_id")).distinct()
        self.stored = cut_lineage(self.members.select("room_id", "user_id").join(keys, ["room_id", "user_id"], "left_semi")
                                  .withColumn("stored", F.lit(True)))
        tops = [t.agg(F.max("room_id")).first()[0] or 0 for t in (rooms, members)]
        self.top_room = max(tops)
        bounds = [t.agg(F.min("seq"), F.max("seq")).first() for t in (self.invites, self.accepts, self.leaves)]
        self.first = min((b[0] for b in bounds if b[0] is not None), default=0)
        last = max((b[1] for b in bounds if b[1] is not None), default=0)
        self.width = (last - self.first) // PIECES + 1

    def changes(self, joins: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Joins and departures that changed something, and for each invite to a room who was in it."""
        order = Window.partitionBy("room_id", "user_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
        rows = (self.asked.unionByName(joins.withColumn("kind", F.lit("join")))
                .unionByName(self.leaves.where("room_id IS NOT NULL AND user_id IS NOT NULL")
                             .withColumn("kind", F.lit("leave"))))
        present = F.when(F.col("kind") == "join", True).when(F.col("kind") == "leave", False)
        told = cut_lineage(
            rows.withColumn("_present", present).withColumn("_last", F.last("_present", ignorenulls=True).over(order))
            .join(self.stored, ["room_id", "user_id"], "left")
            .withColumn("inside", F.coalesce("_last", "stored", F.lit(False)))
            .select("room_id", "user_id", "seq", "kind", "inside"))
        changed = told.where((F.col("kind") == "join") & ~F.col("inside") | (F.col("kind") == "leave") & F.col("inside"))
        inside = (told.where(F.col("kind").isin("receiver", "sender")).groupBy("seq")
                  .agg(F.max(F.when(F.col("kind") == "receiver", F.col("inside"))).alias("receiver_in"),
                       F.max(F.when(F.col("kind") == "sender", F.col("inside"))).alias("sender_in")))
        return changed, inside

    def judge(self, joins: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """Verdicts on all invites, fates of invites and answers, changes and deleted rooms, given who joined when."""
        changed, inside = self.changes(joins)
        piece = F.floor((F.col("seq") - self.first) / self.width)
        sign = F.when(F.col("kind") == "join", 1).otherwise(-1)
        nobody = [F.lit(0).cast("decimal(38,0)").alias(c) for c in _SET]
        asked = self.invites.where("room_id IS NOT NULL")
        steps = (changed.select("room_id", "seq", "user_id", F.lit(True).alias("change"), *_member_set(F.col("user_id"), sign))
                 .union(asked.select("room_id", "seq", F.lit(None).cast("bigint"), F.lit(False), *nobody))
                 .withColumn("piece", piece))
        before = self.sets.select("room_id", *[F.col(c).alias(f"_{c}") for c in _SET])
        sets = cut_lineage(
            _running_sets(steps).join(before, "room_id", "left")
            .withColumns({c: (F.col(c) + F.coalesce(f"_{c}", F.lit(0))).cast("decimal(38,0)") for c in _SET})
            .drop(*[f"_{c}" for c in _SET]))
        changes = _until(sets.where("change"))
        deleted = changes.where("size = 0").groupBy("room_id").agg(F.min("seq").alias("deleted"))

        # The member set that an invite would lead to must not exist at that moment.
        both = (self.invites.where("room_id IS NULL AND sender_id <> receiver_id")
                .select("seq", *[(a + b).cast("decimal(38,0)").alias(c) for c, a, b in zip(
                    _SET, _member_set(F.col("sender_id")), _member_set(F.col("receiver_id")), strict=True)]))
        more = (sets.where("NOT change").select("seq", *_SET)
                .join(asked.where("receiver_id IS NOT NULL").select("seq", *[c.alias(f"_{n}") for n, c in zip(
                    _SET, _member_set(F.col("receiver_id")), strict=True)]), "seq")
                .select("seq", *[(F.col(c) + F.col(f"_{c}")).cast("decimal(38,0)").alias(c) for c in _SET]))
        wanted = both.union(more)
        first = changes.groupBy("room_id").agg(F.min("seq").alias("first"))
        taken = (wanted.join(changes.select(*_SET, F.col("seq").alias("since"), "until"), _SET)
                 .where("since < seq AND seq < until").select("seq")
                 .union(wanted.join(self.sets, _SET).join(first, "room_id", "left")
                        .where("first IS NULL OR first > seq").select("seq"))
                 .distinct().withColumn("taken", F.lit(True)))
        reason = (F.when(F.col("sender_id").isNull() | F.col("receiver_id").isNull(), "missing_id")
                  .when(F.col("sender_id") == F.col("receiver_id"), "self_invite")
                  .when(F.col("room_id").isNull(), F.when(F.col("taken"), "chat_exists"))
                  .when(F.col("receiver_in"), "already_member")
                  .when(~F.coalesce("sender_in", F.lit(False)), "not_member")
                  .when(F.col("taken"), "duplicate_group"))
        verdicts = cut_lineage(self.invites.join(inside, "seq", "left").join(taken, "seq", "left")
                               .select("seq", "sender_id", "receiver_id", "room_id", reason.alias("reason")))

        valid = verdicts.where("reason IS NULL").drop("reason")
        gone = (valid.join(deleted, "room_id").where("seq < deleted")
                .select(F.col("deleted").alias("seq"), "sender_id", "receiver_id", "room_id").distinct())
        events = (valid.withColumn("kind", F.lit("invite"))
                  .union(self.accepts.select("seq", "sender_id", "receiver_id", F.lit(None).cast("bigint"), F.lit("accept")))
                  .union(gone.withColumn("kind", F.lit("delete"))))
        fates = cut_lineage(events.repartition(shuffle_partitions(events.sparkSession), "sender_id", "receiver_id")
                            .sortWithinPartitions("sender_id", "receiver_id", "seq").mapInArrow(_fates, _FATES))
        return verdicts, fates, changed, deleted

    def created(self, fates: DataFrame) -> DataFrame:
        """New rooms of two, numbered by the order of the acceptances: (``answer``, both users, ``room_id``)."""
        pairs = fates.where("outcome = 'accepted' AND room_id IS NULL").drop("room_id")
        return assign_ids(pairs, "answer", self.top_room, "room_id")


def replay_chat_requests(actions: DataFrame, users: DataFrame, rooms: DataFrame, members: DataFrame) -> ChatReplay:
    """Apply all invitations, acceptances and departures of the log in order of ``seq``.

    An invite is valid by the rules of ``chat.validate_invites`` at its moment, and pending if
    no other of the same sender and receiver is. An acceptance uses the pending invite up:
    it opens a room for both, or adds the receiver to the invite's room. A room that its last
    member leaves is deleted with its pending invites. Requests that change nothing are
    returned with the reason.
    """
    log = _Log(actions, members, rooms)
    schema = "room_id bigint, user_id bigint, seq bigint"
    joins = actions.sparkSession.createDataFrame([], schema)
    while True:
        verdicts, fates, changed, deleted = log.judge(joins)
        created = cut_lineage(log.created(fates))
        answered = fates.where("outcome = 'accepted' AND room_id IS NOT NULL")
        new = cut_lineage(created.select("room_id", F.col("sender_id").alias("user_id"), F.col("answer").alias("seq"))
                          .union(created.select("room_id", "receiver_id", "answer"))
                          .union(answered.select("room_id", "receiver_id", "answer")))
        if new.exceptAll(joins).union(joins.exceptAll(new)).isEmpty():
            break
        joins = new

    last = changed.groupBy("room_id", "user_id").agg(F.max_by(F.struct("seq", "kind"), "seq").alias("c"))
    joined = (last.where("c.kind = 'join'").select("room_id", "user_id", F.col("c.seq").alias("seq"))
              .join(log.accepts.select("seq", F.col("ts").alias("joined_at")), "seq"))
    now = (log.members.join(last, ["room_id", "user_id"], "left_anti")
           .unionByName(joined.select("room_id", "user_id", "joined_at")))

    names = users.select(F.col("user_id").alias("sender_id"), "username")
    fresh = created.join(names, "sender_id", "left").select(
        "room_id", F.concat(F.lit("Chat with "), F.coalesce("username", F.lit("User"))).alias("room_name"),
        F.lit(False).alias("is_group_chat"))
    recorded = fates.where(F.col("outcome").isin("pending", "accepted", "room_deleted"))
    groups = recorded.where("room_id IS NOT NULL").select("room_id").distinct().withColumn("group", F.lit(True))
    deleted = deleted.select("room_id")
    left = (rooms.select("room_id", "room_name", "is_group_chat").unionByName(fresh)
            .join(deleted, "room_id", "left_anti").join(groups, "room_id", "left")
            .withColumn("is_group_chat", F.coalesce("group", "is_group_chat")).drop("group"))

    left_room = changed.where("kind = 'leave'").select("seq")
    idle = log.leaves.join(left_room, "seq", "left_anti").select("seq", F.when(
        F.col("room_id").isNull() | F.col("user_id").isNull(), "missing_id").otherwise("not_member").alias("reason"))
    rejected = (verdicts.where("reason IS NOT NULL").select("seq", "reason").union(idle)
                .union(fates.where(F.col("outcome").isin("already_pending", "no_pending_invite")).select("seq", "outcome")))
    pending = fates.where("outcome = 'pending'").select("sender_id", "receiver_id", "room_id", "seq")
    return ChatReplay(now, left, deleted, pending, rejected)
