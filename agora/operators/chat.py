"""Chat rooms: rosters, direct rooms, duplicate member sets, inboxes, history,
presence and invitations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.text import leading_int
from agora.operators.ids import number_within
from agora.operators.pairs import small_side

def room_rosters(members: DataFrame) -> DataFrame:
    """``(room_id, member_ids, size)``: sorted distinct members of every room."""
    return (members.where(F.col("room_id").isNotNull() & F.col("user_id").isNotNull())
                   .groupBy("room_id")
                   .agg(F.sort_array(F.collect_set("user_id")).alias("member_ids"))
                   .select("room_id", "member_ids", F.size("member_ids").cast("int").alias("size")))


def _memberships(members: DataFrame) -> DataFrame:
    return (members.where(F.col("room_id").isNotNull() & F.col("user_id").isNotNull())
                   .select("room_id", "user_id").distinct())


def direct_rooms(members: DataFrame) -> DataFrame:
    """Rooms with exactly two distinct members: ``(room_id, user_a, user_b)``.

    Plain per-room count, min and max, computed partially before the shuffle,
    so a huge room costs no more than a small one.
    """
    return (_memberships(members).groupBy("room_id")
            .agg(F.count(F.lit(1)).alias("n"), F.min("user_id").alias("user_a"),
                 F.max("user_id").alias("user_b"))
            .where(F.col("n") == 2).select("room_id", "user_a", "user_b"))


def _h1(c: Column) -> Column:
    return F.pmod(F.xxhash64(c), F.lit(1 << 31))


def _h2(c: Column) -> Column:
    return F.pmod(F.xxhash64(c, F.lit("set")), F.lit(1 << 31))


def set_fingerprints(members: DataFrame) -> DataFrame:
    """``(room_id, size, f1, f2)``: order-free fingerprint of each room's member set.

    Sums of two independent 31-bit hashes of the members; equal sets always
    have equal fingerprints, and candidates found by fingerprint are then
    confirmed member by member.
    """
    m = _memberships(members)
    return m.groupBy("room_id").agg(F.count(F.lit(1)).alias("size"),
                                    F.sum(_h1(F.col("user_id"))).alias("f1"),
                                    F.sum(_h2(F.col("user_id"))).alias("f2"))


def same_member_rooms(members: DataFrame) -> DataFrame:
    """Pairs of rooms with equal member sets: ``(room_a, room_b, size)``.

    Exact relational division without collecting member lists: rooms are
    paired by an equi-join on (size, fingerprint), then each candidate pair is
    confirmed by counting shared members, which must equal the size.
    """
    fp = set_fingerprints(members)
    a = fp.select(F.col("room_id").alias("room_a"), "size", "f1", "f2")
    b = fp.select(F.col("room_id").alias("room_b"), "size", "f1", "f2")
    cands = a.join(b, ["size", "f1", "f2"]).where(F.col("room_a") < F.col("room_b"))
    m = _memberships(members)
    shared = (cands.join(m.select(F.col("room_id").alias("room_a"), "user_id"), "room_a")
                   .join(m.select(F.col("room_id").alias("room_b"), "user_id"), ["room_b", "user_id"])
                   .groupBy("room_a", "room_b").agg(F.count(F.lit(1)).alias("common")))
    return (cands.join(shared, ["room_a", "room_b"])
                 .where(F.col("common") == F.col("size"))
                 .select("room_a", "room_b", F.col("size").cast("int").alias("size")))


def latest_messages(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Newest message per room (latest sent_at, then larger message_id), with sender name.

    ``max_by`` is a plain aggregate, so it is computed partially before the
    shuffle; a hot room costs one row per map partition.
    """
    latest = (messages.groupBy("room_id")
                      .agg(F.max_by(F.struct("message_id", "sender_id", "content", "sent_at"),
                                    F.struct("sent_at", "message_id")).alias("m"))
                      .select("room_id", "m.*"))
    names = users.select(F.col("user_id").alias("sender_id"), "username")
    return (latest.join(names, "sender_id", "left")
                  .select("room_id", "message_id", "sender_id", "username", "content", "sent_at"))


def inboxes(rooms: DataFrame, members: DataFrame, messages: DataFrame,
            users: DataFrame) -> DataFrame:
    """Every membership's inbox row: room info, other members and newest message.

    A room of n members gives n rows that each name the other n - 1, so the result grows
    with the square of a room's size. Rosters are built once a room and joined last: no
    shuffle before the output carries them. A room's roster must fit one row, which
    some ten million members do.
    """
    names = users.select("user_id", "username")
    m = members.join(rooms.select("room_id"), "room_id", "left_semi").select("room_id", "user_id")
    roster = (m.join(names, "user_id", "left")
               .groupBy("room_id")
               .agg(F.sort_array(F.collect_list(F.struct("user_id", "username"))).alias("all_members")))
    last = latest_messages(messages, users).select(
        "room_id", F.struct("message_id", "sender_id", "username", "content", "sent_at")
        .alias("last_message"))
    info = rooms.select("room_id", "room_name",
                        F.coalesce("is_group_chat", F.lit(False)).alias("is_group_chat"))
    return (m.join(info.join(last, "room_id", "left"), "room_id").join(roster, "room_id")
             .select("user_id", "room_id", "room_name", "is_group_chat",
                     F.filter("all_members", lambda x: x["user_id"] != F.col("user_id"))
                     .alias("members"), "last_message"))


def room_history(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Messages of known senders per room, oldest first, numbered from 1.

    A busy room (the public lobby holds a large share of all messages) is
    numbered in range-partitioned pieces, never as one window partition.
    """
    names = users.select(F.col("user_id").alias("sender_id"), "username")
    minute = F.floor(F.unix_micros("sent_at") / F.lit(60_000_000))
    return (number_within(messages.join(names, "sender_id"), "room_id",
                          ["sent_at", "message_id"], minute, "position")
                    .select("room_id", "position", "message_id", "sender_id", "username",
                            "content", "sent_at"))


def open_rooms(actions: DataFrame) -> DataFrame:
    """The room that each user last wrote to: ``(requester_id, room_id)``."""
    return (log_rows(actions, "send_message").select("seq", F.col("user_id").alias("requester_id"),
                                                     leading_int("room_ref").alias("room_id"))
            .where("requester_id IS NOT NULL AND room_id IS NOT NULL")
            .groupBy("requester_id").agg(F.max_by("room_id", "seq").alias("room_id")))


def member_room_history(requests: DataFrame, members: DataFrame, messages: DataFrame, users: DataFrame) -> DataFrame:
    """Messages of the asked rooms, oldest first, only for requesters who are members.

    requests: (requester_id, room_id). A request that comes twice is answered once, and one
    by somebody outside the room gives no rows. Only asked rooms are numbered.
    """
    granted = requests.distinct().join(_memberships(members).withColumnRenamed("user_id", "requester_id"),
                                       ["requester_id", "room_id"], "left_semi")
    asked = messages.join(granted.select("room_id").distinct(), "room_id", "left_semi")
    # Those who ask go to the messages if they are few: each message is shown to a whole room.
    return room_history(asked, users).join(small_side(granted), "room_id").select(
        "requester_id", "room_id", "position", "message_id", "sender_id", "username", "content", "sent_at")


def log_rows(actions: DataFrame, *kinds: str) -> DataFrame:
    """Rows of the request log with the given actions, one per seq."""
    return actions.where(F.col("action").isin(*kinds)).dropDuplicates(["seq"])


def open_connects(actions: DataFrame) -> DataFrame:
    """Last connect of every user online after the last event: ``(user_id, seq, socket_id)``.

    A connect sets the user's socket; a disconnect of socket s takes offline
    whoever holds s. So a user is online on the socket of their last connect
    unless a later disconnect names that socket.
    """
    ev = log_rows(actions, "connect", "disconnect")
    conn = (ev.where((F.col("action") == "connect") & F.col("user_id").isNotNull()
                     & F.col("socket_id").isNotNull())
              .groupBy("user_id")
              .agg(F.max_by(F.struct("seq", "socket_id"), "seq").alias("c"))
              .select("user_id", "c.seq", "c.socket_id"))
    disc = (ev.where((F.col("action") == "disconnect") & F.col("socket_id").isNotNull())
              .groupBy(F.col("socket_id").alias("dsock")).agg(F.max("seq").alias("dseq")))
    return conn.join(disc, (conn.socket_id == disc.dsock) & (disc.dseq > conn.seq), "left_anti")


def presence(actions: DataFrame) -> DataFrame:
    """Users online after the last connect/disconnect event: ``(user_id, socket_id)``."""
    return open_connects(actions).select("user_id", "socket_id")


def presence_at(actions: DataFrame, probes: DataFrame, buckets: int = 1024) -> DataFrame:
    """Socket of each probe's user just before the probe's seq, or no row if offline.

    probes: (seq, user_id). The user's latest earlier connect is an as-of
    lookup. The log's seq range is cut into ``buckets`` ranges; within a
    (user, range) piece a running ``last`` over seq finds an earlier connect in
    the same range, and otherwise the user's last connect of an earlier range
    (from a per-(user, range) aggregate) is taken. No window ever spans all of
    one user's events. A probe is dropped if a disconnect of that socket falls
    between the connect and the probe.
    """
    ev = log_rows(actions, "connect", "disconnect")
    bounds = actions.agg(F.min("seq"), F.max("seq")).first()
    lo = bounds[0] or 0
    width = max(1, ((bounds[1] or 0) - lo + 1 + buckets - 1) // buckets)
    piece = F.floor((F.col("seq") - F.lit(lo)) / F.lit(width)).cast("bigint")
    conn = (ev.where((F.col("action") == "connect") & F.col("user_id").isNotNull()
                     & F.col("socket_id").isNotNull())
              .select("user_id", "seq", "socket_id", F.lit(False).alias("probe"))
              .withColumn("piece", piece))
    pr = (probes.select("user_id", "seq", F.lit(None).cast("string").alias("socket_id"),
                        F.lit(True).alias("probe"))
                .withColumn("piece", piece))
    inside = Window.partitionBy("user_id", "piece").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, -1)
    same = (conn.unionByName(pr)
                .withColumn("sock_in", F.last("socket_id", ignorenulls=True).over(inside))
                .withColumn("seq_in", F.last(F.when(~F.col("probe"), F.col("seq")),
                                             ignorenulls=True).over(inside))
                .where(F.col("probe")))
    # For each probe's piece, the user's last connect in any earlier piece: a
    # window over one row per (user, piece), at most 2 * ``buckets`` per user,
    # with the probe's row ordered before the connects of its own piece.
    per_piece = (conn.groupBy("user_id", "piece")
                     .agg(F.max_by(F.struct("seq", "socket_id"), "seq").alias("c")))
    probe_pieces = (pr.select("user_id", "piece").distinct()
                      .withColumn("c", F.lit(None).cast(per_piece.schema["c"].dataType)))
    upto = Window.partitionBy("user_id").orderBy("piece", F.col("c").isNotNull()).rowsBetween(
        Window.unboundedPreceding, -1)
    before = (per_piece.unionByName(probe_pieces)
                       .withColumn("prev", F.last("c", ignorenulls=True).over(upto))
                       .where(F.col("c").isNull()).select("user_id", "piece", "prev"))
    asof = (same.join(before, ["user_id", "piece"], "left")
                .select("user_id", "seq",
                        F.coalesce("sock_in", F.col("prev.socket_id")).alias("socket_id"),
                        F.coalesce("seq_in", F.col("prev.seq")).alias("last_cseq"))
                .where(F.col("socket_id").isNotNull()))
    disc = (ev.where((F.col("action") == "disconnect") & F.col("socket_id").isNotNull())
              .select(F.col("socket_id").alias("dsock"), F.col("seq").alias("dseq")))
    cond = ((asof.socket_id == disc.dsock) & (disc.dseq > asof.last_cseq) & (disc.dseq < asof.seq))
    return asof.join(disc, cond, "left_anti").select("seq", "user_id", "socket_id")


def invites(actions: DataFrame) -> DataFrame:
    """Chat invitations from the log: ``(seq, sender_id, receiver_id, room_id, action)``."""
    return (log_rows(actions, "send_invite", "invite_to_group")
            .select("seq", F.col("user_id").alias("sender_id"),
                    F.col("target_id").alias("receiver_id"),
                    leading_int("room_ref").alias("room_id"), "action"))


def validate_invites(inv: DataFrame, members: DataFrame) -> DataFrame:
    """Verdict per invite against the given memberships; first failing check wins.

    Checks: missing_id, self_invite; without a room chat_exists; with a room
    already_member, not_member, duplicate_group (some room's member set equals
    this room's members plus the receiver).

    Membership tests are equi-joins on (room, user); the duplicate test adds
    the receiver to the room's set fingerprint, looks the result up among all
    rooms' fingerprints, and confirms a match member by member. No member
    list is ever collected, so a room of any size is handled alike.
    """
    m = _memberships(members)
    direct = direct_rooms(members).select("user_a", "user_b").distinct().withColumn("dm", F.lit(True))
    fp = set_fingerprints(members)
    x = (inv.withColumn("user_a", F.least("sender_id", "receiver_id"))
            .withColumn("user_b", F.greatest("sender_id", "receiver_id"))
            .join(direct, ["user_a", "user_b"], "left")
            .join(m.select("room_id", F.col("user_id").alias("receiver_id"),
                           F.lit(True).alias("receiver_in")), ["room_id", "receiver_id"], "left")
            .join(m.select("room_id", F.col("user_id").alias("sender_id"),
                           F.lit(True).alias("sender_in")), ["room_id", "sender_id"], "left")
            .join(fp, "room_id", "left"))
    # Fingerprint of the room's members plus the receiver (receiver not yet in).
    probe = x.where(F.col("room_id").isNotNull() & F.col("receiver_id").isNotNull()
                    & F.col("receiver_in").isNull()).select(
        "seq", "room_id", "receiver_id",
        (F.coalesce("size", F.lit(0)) + 1).alias("size"),
        (F.coalesce("f1", F.lit(0)) + _h1(F.col("receiver_id"))).alias("f1"),
        (F.coalesce("f2", F.lit(0)) + _h2(F.col("receiver_id"))).alias("f2"))
    cands = probe.join(fp.select(F.col("room_id").alias("other"), "size", "f1", "f2"),
                       ["size", "f1", "f2"])
    # Confirm: every member of the other room is the receiver or in the room.
    confirmed = (cands.join(m.select(F.col("room_id").alias("other"), "user_id"), "other")
                      .join(m.select("room_id", "user_id", F.lit(True).alias("in_room")),
                            ["room_id", "user_id"], "left")
                      .groupBy("seq", "other", "size")
                      .agg(F.sum(F.when(F.col("in_room") | (F.col("user_id") == F.col("receiver_id")), 1)
                                 .otherwise(0)).alias("hit"))
                      .where(F.col("hit") == F.col("size"))
                      .select("seq").distinct().withColumn("dup", F.lit(True)))
    x = x.join(confirmed, "seq", "left")
    reason = (F.when(F.col("sender_id").isNull() | F.col("receiver_id").isNull(), "missing_id")
               .when(F.col("sender_id") == F.col("receiver_id"), "self_invite")
               .when(F.col("room_id").isNull() & F.col("dm").isNotNull(), "chat_exists")
               .when(F.col("room_id").isNotNull() & F.col("receiver_in").isNotNull(), "already_member")
               .when(F.col("room_id").isNotNull() & F.col("sender_in").isNull(), "not_member")
               .when(F.col("room_id").isNotNull() & F.col("dup").isNotNull(), "duplicate_group"))
    return x.select("seq", "sender_id", "receiver_id", "room_id",
                    reason.isNull().alias("is_valid"), reason.alias("reason"))


def record_invites(verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pending invites (earliest valid per sender and receiver) and rejections."""
    valid = verdicts.where("is_valid")
    first = Window.partitionBy("sender_id", "receiver_id").orderBy("seq")
    ranked = valid.withColumn("r", F.row_number().over(first))
    pending = ranked.where(F.col("r") == 1).select("sender_id", "receiver_id", "room_id", "seq")
    rejected = (verdicts.where(~F.col("is_valid")).select("seq", "reason")
                .unionByName(ranked.where(F.col("r") > 1)
                             .select("seq", F.lit("already_pending").alias("reason"))))
    return pending, rejected


def answer_invites(verdicts: DataFrame, accepts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted invites and those still pending, with invites and answers taken in log order.

    ``accepts`` has ``seq``, ``sender_id`` and ``receiver_id``. For each sender and receiver
    one invite is pending at a time: the earliest valid one since the last accept. An accept
    uses it up, which leaves room for the next invite; without a pending invite it does
    nothing. Accepted: (``seq`` of the accept, both users, ``room_id``).
    """
    users = ["sender_id", "receiver_id"]
    events = (verdicts.where("is_valid").select("seq", *users, "room_id", F.lit(True).alias("invite"))
              .unionByName(accepts.select("seq", *users, F.lit(None).cast("bigint").alias("room_id"),
                                          F.lit(False).alias("invite"))))
    pair = Window.partitionBy(*users)
    order = pair.orderBy("seq")
    told = events.withColumn("waiting", F.coalesce(F.lag("invite").over(order), F.lit(False)))
    opened = F.when(F.col("invite") & ~F.col("waiting"), F.struct("seq", "room_id"))
    told = (told.withColumn("opened", opened)
            .withColumn("current", F.last("opened", ignorenulls=True).over(order))
            .withColumn("answered", F.max(F.when(~F.col("invite"), F.col("seq"))).over(pair)))
    accepted = told.where(~F.col("invite") & F.col("waiting")).select("seq", *users, "current.room_id")
    pending = (told.where(F.col("opened").isNotNull() & (F.coalesce("answered", F.lit(-1)) < F.col("seq")))
               .select(*users, "room_id", "seq"))
    return accepted, pending


def mark_group_rooms(rooms: DataFrame, pending: DataFrame) -> DataFrame:
    """Rooms named by a pending invite become group chats."""
    named = pending.where(F.col("room_id").isNotNull()).select("room_id").distinct() \
        .withColumn("invited", F.lit(True))
    return (rooms.join(named, "room_id", "left")
                 .select("room_id", "room_name",
                         F.when(F.col("invited"), F.lit(True)).otherwise(F.col("is_group_chat"))
                         .alias("is_group_chat")))


def notify_receivers(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Invites whose receiver is online at the invite, with the sender's name and the receiver's socket."""
    inv = invites(actions).where(F.col("sender_id").isNotNull() & F.col("receiver_id").isNotNull())
    online = presence_at(actions, inv.select("seq", F.col("receiver_id").alias("user_id")))
    names = users.select(F.col("user_id").alias("sender_id"), F.col("username").alias("sender_name"))
    return (inv.join(online.select("seq", "socket_id"), "seq").join(names, "sender_id", "left")
               .select("seq", "sender_id", "sender_name", "receiver_id", "socket_id", "room_id"))
