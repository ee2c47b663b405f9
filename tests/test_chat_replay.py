"""Chat requests in log order against a replay one by one."""

import random
from datetime import datetime, timedelta

import pytest

from agora.operators.chat import member_room_history, open_rooms
from agora.operators.chat_replay import replay_chat_requests

START = datetime(2026, 1, 1)
LOG = "seq bigint, ts timestamp, user_id bigint, action string, target_id bigint, room_ref string"


def one_by_one(log, users, rooms, members):
    """Members with their time, rooms, deleted rooms, pending invites and rejections after a plain replay."""
    inside = {}
    for room, user, joined in members:
        inside.setdefault(room, {})[user] = joined
    rooms = {r: (name, group) for r, name, group in rooms}
    top = max([*rooms, *inside, 0])
    pending, deleted, rejected = {}, set(), {}

    def verdict(sender, receiver, room):
        sets = [set(m) for m in inside.values()]
        if sender is None or receiver is None:
            return "missing_id"
        if sender == receiver:
            return "self_invite"
        if room is None:
            return "chat_exists" if {sender, receiver} in sets else None
        now = set(inside.get(room, {}))
        if receiver in now:
            return "already_member"
        if sender not in now:
            return "not_member"
        return "duplicate_group" if now | {receiver} in sets else None

    for seq, ts, user, action, target, ref in log:
        room = int(ref) if ref and ref.isdigit() else None
        if action in ("send_invite", "invite_to_group"):
            reason = verdict(user, target, room) or ("already_pending" if (user, target) in pending else None)
            if reason:
                rejected[seq] = reason
                continue
            pending[user, target] = (room, seq)
            if room in rooms:
                rooms[room] = (rooms[room][0], True)
        elif action == "accept_invite":
            if (target, user) not in pending:
                rejected[seq] = "no_pending_invite"
                continue
            room, _ = pending.pop((target, user))
            if room is None:
                top += 1
                inside[top] = {target: ts, user: ts}
                rooms[top] = (f"Chat with {users.get(target) or 'User'}", False)
            else:
                inside[room].setdefault(user, ts)
        elif room is None or user is None:
            rejected[seq] = "missing_id"
        elif user not in inside.get(room, {}):
            rejected[seq] = "not_member"
        else:
            del inside[room][user]
            if not inside[room]:
                del inside[room]
                deleted.add(room)
                rooms.pop(room, None)
                pending = {k: v for k, v in pending.items() if v[0] != room}
    return (sorted((r, u, t) for r, m in inside.items() for u, t in m.items()), rooms, deleted,
            sorted((*k, *v) for k, v in pending.items()), rejected)


def made_up_log(r, n, n_users, n_rooms):
    """Requests among few users and rooms, so that nearly all depend on earlier ones."""
    log = []
    for seq in range(1, n + 1):
        user, target = r.randint(1, n_users), r.randint(1, n_users)
        action = r.choice(["send_invite", "invite_to_group", "invite_to_group", "accept_invite", "accept_invite", "leave_chat"])
        ref = str(r.randint(1, n_rooms + 8)) if action != "send_invite" else r.choice([None, "", "x"])
        log.append((seq * 3, START + timedelta(seconds=seq), None if r.random() < 0.02 else user, action,
                    None if r.random() < 0.02 else target, None if action == "accept_invite" else ref))
    return log


@pytest.mark.parametrize("seed", range(4))
def test_equals_a_replay_one_by_one(spark, seed):
    r = random.Random(seed)
    users = {i: None if i == 2 else f"user{i}" for i in range(1, 7)}
    rooms = [(i, f"Room {i}", r.choice([True, False, None])) for i in range(1, 6)]
    members = sorted({(r.randint(1, 6), r.randint(1, 7), START) for _ in range(12)})
    log = made_up_log(r, 150, 7, 6)
    delivered = log + r.sample(log, 10)  # some requests arrive twice
    r.shuffle(delivered)
    out = replay_chat_requests(
        spark.createDataFrame(delivered, LOG), spark.createDataFrame([*users.items()], "user_id bigint, username string"),
        spark.createDataFrame(rooms, "room_id bigint, room_name string, is_group_chat boolean"),
        spark.createDataFrame(members, "room_id bigint, user_id bigint, joined_at timestamp"))
    inside, rooms_left, deleted, pending, rejected = one_by_one(log, users, rooms, members)
    assert sorted(tuple(x) for x in out.members.collect()) == inside
    assert {x.room_id: (x.room_name, x.is_group_chat) for x in out.rooms.collect()} == rooms_left
    assert {x.room_id for x in out.deleted.collect()} == deleted
    assert sorted(((x.sender_id, x.receiver_id, x.room_id, x.seq) for x in out.pending.collect()), key=str) == sorted(pending, key=str)
    assert {x.seq: x.reason for x in out.rejected.collect()} == rejected


def test_a_used_invite_can_be_sent_again(spark):
    steps = [(1, "send_invite", 2, None), (2, "accept_invite", 1, None), (1, "send_invite", 2, None),
             (2, "leave_chat", None, "1"), (1, "send_invite", 2, None), (2, "accept_invite", 1, None)]
    log = [(i, START, user, action, target, room) for i, (user, action, target, room) in enumerate(steps)]
    out = replay_chat_requests(spark.createDataFrame(log, LOG), spark.createDataFrame([], "user_id bigint, username string"),
                               spark.createDataFrame([], "room_id bigint, room_name string, is_group_chat boolean"),
                               spark.createDataFrame([], "room_id bigint, user_id bigint, joined_at timestamp"))
    assert sorted((x.room_id, x.user_id) for x in out.members.collect()) == [(1, 1), (2, 1), (2, 2)]
    assert {x.seq: x.reason for x in out.rejected.collect()} == {2: "chat_exists"}


def test_room_history_is_for_members_only(spark):
    actions = spark.createDataFrame(
        [(1, START, 1, "send_message", None, "8"), (2, START, 1, "send_message", None, "9x"), (3, START, 2, "send_message", None, "9"),
         (4, START, 3, "send_message", None, "no room"), (5, START, None, "send_message", None, "9")], LOG)
    members = spark.createDataFrame([(9, 1, START), (9, 1, START), (8, 1, START), (8, 2, START)],
                                    "room_id bigint, user_id bigint, joined_at timestamp")
    messages = spark.createDataFrame([(i, room, 2, f"m{i}", START - timedelta(hours=i)) for i, room in enumerate([9, 9, 8])],
                                     "message_id bigint, room_id bigint, sender_id bigint, content string, sent_at timestamp")
    users = spark.createDataFrame([(2, "ben")], "user_id bigint, username string")
    asked = open_rooms(actions)
    assert sorted(map(tuple, asked.collect())) == [(1, 9), (2, 9)]
    rows = member_room_history(asked.union(asked), members, messages, users).orderBy("position").collect()
    assert [(r.requester_id, r.room_id, r.position, r.message_id, r.username) for r in rows] == [
        (1, 9, 1, 1, "ben"), (1, 9, 2, 0, "ben")]
