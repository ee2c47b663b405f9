"""Missed messages, site search and the backtest of post weights, compared with plain replays."""

import math
import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from agora.operators.missed import missed_messages
from agora.plans import ranking, social
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def replay_missed(members, actions, names):
    """Go through the log entry by entry and note every message with all who miss it."""
    rooms = defaultdict(set)
    for m in members.itertuples():
        rooms[int(m.room_id)].add(int(m.user_id))
    online, out = {}, {}
    for r in brute.log_rows(actions, "connect", "disconnect", "send_message"):
        if r["action"] == "connect":
            if r["user_id"] is not None and r["socket_id"] is not None:
                online[int(r["user_id"])] = r["socket_id"]
        elif r["action"] == "disconnect":
            online = {u: s for u, s in online.items() if r["socket_id"] is None or s != r["socket_id"]}
        else:
            room = brute.leading_int(r["room_ref"])
            for u in rooms.get(room, ()):
                if u not in online and u != r["user_id"]:
                    n = out[u, room][0] if (u, room) in out else 0
                    out[u, room] = (n + 1, r["seq"], names.get(r["user_id"]) or "Unknown User", r["body"])
    return out


def test_missed_messages_equal_a_replay(spark, base):
    names = {int(u.user_id): u.username if brute.nn(u.username) else None for u in brute.load(base, "users").itertuples()}
    want = replay_missed(brute.load(base, "chat_members"), brute.load(base, "user_actions"), names)
    rows = social.missed_messages(spark, base).collect()
    assert want and len(rows) == len(want)
    assert {(r.user_id, r.room_id): tuple(r)[2:] for r in rows} == want


def test_own_messages_and_replaced_sockets(spark, monkeypatch):
    monkeypatch.setattr("agora.operators.missed.PIECE", 3)
    log = [  # made up for the test: seq, action, user, socket, room
        (1, "send_message", 1, None, "7"), (2, "connect", 1, "a", None), (3, "send_message", 2, None, "7"),
        (4, "connect", 1, "b", None), (5, "disconnect", None, "a", None), (6, "send_message", 2, None, "7"),
        (7, "disconnect", 9, "b", None), (8, "send_message", None, None, "7"), (9, "send_message", 1, None, "7"),
        (10, "send_message", 2, None, "8"), (11, "send_message", 1, None, "7")]
    actions = spark.createDataFrame(log, "seq bigint, action string, user_id bigint, socket_id string, room_ref string")
    messages = actions.where("action = 'send_message'").selectExpr(
        "seq", "cast(room_ref AS bigint) AS room_id", "user_id AS sender_id", "'x' AS username", "'y' AS content")
    members = spark.createDataFrame([(7, 1), (7, 2), (7, 1), (8, 2), (9, 1)], "room_id bigint, user_id bigint")
    got = {(r.user_id, r.room_id): (r.missed, r.last_seq) for r in missed_messages(messages, members, actions).collect()}
    assert got == {(1, 7): (1, 8), (2, 7): (4, 11)}
    assert missed_messages(messages, members.limit(0), actions).count() == 0


def words(text):
    return ["".join(w) for w in re.findall(r"[^\W_]+", text.lower())] if brute.nn(text) else []


def replay_search(questions, entries, k=4):
    bags = [Counter(words(text)) for _, _, text in entries]
    holding = Counter(w for bag in bags for w in bag)

    def weigh(bag):
        weights = {w: n * math.log(len(entries) / holding[w]) for w, n in bag.items() if w in holding}
        length = math.sqrt(sum(v * v for v in weights.values()))
        return {w: v / length for w, v in weights.items()} if length else {}

    vectors = [weigh(bag) for bag in bags]
    out = {}
    for seq, text in questions:
        asked = weigh(Counter(words(text)))
        scored = [(-round(sum(w * v.get(t, 0.0) for t, w in asked.items()), 9), kind, key)
                  for v, (kind, key, _) in zip(vectors, entries)]
        for rank, (score, kind, key) in enumerate(sorted(s for s in scored if s[0] < 0)[:k], 1):
            out[seq, rank] = (kind, key, -score)
    return out


def test_site_search_equals_a_scan(spark, base):
    users = brute.load(base, "users")
    entries = ([("actor", a.nconst, a.primary_name) for a in brute.load(base, "actors").itertuples()]
               + [("post", str(p.post_id), p.text_content) for p in brute.load(base, "posts").itertuples()]
               + [("user", str(u.user_id), " ".join(n for n in (u.username, u.first_name, u.last_name) if brute.nn(n)))
                  for u in users.itertuples()])
    asked = [(r["seq"], r["body"]) for r in brute.log_rows(brute.load(base, "user_actions"), "ask")]
    want = replay_search(asked, entries)
    texts = {(kind, key): text if brute.nn(text) else None for kind, key, text in entries}
    rows = social.site_search(spark, base).collect()
    assert want and {(r.seq, r["rank"]) for r in rows} == set(want)
    for r in rows:
        kind, key, score = want[r.seq, r["rank"]]
        assert (r.kind, r.id, r.text) == (kind, key, texts[kind, key])
        assert abs(r.score - score) < 2e-9


def test_backtest_equals_sorted_rankings(spark, base):
    users, posts, likes, log = (brute.load(base, n) for n in ("users", "posts", "likes", "user_actions"))
    weights = brute.post_weights(users, posts, likes)
    before = {(int(r.user_id), int(r.post_id)) for r in likes.itertuples()}
    after = set(before)
    for r in brute.log_rows(log, "like"):
        if r["user_id"] is not None and r["post_id"] is not None:
            after ^= {(int(r["user_id"]), int(r["post_id"]))}
    author = {int(p.post_id): int(p.user_id) for p in posts.itertuples()}
    known = set(users["user_id"].astype(int))
    want = {}
    for user, post in after - before:
        if user in known and post in author and author[post] != user:
            ranking_of = {p: round(weights.get((p, user), 0.0), 9) for p, a in author.items()
                          if a != user and (user, p) not in before}
            own = ranking_of[post]
            want[user, post] = (own, sum(w > own for w in ranking_of.values()),
                                sum(w == own for w in ranking_of.values()) - 1, len(ranking_of))
    got = {(r.user_id, r.post_id): (round(r.weight, 9), r.better, r.equal, r.candidates)
           for r in ranking.backtest_post_weights(spark, base).collect()}
    assert want and got == want
