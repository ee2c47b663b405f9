"""Queries compared with plain-Python replays of their rules, on the regular
small tables and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from agora.plans import ranking, social
from tests import brute

DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_social_rank(spark, base):
    want = brute.social_rank(brute.load(base, "friends"))
    got = {r.user_id: r.social_rank for r in ranking.social_rank(spark, base).collect()}
    assert set(got) == set(want)
    assert all(brute.approx_equal(got[k], want[k]) for k in want)


def test_social_rank_backlinks(spark, base):
    want = brute.social_rank(brute.load(base, "friends"), backlinks=True)
    got = {r.user_id: r.social_rank for r in ranking.social_rank_backlinks(spark, base).collect()}
    assert set(got) == set(want)
    assert all(brute.approx_equal(got[k], want[k]) for k in want)


def test_friend_suggestions(spark, base):
    want = brute.friend_suggestions(brute.load(base, "friends"))
    got = {(r.user_id, r.recommendation): r.strength
           for r in ranking.friend_suggestions(spark, base).collect()}
    assert got == want


def test_post_weights_exact(spark, base):
    want = brute.post_weights(brute.load(base, "users"), brute.load(base, "posts"),
                              brute.load(base, "likes"))
    got = {(r.post_id, r.user_id): r.weight for r in ranking.post_weights(spark, base).collect()}
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def test_post_weights_pruned_within_tolerance(spark, base):
    exact = {(r.post_id, r.user_id): r.weight for r in ranking.post_weights(spark, base).collect()}
    got = {(r.post_id, r.user_id): r.weight
           for r in ranking.post_weights_pruned(spark, base).collect()}
    for key, w in exact.items():
        if w >= 0.01:
            assert key in got and abs(got[key] - w) <= 0.005
        elif key in got:
            assert abs(got[key] - w) <= 0.005
    assert set(got) <= set(exact)
    sums = {}
    for (p, _), w in got.items():
        sums[p] = sums.get(p, 0.0) + w
    assert max(sums.values()) <= 1 + 1e-6


def test_home_feed(spark, base):
    users, posts = brute.load(base, "users"), brute.load(base, "posts")
    got_rows = social.home_feed(spark, base).collect()
    weights = {(r.post_id, r.user_id): r.weight for r in ranking.post_weights(spark, base).collect()}
    want = brute.home_feed(users, posts, brute.load(base, "likes"), brute.load(base, "friends"),
                           brute.load(base, "comments"), weights)
    got = sorted((r.viewer_id, r.position, r.post_id, r.weight, r.has_more) for r in got_rows)
    assert got == sorted(want)
    likes = brute.load(base, "likes")["post_id"].value_counts().to_dict()
    for r in got_rows:
        assert r.likes == likes.get(r.post_id, 0)
        ids = [c.comment_id for c in r.comments]
        assert ids == sorted(ids)


def test_visible_posts(spark, base):
    want = brute.visible(brute.load(base, "users"), brute.load(base, "posts"),
                         brute.load(base, "friends"))
    got = {(r.viewer_id, r.post_id) for r in social.visible_posts(spark, base).collect()}
    assert got == want


def test_comment_threads(spark, base):
    want = brute.comment_threads(brute.load(base, "comments"))
    got = {r.comment_id: (r.root_id, r.depth, tuple(r.path))
           for r in social.comment_threads(spark, base).collect()}
    assert got == want


def test_apply_friend_changes(spark, base):
    kept, _ = brute.friend_changes(brute.load(base, "friends"), brute.load(base, "users"),
                                   brute.load(base, "user_actions"))

    def norm(rows):
        return sorted((-1 if not brute.nn(d) else int(d), -1 if not brute.nn(f) else int(f))
                      for d, f in rows)

    got = [(r.followed, r.follower) for r in social.apply_friend_changes(spark, base).collect()]
    assert norm(got) == norm(kept)


def test_presence_and_online_friends(spark, base):
    want = brute.presence(brute.load(base, "user_actions"))
    got = {r.user_id: r.socket_id for r in social.presence(spark, base).collect()}
    assert got == want


def test_invite_notifications(spark, base):
    actions = brute.load(base, "user_actions")
    users = brute.load(base, "users")
    names = dict(zip(users["user_id"], users["username"]))
    want = {}
    for r in brute.log_rows(actions, "send_invite", "invite_to_group"):
        if r["user_id"] is None or r["target_id"] is None:
            continue
        online = brute.presence(actions, upto=r["seq"])
        if int(r["target_id"]) in online:
            want[r["seq"]] = (online[int(r["target_id"])], brute.leading_int(r["room_ref"]))
    got = {r.seq: (r.socket_id, r.room_id) for r in social.invite_notifications(spark, base).collect()}
    assert got == want
    assert names is not None


def test_validate_invites(spark, base):
    want = brute.validate_invites(brute.load(base, "user_actions"), brute.load(base, "chat_members"))
    got = {r.seq: (r.sender_id, r.receiver_id, r.room_id, r.is_valid, r.reason)
           for r in social.validate_invites(spark, base).collect()}
    assert got == want


def test_toggle_interests(spark, base):
    want = brute.toggle_interests(brute.load(base, "users"), brute.load(base, "user_actions"))
    got = {r.user_id: r.hashtags for r in social.toggle_interests(spark, base).collect()}
    assert got == want


def test_register_users(spark, base):
    want = brute.register_users(brute.load(base, "users"), brute.load(base, "user_actions"))
    got = {r.seq: (r.user_id, r.username) for r in social.register_users(spark, base).collect()}
    assert got == want


def test_search_posts(spark, base):
    want = brute.search_posts(brute.load(base, "posts"), brute.load(base, "user_actions"))
    got = {(r.seq, r.post_id) for r in social.search_posts(spark, base).collect()}
    assert got == want


def test_text_neighbours(spark, base):
    e = brute.load(base, "embeddings")
    vecs = {int(i): v for i, v in zip(e["vec_id"], e["embedding"]) if v is not None}
    want = brute.knn(vecs, 5)
    got = {}
    for r in social.text_neighbours(spark, base).collect():
        got.setdefault(r.vec_id, []).append((r.rank, r.neighbour_id, r.distance))
    assert set(got) == {q for q, c in want.items() if c}
    for q, cands in want.items():
        rows = sorted(got.get(q, []))
        assert [n for _, n, _ in rows] == [c for _, c in cands]
        assert all(brute.approx_equal(d, w) for (_, _, d), (w, _) in zip(rows, cands))


def test_parse_posts(spark, base):
    want = brute.parse_posts(brute.load(base, "post_stream"))
    got = {}
    for df in (social.parse_federated_posts(spark, base), social.parse_bluesky_posts(spark, base)):
        for r in df.collect():
            got[(r.topic, r.kafka_partition, r.kafka_offset)] = (
                r.username, r.source_site, r.text_content, r.image_url, r.source)
    assert got == want


def test_ingest_post_stream(spark, base):
    parsed = brute.parse_posts(brute.load(base, "post_stream"))
    want = {k for k, v in parsed.items() if "pebble-net" not in v[2]}
    rows = social.ingest_post_stream(spark, base).collect()
    assert {(r.topic, r.kafka_partition, r.kafka_offset) for r in rows} == want
    top = int(brute.load(base, "posts")["post_id"].max())
    ids = [r.post_id for r in rows]
    assert len(set(ids)) == len(ids) and min(ids) > top
    assert all(r.hashtags is None for r in rows)
    users = brute.load(base, "users")
    for r in rows:
        named = users[users["username"] == r.source]["user_id"]
        if len(named):
            assert r.user_id == int(named.min())
    again = social.ingest_post_stream(spark, base).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_publish_local_posts(spark, base):
    import json
    posts = brute.load(base, "posts")
    users = brute.load(base, "users")
    names = dict(zip(users["user_id"], users["username"]))
    got = {r.post_id: json.loads(r.value) for r in social.publish_local_posts(spark, base).collect()}
    local = posts[posts["source"].isna() | (posts["source"] == "local")]
    assert set(got) == set(int(p) for p in local["post_id"])
    for r in local.itertuples():
        pj = got[int(r.post_id)]["post_json"]
        assert pj["post_uuid_within_site"] == int(r.post_id)
        assert pj["post_text"] == r.text_content and pj["source_site"] == "pebble-net"
        if brute.nn(names.get(r.user_id)):
            assert pj["username"] == names[r.user_id]
        if brute.nn(r.image_url):
            low = r.image_url.lower()
            ctype = ("image/jpeg" if low.endswith((".jpg", ".jpeg")) else
                     "image/png" if low.endswith(".png") else "application/octet-stream")
            assert pj["attach"] == {"url": r.image_url, "content_type": ctype}
            assert pj["content_type"] == ctype
        else:
            assert "attach" not in pj and pj["content_type"] == "text/html"


def test_record_invites(spark, base):
    want = brute.record_invites(brute.load(base, "user_actions"), brute.load(base, "chat_members"))
    got = {(r.sender_id, r.receiver_id): (r.room_id, r.seq)
           for r in social.record_invites(spark, base).collect()}
    assert got == want


def test_link_actors(spark, base):
    want = brute.link_actors(brute.load(base, "users"), brute.load(base, "user_actions"),
                             brute.load(base, "actors"))
    got = {r.user_id: (r.linked_nconst, r.profile_photo) for r in social.link_actors(spark, base).collect()}
    assert got == want


def test_interest_graph(spark, base):
    want = brute.interest_graph(brute.load(base, "users"), brute.load(base, "posts"),
                                brute.load(base, "likes"), brute.load(base, "friends"))
    got = {(r.src_type, r.src_id, r.dst_type, r.dst_id): r.weight
           for r in ranking.interest_graph(spark, base).collect()}
    assert set(got) == set(want)
    assert all(brute.approx_equal(got[k], want[k]) for k in want)


def test_top_influencers(spark, base):
    ranks = brute.social_rank(brute.load(base, "friends"))
    order = sorted(ranks, key=lambda u: (-round(ranks[u], 9), u))[:10]
    got = [(r.position, r.user_id) for r in ranking.top_influencers(spark, base).collect()]
    assert sorted(got) == list(enumerate(order, start=1))


def test_export_posts_tsv(spark, base):
    posts = brute.load(base, "posts")

    def text(v):
        if not brute.nn(v):
            return ""
        s = str(int(v)) if isinstance(v, (int, float)) and not isinstance(v, bool) else str(v)
        return s.replace("\t", " ").replace("\r", " ").replace("\n", " ")

    want = sorted(tuple(text(r[c]) for c in ["post_id", "user_id", "image_url", "text_content",
                                             "hashtags", "source"]) for _, r in posts.iterrows())
    got = sorted(tuple(r) for r in social.export_posts_tsv(spark, base).collect())
    assert got == want


def test_match_selfies(spark, base):
    import numpy as np
    from agora.plans.reference_sql import FACE_INDEX_SQL
    from tests.compare import duck
    index = duck(base).sql(FACE_INDEX_SQL).fetchall()
    faces = brute.load(base, "face_vectors")
    good = faces[(faces["confidence"] >= 0.5) & faces["embedding"].notna()]
    best = {}
    for r in good.sort_values(["face_no", "face_id", "detected_at"]).itertuples():
        best.setdefault(r.image_path, r.embedding)
    users = brute.load(base, "users")
    want = {}
    for u in users.itertuples():
        if not brute.nn(u.selfie_photo) or u.selfie_photo == "" or u.selfie_photo not in best:
            continue
        q = np.asarray(best[u.selfie_photo], dtype=np.float64)
        scored = sorted((float(((q - np.asarray(row[6], dtype=np.float64)) ** 2).sum()), row[0], row)
                        for row in index if len(row[6]) == len(q))[:5]
        for rank, (d, _, row) in enumerate(scored, start=1):
            want[(int(u.user_id), rank)] = (row[0], row[1], "" if row[3] is None else str(row[3]),
                                            "" if row[4] is None else str(row[4]), d)
    got = {(r.user_id, r.rank): (r.id, r.nconst, r.birth_year, r.death_year, r.distance)
           for r in social.match_selfies(spark, base).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        assert got[key][:4] == w[:4] and brute.approx_equal(got[key][4], w[4])
