"""Plain-Python statements of the queries, written row by row from their
definitions, used as independent oracles on small tables.

Nothing here is tuned or distributed: each function replays the rule as
literally as possible over pandas frames.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections import defaultdict

import numpy as np
import pandas as pd


def load(base: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def nn(v) -> bool:
    """Not null (None, NaN and NaT count as null)."""
    if v is None:
        return False
    try:
        return not pd.isna(v)
    except (TypeError, ValueError):
        return True


def strip(s: str) -> str:
    return s.strip()


def tags(s, lower: bool = False) -> list[str]:
    if not nn(s):
        return []
    out = [strip(t) for t in s.split(",")]
    out = [t for t in out if t != ""]
    return [t.lower() for t in out] if lower else out


def blank(s) -> bool:
    return (not nn(s)) or strip(s) == ""


def leading_int(s):
    if not nn(s):
        return None
    m = re.match(r"^\s*([+-]?[0-9]+)", s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def log_rows(actions: pd.DataFrame, *kinds: str) -> list[dict]:
    a = actions[actions["action"].isin(kinds)].drop_duplicates("seq").sort_values("seq")
    return [{k: (v if nn(v) else None) for k, v in r.items()} for r in a.to_dict("records")]


# Ranking ---------------------------------------------------------------------

def social_rank(friends: pd.DataFrame, backlinks: bool = False, tol=0.1, rounds=16) -> dict:
    e = {(int(r.follower), int(r.followed)) for r in friends.itertuples()
         if nn(r.follower) and nn(r.followed)}
    if backlinks:
        srcs = {s for s, _ in e}
        e |= {(d, s) for s, d in e if d not in srcs}
    verts = {v for pair in e for v in pair}
    out = defaultdict(int)
    followers = defaultdict(list)
    for s, d in e:
        out[s] += 1
        followers[d].append(s)
    r = {v: 1.0 for v in verts}
    for _ in range(rounds):
        nr = {}
        for v in verts:
            if followers[v]:
                nr[v] = 0.15 + 0.85 * sum(r[u] / out[u] for u in followers[v])
            else:
                nr[v] = 0.0
        delta = max((abs(nr[v] - r[v]) for v in verts), default=0.0)
        r = nr
        if delta < tol:
            break
    return r


def friend_suggestions(friends: pd.DataFrame) -> dict:
    rows = [(int(r.follower), int(r.followed)) for r in friends.itertuples()
            if nn(r.follower) and nn(r.followed)]
    follows = set(rows)
    out_rows = defaultdict(list)
    for s, d in rows:
        out_rows[s].append(d)
    strength = defaultdict(int)
    for u, m in rows:
        for c in out_rows[m]:
            if c != u and (u, c) not in follows:
                strength[(u, c)] += 1
    return dict(strength)


def post_weights(users, posts, likes, tol=0.1, rounds=16) -> dict:
    """Adsorption over users, tags and posts, state as dicts of dicts."""
    edges = defaultdict(float)          # (src, dst) -> weight; nodes are ('u'|'t'|'p', id)

    def add_family(src, targets, total):
        if targets:
            for t in targets:
                edges[(src, t)] += total / len(targets)

    eng = set()
    for r in posts.itertuples():
        if nn(r.user_id) and nn(r.post_id):
            eng.add((int(r.user_id), int(r.post_id)))
    for r in likes.itertuples():
        if nn(r.user_id) and nn(r.post_id):
            eng.add((int(r.user_id), int(r.post_id)))
    user_tags = {int(r.user_id): tags(r.hashtags) for r in users.itertuples()}
    post_tags = {int(r.post_id): tags(r.hashtags) for r in posts.itertuples()}
    by_user = defaultdict(list)
    by_post = defaultdict(list)
    for u, p in eng:
        by_user[u].append(("p", p))
        by_post[p].append(("u", u))
    for u, ts in user_tags.items():
        add_family(("u", u), [("t", t) for t in ts], 0.3)
    for u, ps in by_user.items():
        add_family(("u", u), ps, 0.4)
    tag_targets = defaultdict(list)
    for u, ts in user_tags.items():
        for t in ts:
            tag_targets[t].append(("u", u))
    for p, ts in post_tags.items():
        for t in ts:
            tag_targets[t].append(("p", p))
    for t, targets in tag_targets.items():
        add_family(("t", t), targets, 1.0)
    post_targets = defaultdict(list)
    for p, us in by_post.items():
        post_targets[p].extend(us)
    for p, ts in post_tags.items():
        post_targets[p].extend(("t", t) for t in ts)
    for p, targets in post_targets.items():
        add_family(("p", p), targets, 1.0)
    into = defaultdict(list)
    for (s, d), w in edges.items():
        into[d].append((s, w))
    labels = {}                          # node -> {user: weight}, posts and tags only
    all_users = {n[1] for n in list(into) + [s for s, _ in edges] if n[0] == "u"}
    for _ in range(rounds):
        new = {}
        for node, ins in into.items():
            if node[0] == "u":
                continue
            s = defaultdict(float)
            for src, w in ins:
                if src[0] == "u":
                    s[src[1]] += w
                else:
                    for u, lw in labels.get(src, {}).items():
                        s[u] += w * lw
            tot = sum(s.values())
            new[node] = {u: v / tot for u, v in s.items() if v != 0} if tot > 0 else {}
        delta = 0.0
        for node in set(new) | set(labels):
            a, b = new.get(node, {}), labels.get(node, {})
            for u in set(a) | set(b):
                delta = max(delta, abs(a.get(u, 0.0) - b.get(u, 0.0)))
        labels = new
        if delta < tol:
            break
    del all_users
    return {(n[1], u): w for n, lab in labels.items() if n[0] == "p" for u, w in lab.items() if w != 0}


def visible(users, posts, friends) -> set:
    viewers = {int(u) for u in users["user_id"] if nn(u)}
    follows = {(int(r.follower), int(r.followed)) for r in friends.itertuples()
               if nn(r.follower) and nn(r.followed)}
    ut = {int(r.user_id): set(tags(r.hashtags, lower=True)) for r in users.itertuples()}
    by_author = defaultdict(list)
    for r in posts.itertuples():
        by_author[int(r.user_id)].append(int(r.post_id))
    pt = {int(r.post_id): set(tags(r.hashtags, lower=True)) for r in posts.itertuples()}
    fed = [int(r.post_id) for r in posts.itertuples() if r.source == "FederatedPosts"]
    tag_posts = defaultdict(set)
    for p, ts in pt.items():
        for t in ts:
            tag_posts[t].add(p)
    out = set()
    for v in viewers:
        out.update((v, p) for p in by_author.get(v, []))
        out.update((v, p) for p in fed)
        for t in ut.get(v, ()):
            out.update((v, p) for p in tag_posts[t])
    for v, a in follows:
        if v in viewers:
            out.update((v, p) for p in by_author.get(a, []))
    return out


def home_feed(users, posts, likes, friends, comments, weights: dict, limit=10, offset=0) -> list:
    vis = visible(users, posts, friends)
    weighted = {p for p, _ in weights}
    per_viewer = defaultdict(list)
    for v, p in vis:
        if p in weighted:
            per_viewer[v].append((-round(weights.get((p, v), 0.0), 9), p))
    out = []
    for v, lst in per_viewer.items():
        lst.sort()
        page = lst[offset:offset + limit]
        for i, (nw, p) in enumerate(page, start=1):
            out.append((v, i, p, -nw + 0.0, len(page) == limit))
    return out


# Threads ---------------------------------------------------------------------

def comment_threads(comments: pd.DataFrame) -> dict:
    c = {int(r.comment_id): r for r in comments.itertuples()}
    out = {}
    for cid in c:
        path = [cid]
        seen = {cid}
        cur = cid
        ok = True
        while True:
            r = c[cur]
            par = int(r.parent_id)
            if par == -1 or par not in c or int(c[par].post_id) != int(r.post_id):
                break
            if par in seen:
                ok = False
                break
            seen.add(par)
            path.append(par)
            cur = par
        if ok:
            path.reverse()
            out[cid] = (path[0], len(path) - 1, tuple(path))
    return out


# Change logs -----------------------------------------------------------------

def friend_changes(friends, users, actions):
    names = {}
    for r in users.sort_values("user_id").itertuples():
        if nn(r.username):
            names.setdefault(strip(r.username).lower(), int(r.user_id))
    rows = [(r.followed, r.follower) for r in friends.itertuples()]
    edges = {(int(f), int(d)) for d, f in rows if nn(d) and nn(f)}   # (follower, followed)
    touched_state = {}
    accepted = []
    for r in log_rows(actions, "add_friend", "remove_friend"):
        u = r["user_id"]
        t = names.get(strip(r["target_name"]).lower()) if nn(r["target_name"]) else None
        if u is None or t is None or t == u:
            continue
        u = int(u)
        key = (min(u, t), max(u, t))
        if key in touched_state:
            follows = touched_state[key]
        else:
            follows = (u, t) in edges
        if r["action"] == "add_friend" and not follows:
            touched_state[key] = True
            accepted.append((r["seq"], u, t, True))
        elif r["action"] == "remove_friend" and follows:
            touched_state[key] = False
            accepted.append((r["seq"], u, t, False))
        elif key in touched_state:
            pass
    kept = [(d, f) for d, f in rows
            if not (nn(d) and nn(f) and (min(int(d), int(f)), max(int(d), int(f))) in touched_state)]
    for (a, b), on in touched_state.items():
        if on:
            kept += [(a, b), (b, a)]
    return kept, accepted


def presence(actions: pd.DataFrame, upto=None) -> dict:
    sock_of = {}
    for r in log_rows(actions, "connect", "disconnect"):
        if upto is not None and r["seq"] >= upto:
            break
        if r["action"] == "connect":
            if r["user_id"] is not None and r["socket_id"] is not None:
                sock_of[int(r["user_id"])] = r["socket_id"]
        elif r["socket_id"] is not None:
            for u in [u for u, s in sock_of.items() if s == r["socket_id"]]:
                del sock_of[u]
    return sock_of


def rosters(members: pd.DataFrame) -> dict:
    m = defaultdict(set)
    for r in members.itertuples():
        m[int(r.room_id)].add(int(r.user_id))
    return m


def validate_invites(actions, members) -> dict:
    m = rosters(members)
    sets = {frozenset(s) for s in m.values()}
    out = {}
    for r in log_rows(actions, "send_invite", "invite_to_group"):
        s, t = r["user_id"], r["target_id"]
        room = leading_int(r["room_ref"])
        if s is None or t is None:
            reason = "missing_id"
        elif s == t:
            reason = "self_invite"
        elif room is None:
            reason = "chat_exists" if frozenset((int(s), int(t))) in {x for x in sets if len(x) == 2} \
                else None
        elif int(t) in m.get(room, set()):
            reason = "already_member"
        elif int(s) not in m.get(room, set()):
            reason = "not_member"
        elif frozenset(m.get(room, set()) | {int(t)}) in sets:
            reason = "duplicate_group"
        else:
            reason = None
        out[r["seq"]] = (s, t, room, reason is None, reason)
    return out


def toggle_interests(users, actions) -> dict:
    known = {int(u): h for u, h in zip(users["user_id"], users["hashtags"])}
    state = {}
    order = {}
    for r in log_rows(actions, "toggle_tag"):
        u = r["user_id"]
        if u is None or int(u) not in known or blank(r["body"]):
            continue
        u = int(u)
        if u not in state:
            state[u] = tags(known[u])
            order[u] = {}
        tag = strip(r["body"])
        order[u][tag] = r["seq"]
    out = {}
    for u, start in state.items():
        counts = defaultdict(int)
        for r in log_rows(actions, "toggle_tag"):
            if r["user_id"] is not None and int(r["user_id"]) == u and not blank(r["body"]):
                counts[strip(r["body"])] += 1
        kept = [t for t in start if t not in counts]
        ends = sorted((order[u][t], t) for t, n in counts.items() if ((t in start) + n) % 2 == 1)
        out[u] = ",".join(kept + [t for _, t in ends])
    return out


def register_users(users, actions) -> dict:
    taken = {u.lower() for u in users["username"] if nn(u)}
    top = int(users["user_id"].max())
    out = {}
    for r in log_rows(actions, "register"):
        try:
            d = json.loads(r["details"]) if r["details"] is not None else None
        except ValueError:
            d = None
        if not isinstance(d, dict):
            continue
        name = d.get("username")
        if not isinstance(name, str) or blank(name) or name.lower() in taken:
            continue
        taken.add(name.lower())
        top += 1
        out[r["seq"]] = (top, name)
    return out


def search_posts(posts, actions) -> set:
    out = set()
    texts = [(int(p), t) for p, t in zip(posts["post_id"], posts["text_content"])]
    for r in log_rows(actions, "search"):
        words = [w for w in re.split(r"\s+", r["body"] or "") if w]
        if not words:
            continue
        for p, t in texts:
            if nn(t) and all(w in t for w in words):
                out.add((r["seq"], p))
    return out


def knn(vecs: dict, k: int, exclude_self=True) -> dict:
    ids = sorted(vecs)
    mat = {i: np.asarray(vecs[i], dtype=np.float64) for i in ids}
    out = {}
    for q in ids:
        cands = []
        for c in ids:
            if (exclude_self and c == q) or len(mat[c]) != len(mat[q]):
                continue
            d = float(((mat[q] - mat[c]) ** 2).sum())
            cands.append((d, c))
        cands.sort()
        out[q] = cands[:k]
    return out


def approx_equal(a: float, b: float, tol: float = 1e-9) -> bool:
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


# Streams -----------------------------------------------------------------------

def _nonempty(d, key) -> bool:
    return isinstance(d, dict) and isinstance(d.get(key), str) and d.get(key) != ""


def parse_posts(stream: pd.DataFrame) -> dict:
    """Normalised rows keyed by (topic, partition, offset), both topics."""
    out = {}
    for r in stream.drop_duplicates(["topic", "kafka_partition", "kafka_offset"]).itertuples():
        key = (r.topic, int(r.kafka_partition), int(r.kafka_offset))
        try:
            v = json.loads(r.value) if isinstance(r.value, str) else None
        except ValueError:
            v = None
        if not isinstance(v, dict):
            continue
        if r.topic == "FederatedPosts":
            pj = v.get("post_json")
            if not isinstance(pj, dict) or not all(
                    _nonempty(pj, k) for k in ("username", "post_text", "content_type", "source_site")):
                continue
            att = pj.get("attach")
            image = att if isinstance(att, str) else (
                att.get("url") if isinstance(att, dict) and isinstance(att.get("url"), str) else None)
            out[key] = (pj["username"], pj["source_site"],
                        f"{pj['username']} on {pj['source_site']}: {pj['post_text']}", image,
                        "FederatedPosts")
        elif r.topic == "Bluesky-Kafka":
            if not all(_nonempty(v, k) for k in ("username", "post_text", "content_type", "source_site")):
                continue
            if not _nonempty(v.get("author"), "displayName"):
                continue
            name = v["author"]["displayName"]
            image = v["uri"] if _nonempty(v, "uri") else None
            out[key] = (name, v["source_site"], f"{name} on BlueSky: {v['post_text']}", image, "BlueSky")
    return out


def record_invites(actions, members) -> dict:
    verdicts = validate_invites(actions, members)
    pending = {}
    for seq in sorted(verdicts):
        s, t, room, ok, _ = verdicts[seq]
        if ok and (s, t) not in pending:
            pending[(s, t)] = (room, seq)
    return pending


def link_actors(users, actions, actors) -> dict:
    known = set(int(u) for u in users["user_id"])
    nconsts = set(actors["nconst"])
    out = {}
    for r in log_rows(actions, "select_photo"):
        if r["user_id"] is None or int(r["user_id"]) not in known or r["target_name"] not in nconsts:
            continue
        out[int(r["user_id"])] = (r["target_name"], r["body"])
    return out


def interest_graph(users, posts, likes, friends) -> dict:
    edges = defaultdict(float)

    def add(src, targets, total):
        for t in targets:
            edges[(src, t)] += total / len(targets)

    eng = set()
    for df in (posts, likes):
        for r in df.itertuples():
            if nn(r.user_id) and nn(r.post_id):
                eng.add((int(r.user_id), int(r.post_id)))
    ut = {int(r.user_id): tags(r.hashtags) for r in users.itertuples()}
    pt = {int(r.post_id): tags(r.hashtags) for r in posts.itertuples()}
    fr = defaultdict(list)
    for r in friends.itertuples():
        if nn(r.follower) and nn(r.followed):
            fr[int(r.follower)].append(("u", str(int(r.followed))))
            fr[int(r.followed)].append(("u", str(int(r.follower))))
    by_user = defaultdict(list)
    by_post = defaultdict(list)
    for u, p in eng:
        by_user[u].append(("p", str(p)))
        by_post[p].append(("u", str(u)))
    tag_t = defaultdict(list)
    for u, ts in ut.items():
        if ts:
            add(("u", str(u)), [("t", t) for t in ts], 0.3)
        for t in ts:
            tag_t[t].append(("u", str(u)))
    for p, ts in pt.items():
        for t in ts:
            tag_t[t].append(("p", str(p)))
    for u, ps in by_user.items():
        add(("u", str(u)), ps, 0.4)
    for u, fs in fr.items():
        add(("u", str(u)), fs, 0.3)
    for t, targets in tag_t.items():
        add(("t", t), targets, 1.0)
    post_t = defaultdict(list)
    for p, us in by_post.items():
        post_t[p].extend(us)
    for p, ts in pt.items():
        post_t[p].extend(("t", t) for t in ts)
    for p, targets in post_t.items():
        if targets:
            add(("p", str(p)), targets, 1.0)
    return {(a[0], a[1], b[0], b[1]): w for (a, b), w in edges.items()}
