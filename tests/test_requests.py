"""The request log applied to a table store, compared with a plain replay."""

import os
import tempfile

import pandas as pd
import pytest
from agora.sources.store import TableStore
from agora.sources.tables import SCHEMAS
from tests import brute

BARRED = r"[^A-Za-z0-9 .?,_]"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture()
def folder():
    return os.path.join(tempfile.mkdtemp(prefix="agora-store-"), "tables")


def read(base):
    return {n: brute.load(base, n) for n in ("users", "posts", "comments", "likes", "friends", "user_actions", "actors")}


def replay_accounts(t):
    """Users as dicts by id, and the posts that announce actor links."""
    log = t["user_actions"]
    users = {int(r["user_id"]): {k: v if brute.nn(v) else None for k, v in r.items()}
             for r in t["users"].to_dict("records")}
    details = {r["seq"]: r["details"] for r in brute.log_rows(log, "register")}
    for seq, (uid, name) in brute.register_users(t["users"], log).items():
        d = brute.json.loads(details[seq])
        users[uid] = {c: None for c in t["users"].columns} | {
            "user_id": uid, "username": name,
            **{c: d.get(c) or "" for c in ("first_name", "last_name", "email", "affiliation", "hashtags")}}
    for r in brute.log_rows(log, "update_email", "save_selfie"):
        if r["user_id"] in users and not brute.blank(r["body"]):
            users[r["user_id"]]["email" if r["action"] == "update_email" else "selfie_photo"] = r["body"]
    frame = pd.DataFrame(users.values(), dtype=object)
    for uid, (nconst, photo) in brute.link_actors(frame, log, t["actors"]).items():
        users[uid]["linked_nconst"] = nconst
        users[uid]["profile_photo"] = photo if photo is not None else users[uid]["profile_photo"]
    announced = []
    for r in brute.log_rows(log, "select_photo"):
        name = brute.json.loads(r["details"]).get("actor_name") if r["details"] else None
        if r["user_id"] in users and r["target_name"] in set(t["actors"]["nconst"]) and name:
            announced.append((int(r["user_id"]), f"{users[r['user_id']]['username'] or ''} is now linked to {name}", None))
    frame = pd.DataFrame(users.values(), dtype=object)
    for uid, tags in brute.toggle_interests(frame, log).items():
        users[uid]["hashtags"] = tags
    return users, announced


def test_a_run_broken_off_leaves_the_old_version(spark, data_dir, folder):
    store = TableStore.open(spark, folder, os.path.join(data_dir, "sf0.001"))
    before = store.current().likes.count()
    half = store.begin()
    half.put("likes", half.likes.limit(0))
    half.append("friends", spark.createDataFrame([(1, 2)], SCHEMAS["friends"]))
    assert half.likes.count() == 0
    assert store.current().version == 0 and store.current().likes.count() == before
    done = store.begin()
    done.append("likes", spark.createDataFrame([(10 ** 9, 1, 1)], SCHEMAS["likes"]))
    done.marks["likes_batch"] = 4
    done.commit()
    after = store.current()
    assert after.likes.count() == before + 1 and after.marks == {"likes_batch": 4}
    with pytest.raises(RuntimeError, match="run it again"):
        half.commit()
