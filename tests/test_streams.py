"""Streaming jobs equal the batch result, also when input arrives in two parts
with a restart from the checkpoint in between and redelivered rows."""

import json
import os
import shutil
import tempfile
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from agora.operators import chat
from agora.sources.store import Changes, TableStore
from agora.sources.tables import SCHEMAS, load_table
from agora.streaming import jobs
from agora.streaming.posts import incoming_posts


def _split_folder(src: str) -> tuple[str, str, str]:
    folder = tempfile.mkdtemp(prefix="agora-stream-in-")
    shutil.copy(os.path.join(src, "users.parquet"), os.path.join(folder, "users.parquet"))
    log = pq.read_table(os.path.join(src, "user_actions.parquet")).sort_by("seq")
    half = log.num_rows // 2
    first, second = log.slice(0, half), log.slice(half)
    # The second part repeats a few rows of the first, as a redelivery would.
    second = pa.concat_tables([first.slice(max(half - 20, 0)), second])
    part2 = os.path.join(folder, "user_actions-2.parquet")
    pq.write_table(first, os.path.join(folder, "user_actions-1.parquet"))
    return folder, part2, second


@pytest.fixture()
def store():
    return os.path.join(tempfile.mkdtemp(prefix="agora-stream-out-"), "tables")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stored_messages_across_restart(spark, sf001, store):
    folder, part2, second = _split_folder(sf001)
    shutil.copy(os.path.join(sf001, "chat_messages.parquet"), folder)
    jobs.store_chat_messages(spark, folder, store)
    pq.write_table(second, part2)
    got = jobs.store_chat_messages(spark, folder, store).collect()
    want, _ = jobs.chat_messages(load_table(spark, sf001, "user_actions"), load_table(spark, sf001, "users"))
    assert len(got) == len({r.seq for r in got})
    assert sorted(map(tuple, got)) == sorted(map(tuple, want.collect()))
    # The message table holds the old and the new rows, each under an id of its own.
    messages = TableStore(spark, store).current().chat_messages.select("message_id", "content").collect()
    assert len({r.message_id for r in messages}) == len(messages)
    assert len(messages) == len(got) + load_table(spark, sf001, "chat_messages").count()


def test_presence_across_restart(spark, sf001, store):
    folder, part2, second = _split_folder(sf001)
    jobs.presence_stream(spark, folder, store)
    pq.write_table(second, part2)
    got = jobs.presence_stream(spark, folder, store)
    want = chat.presence(load_table(spark, sf001, "user_actions"))
    assert rows(got) == rows(want)


def test_ingested_posts_across_restart(spark, sf001, store):
    folder = tempfile.mkdtemp(prefix="agora-stream-in-")
    for name in ("users", "posts"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    topic = pq.read_table(os.path.join(sf001, "post_stream.parquet"))
    half = topic.num_rows // 2
    pq.write_table(topic.slice(0, half), os.path.join(folder, "post_stream-1.parquet"))
    first = jobs.ingest_post_stream(spark, folder, store).count()
    # The second part starts with records already delivered in the first.
    pq.write_table(pa.concat_tables([topic.slice(max(half - 10, 0), 10), topic.slice(half)]),
                   os.path.join(folder, "post_stream-2.parquet"))
    got = jobs.ingest_post_stream(spark, folder, store).collect()
    keys = [(r.topic, r.kafka_partition, r.kafka_offset) for r in got]
    good, _ = incoming_posts(load_table(spark, sf001, "post_stream"))
    want = {(r.topic, r.kafka_partition, r.kafka_offset) for r in good.collect()}
    assert len(keys) == len(set(keys)) and set(keys) == want and first <= len(got)
    ids = [r.post_id for r in got]
    top = pq.read_table(os.path.join(sf001, "posts.parquet")).column("post_id").to_pylist()
    assert len(set(ids)) == len(ids) and min(ids) > max(top)
    assert len({r.user_id for r in got if r.source == "BlueSky"}) == 1
    posts = TableStore(spark, store).current().posts.select("post_id").collect()
    assert sorted(r.post_id for r in posts) == sorted(top + ids)


def test_second_store_starts_from_the_first_record(spark, sf001):
    counts = {jobs.presence_stream(spark, sf001, os.path.join(tempfile.mkdtemp(prefix="agora-stream-out-"), "t")).count()
              for _ in range(2)}
    assert len(counts) == 1 and counts.pop() > 0


def test_a_batch_that_broke_off_between_two_writes_is_stored_once(spark, store, monkeypatch):
    """Two posts and a new source account, made up for the test."""
    folder = tempfile.mkdtemp(prefix="agora-stream-in-")
    records = [("Bluesky-Kafka", 0, i, None, json.dumps(
        {"username": "u", "post_text": f"text {i}", "content_type": "t", "source_site": "s", "author": {"displayName": "d"}}))
        for i in range(2)]
    for name, given in (("users", [(7, "somebody")]), ("posts", [(40, 7, None, "old", None, None)]), ("post_stream", records)):
        df = spark.createDataFrame(given, StructType(SCHEMAS[name].fields[:len(given[0])]))
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    append = Changes.append

    def broken(self, name, df):
        if name == "posts":
            raise OSError("the disk is gone")
        return append(self, name, df)

    monkeypatch.setattr(Changes, "append", broken)
    with pytest.raises(StreamingQueryException):
        jobs.ingest_post_stream(spark, folder, store)
    before = TableStore(spark, store).current()
    assert (before.posts.count(), before.users.count()) == (1, 1)
    monkeypatch.undo()
    for _ in range(2):
        assert sorted(r.post_id for r in jobs.ingest_post_stream(spark, folder, store).collect()) == [41, 42]
    after = TableStore(spark, store).current()
    assert rows(after.posts.select("post_id", "user_id")) == [(40, 7), (41, 8), (42, 8)]
    assert rows(after.users.select("user_id", "username")) == [(7, "somebody"), (8, "BlueSky")]


@pytest.mark.parametrize("slack", [40, 10_000])
def test_sockets_and_invites_that_arrive_out_of_order(spark, store, slack):
    """Events of a made-up log arrive in six batches, each up to 40 places away from its own."""
    rng = np.random.default_rng(slack)
    log = []
    for seq in range(1, 401):
        user, other, socket = (int(x) for x in rng.integers(0, 12, 3))
        kind = ["connect", "disconnect", "send_invite"][seq % 3]
        log.append((seq, None, user, kind, f"s{socket}" if kind != "send_invite" else None, "12abc",
                    other if kind == "send_invite" else None))
    folder = tempfile.mkdtemp(prefix="agora-stream-in-")
    schema = StructType(SCHEMAS["user_actions"].fields[:7])
    users = spark.createDataFrame([(i, f"user {i}") for i in range(10)], "user_id bigint, username string")
    users.write.parquet(os.path.join(folder, "users.parquet"))
    order = np.argsort(np.arange(400) + rng.uniform(0, 39, 400))
    for n, part in enumerate(np.array_split(order, 6)):
        arrived = [log[i] for i in part] + [log[part[0]]]
        spark.createDataFrame(arrived, schema).write.parquet(os.path.join(folder, f"user_actions-{n}.parquet"))
        if n in (0, 3):  # what has arrived so far is followed up before the rest comes
            jobs.presence_stream(spark, folder, store, slack)
    got = jobs.notification_stream(spark, folder, store, slack)
    everything = spark.createDataFrame(log, schema)
    want = rows(chat.notify_receivers(everything, users))
    assert rows(got) == want and len(want) > 20
    current = TableStore(spark, store).current()
    assert rows(current.online_users) == rows(chat.presence(everything))
    if slack == 40:
        assert current.waiting_events.count() <= 40 and current.open_sockets.count() <= 12


def test_jobs_that_write_to_one_store_at_once_lose_nothing(spark, sf001, store):
    work = [jobs.ingest_post_stream, jobs.store_chat_messages, jobs.presence_stream]
    with ThreadPoolExecutor(len(work)) as pool:
        together = [*pool.map(lambda job: rows(job(spark, sf001, store=store)), work)]
    alone = tempfile.mkdtemp(prefix="agora-store-")
    apart = [rows(job(spark, sf001, store=alone)) for job in work]
    assert [len(t) for t in together] == [len(a) for a in apart]
    assert together[1:] == apart[1:]
