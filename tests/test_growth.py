"""What travels and what a task holds must not grow faster than the tables."""

import contextlib
import io

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from agora.operators import chat, inference, text_index


@pytest.fixture
def plain_joins(spark):
    """Joins as planned for large tables, whatever the size of the test's rows."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_texts_of_documents_wait_for_their_questions(spark, plain_joins):
    questions = spark.createDataFrame([(1, "red fox")], "question_id bigint, question string")
    documents = spark.createDataFrame([(i, f"fox {i}") for i in range(9)], "doc_id bigint, text string")
    steps = plan(inference.retrieval_context(questions, documents))
    assert "BroadcastHashJoin [id#" in steps and "SortMergeJoin [id#" not in steps


def test_finds_do_not_travel(spark):
    texts = spark.createDataFrame([(i, f"fox {i}") for i in range(9)], "id bigint, text string")
    searches = spark.createDataFrame([(1, ["fox"]), (2, ["x 1", "fo"])], "seq bigint, words array<string>")
    found = text_index.contains_all(texts, searches)
    assert "Join" not in plan(found) and found.count() == 10


def test_messages_wait_for_those_who_ask(spark, plain_joins):
    ask = spark.createDataFrame([(1, 5)], "requester_id bigint, room_id bigint")
    members = spark.createDataFrame([(5, 1)], "room_id bigint, user_id bigint")
    messages = spark.createDataFrame([(1, 5, 1, "hi")], "message_id bigint, room_id bigint, sender_id bigint, content string")
    users = spark.createDataFrame([(1, "ann")], "user_id bigint, username string")
    shown = chat.member_room_history(ask, members, messages.withColumn("sent_at", F.current_timestamp()), users)
    assert shown.count() == 1 and "BroadcastHashJoin [room_id#" in plan(shown)


def test_a_model_gets_a_bounded_number_of_rows(spark):
    texts = spark.range(0, 2000, 1, 1).selectExpr("id", "'x' text")
    sizes = inference.run_model(texts, "text", lambda: lambda rows: [len(rows)] * len(rows), "n", "bigint", ["id"])
    assert sizes.agg(F.max("n")).first()[0] <= 256
