"""Small hand-built inputs with exact expected results, including odd rows."""

import datetime as dt

import pytest

from agora.functions.text import strict_json
from agora.operators import chat, content, inference
from agora.plans import social
from agora.sources.sinks import write_table
from agora.sources.tables import SCHEMAS


def actions(spark, rows):
    """Request-log rows: (seq, action, user_id, socket_id, room_ref, target_id)."""
    base = dt.datetime(2026, 1, 1)
    data = [(seq, base + dt.timedelta(seconds=seq), uid, act, sock, room, target, None, None,
             None, None) for seq, act, uid, sock, room, target in rows]
    return spark.createDataFrame(data, SCHEMAS["user_actions"])


def friends(spark, pairs):
    return spark.createDataFrame(pairs, "followed bigint, follower bigint")


def test_validate_invites_first_failure(spark):
    members = spark.createDataFrame([(1, 1, None), (1, 2, None), (2, 1, None), (2, 2, None),
                                     (2, 3, None)], "room_id bigint, user_id bigint, joined_at timestamp")
    log = actions(spark, [(1, "send_invite", 1, None, None, 1),
                          (2, "send_invite", 1, None, None, 2),
                          (3, "invite_to_group", 1, None, "1", 3),
                          (4, "invite_to_group", 1, None, "1x", 4),
                          (5, "send_invite", None, None, None, 4),
                          (6, "invite_to_group", 4, None, "1", 5),
                          (7, "invite_to_group", 1, None, "2", 3)])
    got = {r.seq: r.reason for r in chat.validate_invites(chat.invites(log), members).collect()}
    assert got == {1: "self_invite", 2: "chat_exists", 3: "duplicate_group", 4: None,
                   5: "missing_id", 6: "not_member", 7: "already_member"}


def test_presence_superseded_socket(spark):
    log = actions(spark, [(1, "connect", 7, "a", None, None), (2, "connect", 7, "b", None, None),
                          (3, "disconnect", None, "a", None, None),
                          (4, "connect", 8, "c", None, None), (5, "disconnect", 8, "c", None, None),
                          (5, "disconnect", 8, "c", None, None)])
    assert [(r.user_id, r.socket_id) for r in chat.presence(log).collect()] == [(7, "b")]


def test_to_documents_names_are_case_sensitive(spark, tmp_path):
    path = str(tmp_path / "records")
    spark.createDataFrame([("1", "Test description")], "id string, description string") \
        .coalesce(1).write.option("sep", "\t").option("header", True).csv(path)
    docs = content.to_documents(content.read_tsv(spark, path)).collect()
    assert [(d.id, d.document) for d in docs] == [("1", "1 Test description")]
    assert docs[0].metadata == {"id": "1", "description": "Test description"}


def test_tsv_round_trip_flattens_line_breaks(spark, tmp_path):
    df = spark.createDataFrame([(1, "a\tb\nc", None)], "post_id bigint, text string, tag string")
    path = str(tmp_path / "tsv")
    content.write_tsv(df, path)
    back = content.read_tsv(spark, path).collect()
    assert [tuple(r) for r in back] == [("1", "a b c", "")]


class FlakyModel:
    """Made-up model for the test: fails on one input, embeds the rest."""

    def __call__(self, texts):
        if any(t == "boom" for t in texts):
            raise RuntimeError("cannot embed")
        return [[float(len(t))] for t in texts]


def test_inference_isolates_failures(spark):
    df = spark.createDataFrame([(1, "ab"), (2, "boom"), (3, "abc")], "doc_id bigint, text string")
    got = {r.doc_id: (r.embedding, r.error)
           for r in inference.embed_texts(df, "doc_id", "text", FlakyModel).collect()}
    assert got[1] == ([2.0], None) and got[3] == ([3.0], None)
    assert got[2][0] is None and "cannot embed" in got[2][1]


def test_hashing_embedder_matches_in_spark(spark):
    model = inference.HashingEmbedder()
    df = spark.createDataFrame([(1, "Hello hello world"), (2, "")], "doc_id bigint, text string")
    got = {r.doc_id: r.embedding for r in inference.embed_texts(df, "doc_id", "text").collect()}
    assert got[1] == pytest.approx(model(["Hello hello world"])[0])
    assert got[2] == [0.0] * 256


def test_retrieval_context_orders_documents(spark):
    docs = spark.createDataFrame([(1, "red apple"), (2, "green pear"), (3, "red red apple pie")],
                                 "doc_id bigint, text string")
    qs = spark.createDataFrame([(10, "red apple")], "question_id bigint, question string")
    row = inference.retrieval_context(qs, docs, k=2).collect()[0]
    assert row.doc_ids == [1, 3]
    assert row.context == "red apple\n\nred red apple pie"
    assert row.prompt.endswith("Question: red apple\nAnswer:")


def test_answer_questions_picks_the_best_sentence_and_isolates_bad_prompts(spark):
    docs = spark.createDataFrame(
        [(1, "The bridge opened in 1937. It is painted orange."), (2, "Pears grow on trees.")],
        "doc_id bigint, text string")
    qs = spark.createDataFrame([(10, "Which colour is it painted?"), (11, "zzz")],
                               "question_id bigint, question string")
    prompts = inference.retrieval_context(qs, docs, k=2).select("question_id", "prompt")
    odd = spark.createDataFrame([(12, None), (13, "not a prompt")], "question_id bigint, prompt string")
    got = {r.question_id: (r.answer, r.error)
           for r in inference.answer_questions(prompts.unionByName(odd)).collect()}
    assert got[10] == ("It is painted orange.", None)
    assert got[11] == ("", None)
    assert got[12][0] is None and "missing" in got[12][1]
    assert got[13][0] is None and "template" in got[13][1]


def test_embed_faces_keeps_confident_faces_and_isolates_failures(spark):
    # Made-up image bytes and a stand-in detector for the test: each byte
    # value b becomes a face with confidence b / 10; an empty image fails.
    def detector():
        def detect(data):
            if not data:
                raise ValueError("empty image")
            return [(b / 10, [float(b), 0.0]) for b in data]
        return detect

    images = spark.createDataFrame(
        [("a.jpg", bytearray([9, 3, 7])), ("b.jpg", bytearray([2])), ("c.jpg", bytearray())],
        "path string, content binary")
    got = sorted((r.image_path, r.face_id, r.face_no, r.confidence, r.embedding, r.error)
                 for r in inference.embed_faces(images, detector, max_faces=2).collect())
    assert got[:2] == [("a.jpg", "a.jpg-1", 1, 0.9, [9.0, 0.0], None),
                       ("a.jpg", "a.jpg-2", 2, 0.7, [7.0, 0.0], None)]
    assert len(got) == 3 and got[2][0] == "c.jpg" and got[2][1] is None
    assert "empty image" in got[2][5]


def test_presence_at_across_pieces(spark):
    log = actions(spark, [(1, "connect", 7, "a", None, None), (5, "connect", 8, "x", None, None),
                          (40, "disconnect", None, "x", None, None),
                          (90, "connect", 7, "b", None, None), (95, "disconnect", None, "a", None, None)])
    probes = spark.createDataFrame([(2, 7), (50, 7), (50, 8), (91, 7), (96, 7), (3, 9)],
                                   "seq bigint, user_id bigint")
    for buckets in (1, 4, 100):
        got = sorted((r.seq, r.user_id, r.socket_id)
                     for r in chat.presence_at(log, probes, buckets=buckets).collect())
        assert got == [(2, 7, "a"), (50, 7, "a"), (91, 7, "b"), (96, 7, "b")]


def test_lookup_and_bounds(spark):
    df = spark.createDataFrame([(1, 1950, 2000), (2, 1949, 1990), (3, 1960, None)],
                               "k int, born int, died int")
    keys = spark.createDataFrame([(1,), (3,), (3,)], "k int")
    assert sorted(r.k for r in content.lookup(df, keys, ["k"]).collect()) == [1, 3]
    assert [r.k for r in content.within_bounds(df, "born", 1950, "died", 2000).collect()] == [1]


def test_read_actor_catalog(spark, tmp_path):
    path = tmp_path / "actors.csv"
    # Made-up catalog rows for the test.
    path.write_text('row,nconst,name,birth,death,path\n'
                    '0,nx1,Ann, 1950 ,"",raw/faces/nx1.jpg\n'
                    '1,nx2,Bo,c.1940,,faces/nx2.jpg\n')
    got = [tuple(r) for r in content.read_actor_catalog(spark, str(path)).orderBy("nconst").collect()]
    assert got == [("nx1", "Ann", 1950, None, "faces/nx1.jpg"), ("nx2", "Bo", None, None, "faces/nx2.jpg")]


def test_json_with_anything_after_it_is_rejected(spark):
    # Deliberately damaged texts.
    texts = ['{"a": 1}', '{"a": 1} junk', '{"a": 1', '1,"end"', "[1]", "", None, ' {"a": [2, "end"]} ']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.i for r in rows.where(strict_json("t").isNotNull()).orderBy("i").collect()] == [0, 4, 7]


def test_post_ending_in_a_newline_is_invalid(spark):
    posts = spark.createDataFrame([(1, "hello\n"), (2, "hello"), (3, "a\tb")], "post_id bigint, text_content string")
    assert [r.post_id for r in content.validate_posts(posts).where("is_valid").collect()] == [2]


def test_results_outlive_later_writes(spark, tmp_path):
    first = write_table(spark.range(3), "numbers", str(tmp_path))
    second = write_table(spark.range(5), "numbers", str(tmp_path))
    assert (first.count(), second.count()) == (3, 5)


def test_photo_objects_are_read_whole(spark, tmp_path):
    from agora.plans import social
    spark.createDataFrame([("a b.png", bytearray(b"xyz")), ("_c", bytearray())],
                          "object_key string, content binary").write.parquet(f"{tmp_path}/photo_objects.parquet")
    assert sorted((r.key, r.length, bytes(r.content)) for r in social.scan_photo_objects(spark, str(tmp_path)).collect()) == [
        ("_c", 0, b""), ("a b.png", 3, b"xyz")]


def test_an_answered_invite_leaves_room_for_the_next(spark):
    # (seq, sender, receiver, room); the second invite comes while the first is pending.
    verdicts = spark.createDataFrame(
        [(1, 5, 6, None, True, None), (2, 5, 6, 7, True, None), (4, 5, 6, 8, True, None), (7, 5, 6, 9, True, None),
         (1, 6, 5, None, False, "chat_exists"), (9, 1, 2, None, True, None)],
        "seq bigint, sender_id bigint, receiver_id bigint, room_id bigint, is_valid boolean, reason string")
    accepts = spark.createDataFrame([(3, 5, 6), (5, 5, 6), (6, 5, 6), (2, 6, 5), (8, 1, 2)],
                                    "seq bigint, sender_id bigint, receiver_id bigint")
    accepted, pending = chat.answer_invites(verdicts, accepts)
    assert sorted(map(tuple, accepted.collect())) == [(3, 5, 6, None), (5, 5, 6, 8)]
    assert sorted(map(tuple, pending.collect())) == [(1, 2, None, 9), (5, 6, 9, 7)]


def test_accept_invites_joins_rooms_in_log_order(spark, tmp_path):
    log = actions(spark, [(1, "send_invite", 1, None, None, 2), (2, "accept_invite", 2, None, None, 1),
                          (3, "invite_to_group", 1, None, "10", 2), (4, "accept_invite", 2, None, None, 1)])
    log.write.parquet(f"{tmp_path}/user_actions.parquet")
    for name, rows in {"users": [], "chat_rooms": [(10, "Hiking", True)],
                       "chat_members": [(10, 1, None), (10, 3, None)]}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = social.accept_invites(spark, str(tmp_path), target=f"{tmp_path}/out")
    assert sorted(map(tuple, got.collect())) == [(2, 1, 2, 11, True), (4, 1, 2, 10, False)]
