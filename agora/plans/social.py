"""Query jobs over one snapshot folder: feeds, threads, chat, change logs,
content checks, streams and vector search.

Each function takes the session and the folder holding the tables and returns
the result DataFrame. Jobs that own an output table also write it (see
``agora.sources.sinks``); ``target`` overrides the output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.text import leading_int
from agora.operators import changes, chat, chat_replay, content, faces, feed, graph, missed, vectors
from agora.operators.ids import assign_ids
from agora.operators.inference import answer_questions as answer_prompts
from agora.operators.inference import embed_texts
from agora.operators.inference import retrieval_context as fill_prompts
from agora.operators.adsorption import adsorption
from agora.operators.site_search import site_entries
from agora.operators.site_search import site_search as search_entries
from agora.sources.sinks import fresh_location, write_table
from agora.sources.tables import Tables
from agora.streaming import jobs
from agora.streaming.posts import bluesky_posts, federated_posts, publish_posts


# Feed and posts -------------------------------------------------------------

def home_feed(spark: SparkSession, base: str, target: str | None = None, limit: int = 10,
              offset: int = 0) -> DataFrame:
    """A feed page of every user (the first by default), ranked by the post weights table.

    The weights are recomputed and written as the ``post_weights`` table first,
    then read back, so the feed plan scans a materialised table.
    """
    t = Tables(spark, base)
    weights = write_table(adsorption(t.users, t.posts, t.likes), "post_weights", target)
    return feed.home_feed(t.users, t.posts, t.likes, t.friends, t.comments, weights,
                          limit=limit, offset=offset)


def visible_posts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return feed.visible_posts(t.users, t.posts, t.friends)


def like_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return feed.like_counts(t.posts, t.likes)


def post_comments(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return feed.post_comments(t.posts, t.comments, t.users)


def comment_threads(spark: SparkSession, base: str) -> DataFrame:
    return feed.comment_threads(Tables(spark, base).comments)


def author_timelines(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return feed.author_timelines(t.posts, t.users)


def friend_lists(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return feed.friend_lists(t.friends, t.users)


def online_friends(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return feed.online_friends(t.friends, t.users, chat.presence(t.user_actions))


def friends_page(spark: SparkSession, base: str) -> DataFrame:
    """All friends and suggested friends of every user, each marked online or offline."""
    t = Tables(spark, base)
    suggestions = graph.named_recommendations(graph.friend_recommendations(t.friends), t.users)
    return feed.friends_page(feed.friend_lists(t.friends, t.users), suggestions, chat.presence(t.user_actions))


# Chat -------------------------------------------------------------------------

def room_rosters(spark: SparkSession, base: str) -> DataFrame:
    return chat.room_rosters(Tables(spark, base).chat_members)


def direct_rooms(spark: SparkSession, base: str) -> DataFrame:
    return chat.direct_rooms(Tables(spark, base).chat_members)


def rooms_with_same_members(spark: SparkSession, base: str) -> DataFrame:
    return chat.same_member_rooms(Tables(spark, base).chat_members)


def latest_messages(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return chat.latest_messages(t.chat_messages, t.users)


def inboxes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return chat.inboxes(t.chat_rooms, t.chat_members, t.chat_messages, t.users)


def room_history(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return chat.room_history(t.chat_messages, t.users)


def member_room_history(spark: SparkSession, base: str) -> DataFrame:
    """What users see of the room they last wrote to: its history, if they are members."""
    t = Tables(spark, base)
    return chat.member_room_history(chat.open_rooms(t.user_actions), t.chat_members, t.chat_messages, t.users)


def replay_chat_requests(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Memberships after all invitations, acceptances and departures of the log, in order.

    Writes the chat tables that the replay leaves, the invites still pending and the
    rejected requests.
    """
    t = Tables(spark, base)
    done = chat_replay.replay_chat_requests(t.user_actions, t.users, t.chat_rooms, t.chat_members)
    write_table(done.rooms, "chat_rooms", target)
    write_table(t.chat_messages.join(done.deleted, "room_id", "left_anti").select(t.chat_messages.columns),
                "chat_messages", target)
    write_table(done.pending, "chat_invites", target)
    write_table(done.rejected, "chat_rejections", target)
    return write_table(done.members, "chat_members", target)


def missed_messages(spark: SparkSession, base: str) -> DataFrame:
    """Digest for every user: what was written in each of their rooms while they were offline."""
    t = Tables(spark, base)
    messages, _ = jobs.chat_messages(t.user_actions, t.users)
    return missed.missed_messages(messages, t.chat_members, t.user_actions)


def presence(spark: SparkSession, base: str) -> DataFrame:
    """Online users after the socket log, maintained by the streaming job."""
    return jobs.presence_stream(spark, base)


def validate_invites(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return chat.validate_invites(chat.invites(t.user_actions), t.chat_members)


def record_invites(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Pending invites; marks invited rooms as groups and keeps rejections."""
    t = Tables(spark, base)
    verdicts = chat.validate_invites(chat.invites(t.user_actions), t.chat_members)
    pending, rejected = chat.record_invites(verdicts)
    pending = write_table(pending, "chat_invites", target)
    write_table(chat.mark_group_rooms(t.chat_rooms, pending), "chat_rooms", target)
    write_table(rejected, "invite_rejections", target)
    return pending


def accept_invites(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Accepted invitations: new two-person rooms or receivers added to rooms.

    An accept_invite request (receiver = user_id, inviter = target_id) needs a
    pending invite recorded earlier in the log and uses it up, so the same user can
    be invited again. Returns one row per accepted request with the room it joined.
    """
    t = Tables(spark, base)
    verdicts = chat.validate_invites(chat.invites(t.user_actions), t.chat_members)
    acc = (chat.log_rows(t.user_actions, "accept_invite")
           .select("seq", F.col("user_id").alias("receiver_id"), F.col("target_id").alias("sender_id")))
    accepted, pending = chat.answer_invites(verdicts, acc)
    first = accepted.withColumnRenamed("seq", "accept_seq")
    top_room = t.chat_rooms.agg(F.max("room_id")).first()[0] or 0
    fresh = assign_ids(first.where(F.col("room_id").isNull()), "accept_seq", top_room, "new_room")
    names = t.users.select(F.col("user_id").alias("sender_id"), F.col("username").alias("sender_name"))
    new_rooms = (fresh.join(names, "sender_id", "left")
                 .select(F.col("new_room").alias("room_id"),
                         F.concat(F.lit("Chat with "), F.coalesce("sender_name", F.lit("User")))
                         .alias("room_name"), F.lit(False).alias("is_group_chat")))
    joined = (fresh.select("accept_seq", "sender_id", "receiver_id",
                           F.col("new_room").alias("room_id"), F.lit(True).alias("created"))
              .unionByName(first.where(F.col("room_id").isNotNull())
                           .select("accept_seq", "sender_id", "receiver_id", "room_id",
                                   F.lit(False).alias("created"))))
    adds = (joined.select("room_id", F.col("receiver_id").alias("user_id"), "accept_seq")
            .unionByName(joined.where("created").select("room_id", F.col("sender_id").alias("user_id"),
                                                        "accept_seq")))
    ts = t.user_actions.select(F.col("seq").alias("accept_seq"), F.col("ts").alias("joined_at"))
    new_members = (adds.join(t.chat_members, ["room_id", "user_id"], "left_anti")
                   .join(ts.dropDuplicates(["accept_seq"]), "accept_seq")
                   .select("room_id", "user_id", "joined_at")
                   .dropDuplicates(["room_id", "user_id"]))
    write_table(t.chat_rooms.unionByName(new_rooms), "chat_rooms", target)
    write_table(t.chat_members.unionByName(new_members), "chat_members", target)
    write_table(pending, "chat_invites", target)
    return joined.select(F.col("accept_seq").alias("seq"), "sender_id", "receiver_id", "room_id",
                         "created")


def leave_rooms(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Memberships after the log's leave actions; emptied rooms are deleted with
    their messages and pending invites."""
    t = Tables(spark, base)
    leaves = (chat.log_rows(t.user_actions, "leave_chat")
              .select(leading_int("room_ref").alias("room_id"), "user_id")
              .where(F.col("room_id").isNotNull() & F.col("user_id").isNotNull()).distinct())
    members = t.chat_members.join(leaves, ["room_id", "user_id"], "left_anti")
    before = t.chat_members.select("room_id").distinct()
    emptied = before.join(members.select("room_id").distinct(), "room_id", "left_anti")
    write_table(t.chat_rooms.join(emptied, "room_id", "left_anti"), "chat_rooms", target)
    write_table(t.chat_messages.join(emptied, "room_id", "left_anti"), "chat_messages", target)
    verdicts = chat.validate_invites(chat.invites(t.user_actions), t.chat_members)
    pending, _ = chat.record_invites(verdicts)
    write_table(pending.join(emptied, "room_id", "left_anti"), "chat_invites", target)
    return write_table(members.select("room_id", "user_id", "joined_at"), "chat_members", target)


def invite_notifications(spark: SparkSession, base: str) -> DataFrame:
    """Invites whose receiver is online at the invite, with sender name and socket."""
    return jobs.notification_stream(spark, base)


# Change logs ------------------------------------------------------------------

def register_users(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    accepted, rejected = changes.register_users(t.users, t.user_actions)
    accepted = write_table(accepted, "registered_users", target)
    write_table(changes.append_users(t.users, accepted), "users", target)
    write_table(rejected, "register_rejections", target)
    return accepted


def update_profiles(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    users, rejected = changes.update_profiles(t.users, t.user_actions)
    write_table(rejected, "profile_rejections", target)
    return write_table(users, "users", target)


def link_actors(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    links, new_posts, rejected = changes.link_actors(t.users, t.posts, t.user_actions, t.actors)
    links = write_table(links, "actor_links", target)
    write_table(changes.apply_links(t.users, links), "users", target)
    write_table(t.posts.unionByName(new_posts), "posts", target)
    write_table(rejected, "link_rejections", target)
    return links


def toggle_interests(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    new = write_table(changes.toggle_interests(t.users, t.user_actions), "interest_updates", target)
    upd = new.withColumnRenamed("hashtags", "new_tags")
    users = (t.users.join(upd, "user_id", "left")
             .withColumn("hashtags", F.coalesce("new_tags", "hashtags")).select(*t.users.columns))
    write_table(users, "users", target)
    return new


def create_posts(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    new, rejected = changes.create_posts(t.users, t.posts, t.user_actions)
    new = write_table(new, "created_posts", target)
    write_table(t.posts.unionByName(new.drop("seq")), "posts", target)
    write_table(rejected, "post_rejections", target)
    return new


def create_comments(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    new, rejected = changes.create_comments(t.users, t.posts, t.comments, t.user_actions)
    new = write_table(new, "created_comments", target)
    write_table(t.comments.unionByName(new.drop("seq")), "comments", target)
    write_table(rejected, "comment_rejections", target)
    return new


def toggle_likes(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return write_table(changes.toggle_likes(t.likes, t.user_actions), "likes", target)


def apply_friend_changes(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    snapshot, accepted, rejected = changes.friend_changes(t.friends, t.users, t.user_actions)
    write_table(rejected, "friend_rejections", target)
    write_table(accepted, "friend_changes_accepted", target)
    return write_table(snapshot, "friends", target)


def prune_suggestions(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    _, accepted, _ = changes.friend_changes(t.friends, t.users, t.user_actions)
    return write_table(changes.prune_suggestions(t.friends, accepted), "friend_recs", target)


# Content ------------------------------------------------------------------------

def validate_posts(spark: SparkSession, base: str) -> DataFrame:
    return content.validate_posts(Tables(spark, base).posts)


def validate_comments(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return content.validate_comments(t.comments, t.posts)


def profile_lookup(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return content.profile_lookup(t.users, t.user_actions)


def search_posts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return content.search_posts(t.posts, t.user_actions)


def clean_actor_catalog(spark: SparkSession, base: str) -> DataFrame:
    return content.clean_actor_catalog(Tables(spark, base).actors)


def site_search(spark: SparkSession, base: str) -> DataFrame:
    """For every question asked, the four actors, posts or users that fit it best."""
    t = Tables(spark, base)
    questions = chat.log_rows(t.user_actions, "ask").select("seq", F.col("body").alias("text"))
    return search_entries(questions, site_entries(t.actors, t.posts, t.users))


def actors_in_years(spark: SparkSession, base: str) -> DataFrame:
    return content.actors_in_years(Tables(spark, base).actors)


def export_posts_tsv(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the post table as tab-separated files with a header; return it read back."""
    path = fresh_location(spark, "posts_tsv", target)
    content.write_tsv(Tables(spark, base).posts, path)
    return content.read_tsv(spark, path, trim=False)


# Streams ------------------------------------------------------------------------

def parse_federated_posts(spark: SparkSession, base: str) -> DataFrame:
    return federated_posts(Tables(spark, base).post_stream)


def parse_bluesky_posts(spark: SparkSession, base: str) -> DataFrame:
    return bluesky_posts(Tables(spark, base).post_stream)


def ingest_post_stream(spark: SparkSession, base: str) -> DataFrame:
    return jobs.ingest_post_stream(spark, base)


def publish_local_posts(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return write_table(publish_posts(t.posts, t.users), "outgoing_posts", target)


def store_chat_messages(spark: SparkSession, base: str) -> DataFrame:
    return jobs.store_chat_messages(spark, base)


def latest_messages_stream(spark: SparkSession, base: str) -> DataFrame:
    return jobs.latest_messages_stream(spark, base)


# Vectors ------------------------------------------------------------------------

def build_face_index(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return write_table(vectors.face_index(t.actors, t.face_vectors), "face_index", target)


def match_selfies(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return vectors.match_selfies(t.users, t.face_vectors, t.actors)


def embeddings_by_name(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return vectors.embeddings_by_name(t.actors, t.face_vectors)


def face_collection(spark: SparkSession, base: str) -> DataFrame:
    return vectors.face_collection(Tables(spark, base).face_vectors)


def scan_photo_objects(spark: SparkSession, base: str) -> DataFrame:
    """Every stored photo object with its key, length and bytes."""
    return Tables(spark, base).photo_objects.select(
        F.col("object_key").alias("key"), F.length("content").cast("bigint").alias("length"), "content")


def text_neighbours(spark: SparkSession, base: str) -> DataFrame:
    return vectors.text_neighbours(Tables(spark, base).embeddings)


def approx_text_neighbours(spark: SparkSession, base: str) -> DataFrame:
    return vectors.approx_text_neighbours(Tables(spark, base).embeddings)


def embed_documents(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Embed every document (whole text) with the default text model; a failing
    document gets an error and a null vector. Replaces ``document_vectors``."""
    docs = Tables(spark, base).documents
    return write_table(embed_texts(docs, "doc_id", "text"), "document_vectors", target)


def retrieval_context(spark: SparkSession, base: str) -> DataFrame:
    """For every question asked of the chat bot (``ask`` requests), the four
    nearest documents and the filled prompt."""
    t = Tables(spark, base)
    questions = chat.log_rows(t.user_actions, "ask").select(
        F.col("seq").alias("question_id"), F.col("body").alias("question"))
    return fill_prompts(questions, t.documents.select("doc_id", "text"))


def answer_questions(spark: SparkSession, base: str) -> DataFrame:
    """Every chat-bot question answered from its filled prompt by the default
    text model (``ExtractiveAnswerer``): ``(question_id, question, answer, error)``."""
    return answer_prompts(retrieval_context(spark, base), keep=["question"])


def detect_faces(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Faces in the pictures of actors and in selfies, with a vector each, written as ``detected_faces``."""
    t = Tables(spark, base)
    return write_table(faces.detect_faces(t.actors, t.users, t.photo_objects), "detected_faces", target)
