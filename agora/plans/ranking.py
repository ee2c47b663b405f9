"""Ranking jobs over one snapshot folder: influence, post weights, suggestions.

Every function takes the session and the folder holding the tables, and
returns the result DataFrame. Jobs that own a result table replace it (see
``agora.sources.sinks``) before returning the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import adsorption as ads
from agora.operators import graph
from agora.operators import tags
from agora.operators.backtest import backtest
from agora.sources.sinks import write_table
from agora.sources.tables import Tables


def social_rank(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Influence rank of every user in the follow graph; replaces ``social_rank``."""
    t = Tables(spark, base)
    return write_table(graph.social_rank(t.friends), "social_rank", target)


def social_rank_backlinks(spark: SparkSession, base: str) -> DataFrame:
    """Influence rank after giving sinks back links to their followers."""
    return graph.social_rank(Tables(spark, base).friends, backlinks=True)


def top_influencers(spark: SparkSession, base: str) -> DataFrame:
    """The ten highest social ranks."""
    return graph.top_ranked(graph.social_rank(Tables(spark, base).friends), 10)


def follow_sinks(spark: SparkSession, base: str) -> DataFrame:
    return graph.sinks(Tables(spark, base).friends)


def graph_summary(spark: SparkSession, base: str) -> DataFrame:
    return graph.graph_summary(Tables(spark, base).friends)


def friend_suggestions(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Friends-of-friends suggestions; replaces ``friend_recs``."""
    recs = graph.friend_recommendations(Tables(spark, base).friends)
    return write_table(recs, "friend_recs", target)


def named_suggestions(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return graph.named_recommendations(graph.friend_recommendations(t.friends), t.users)


def engagements(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ads.engagements(t.posts, t.likes).select("user_id", "post_id")


def interest_graph(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ads.interest_graph(t.users, t.posts, t.likes, t.friends)


def post_weights(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Exact adsorption post weights; replaces ``post_weights``."""
    t = Tables(spark, base)
    return write_table(ads.adsorption(t.users, t.posts, t.likes), "post_weights", target)


def post_weights_pruned(spark: SparkSession, base: str, min_weight: float = 1e-4) -> DataFrame:
    """Adsorption post weights with the smallest labels pruned every round."""
    t = Tables(spark, base)
    return ads.adsorption(t.users, t.posts, t.likes, min_weight=min_weight)


def backtest_post_weights(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Where the posts that users newly like in the log stood in their rankings before it.

    The weights are those of the tables as they are, and are written as ``post_weights``.
    """
    t = Tables(spark, base)
    return backtest(post_weights(spark, base, target), t.users, t.posts, t.likes, t.user_actions)


def refresh_rankings(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Recompute ranks, post weights and suggestions from one snapshot.

    Replaces the ``social_rank``, ``post_weights`` and ``friend_recs`` tables
    and returns one row per table with its row count.
    """
    t = Tables(spark, base)
    friends = t.friends.persist()
    ranks = write_table(graph.social_rank(friends), "social_rank", target)
    weights = write_table(ads.adsorption(t.users, t.posts, t.likes), "post_weights", target)
    recs = write_table(graph.friend_recommendations(friends), "friend_recs", target)
    friends.unpersist()
    counts = [(name, df.count()) for name, df in
              (("social_rank", ranks), ("post_weights", weights), ("friend_recs", recs))]
    return spark.createDataFrame(counts, "table string, rows bigint")


def popular_hashtags(spark: SparkSession, base: str) -> DataFrame:
    return tags.popular_hashtags(Tables(spark, base).posts, 15)


def tag_matches(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return tags.tag_matches(t.users, t.posts)


def post_tags(spark: SparkSession, base: str) -> DataFrame:
    return tags.post_tags(Tables(spark, base).posts)


def user_interests(spark: SparkSession, base: str) -> DataFrame:
    return tags.user_interests(Tables(spark, base).users)
