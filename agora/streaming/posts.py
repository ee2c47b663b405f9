"""Post exchange with other sites: normalise incoming topics, publish local posts.

The parse functions are plain DataFrame transformations, so the same code runs
on a batch read of the topic log and on a streaming read (Kafka or files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.text import strict_json

FEDERATED_TOPIC = "FederatedPosts"
BLUESKY_TOPIC = "Bluesky-Kafka"
# Our own site id; posts carrying it are echoes of what we published.
OWN_SITE = "pebble-net"
_KEYS = ["topic", "kafka_partition", "kafka_offset"]


def _nonempty_string(v: F.Column, path: str) -> F.Column:
    """True when ``path`` in the variant is a JSON string that is not empty."""
    item = F.variant_get(v, path, "variant")
    return (F.schema_of_variant(item) == "STRING") & (F.try_variant_get(v, path, "string") != "")


def _text(v: F.Column, path: str) -> F.Column:
    return F.try_variant_get(v, path, "string")


def federated_posts(raw: DataFrame, with_rejects: bool = False):
    """Normalise the federated topic: ``post_json`` wrapper with four required fields.

    ``attach`` may be a URL string or an object with a ``url``.
    """
    r = raw.where(F.col("topic") == FEDERATED_TOPIC).dropDuplicates(_KEYS)
    v = strict_json("value")
    x = r.select(*_KEYS, v.alias("v"))
    pj = "$.post_json"
    required = [f"{pj}.{f}" for f in ("username", "post_text", "content_type", "source_site")]
    is_obj = F.schema_of_variant(F.col("v")).startswith("OBJECT")
    has_wrapper = F.schema_of_variant(F.variant_get(F.col("v"), pj, "variant")).startswith("OBJECT")
    complete = F.lit(True)
    for path in required:
        complete = complete & F.coalesce(_nonempty_string(F.col("v"), path), F.lit(False))
    reason = (F.when(F.col("v").isNull() | ~F.coalesce(is_obj, F.lit(False)), "bad_json")
               .when(~F.coalesce(has_wrapper, F.lit(False)), "no_wrapper")
               .when(~complete, "incomplete"))
    attach_kind = F.schema_of_variant(F.variant_get(F.col("v"), f"{pj}.attach", "variant"))
    image = (F.when(attach_kind == "STRING", _text(F.col("v"), f"{pj}.attach"))
              .when(attach_kind.startswith("OBJECT")
                    & (F.schema_of_variant(F.variant_get(F.col("v"), f"{pj}.attach.url", "variant")) == "STRING"),
                    _text(F.col("v"), f"{pj}.attach.url")))
    user = _text(F.col("v"), f"{pj}.username")
    site = _text(F.col("v"), f"{pj}.source_site")
    tagged = x.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).select(
        *_KEYS, user.alias("username"), site.alias("source_site"),
        F.concat(user, F.lit(" on "), site, F.lit(": "), _text(F.col("v"), f"{pj}.post_text"))
        .alias("text_content"),
        image.alias("image_url"), F.lit(FEDERATED_TOPIC).alias("source"))
    if with_rejects:
        return good, tagged.where(F.col("reason").isNotNull()).select(*_KEYS, "reason")
    return good


def bluesky_posts(raw: DataFrame, with_rejects: bool = False):
    """Normalise the second topic: flat record with ``author.displayName``."""
    r = raw.where(F.col("topic") == BLUESKY_TOPIC).dropDuplicates(_KEYS)
    x = r.select(*_KEYS, strict_json("value").alias("v"))
    is_obj = F.schema_of_variant(F.col("v")).startswith("OBJECT")
    complete = F.lit(True)
    for path in ("$.username", "$.post_text", "$.content_type", "$.source_site",
                 "$.author.displayName"):
        complete = complete & F.coalesce(_nonempty_string(F.col("v"), path), F.lit(False))
    reason = (F.when(F.col("v").isNull() | ~F.coalesce(is_obj, F.lit(False)), "bad_json")
               .when(~complete, "incomplete"))
    name = _text(F.col("v"), "$.author.displayName")
    uri = F.when(_nonempty_string(F.col("v"), "$.uri"), _text(F.col("v"), "$.uri"))
    tagged = x.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).select(
        *_KEYS, name.alias("username"), _text(F.col("v"), "$.source_site").alias("source_site"),
        F.concat(name, F.lit(" on BlueSky: "), _text(F.col("v"), "$.post_text")).alias("text_content"),
        uri.alias("image_url"), F.lit("BlueSky").alias("source"))
    if with_rejects:
        return good, tagged.where(F.col("reason").isNotNull()).select(*_KEYS, "reason")
    return good


def incoming_posts(raw: DataFrame, own_site: str = OWN_SITE):
    """Both topics normalised, echoes of ``own_site`` removed: (posts, rejects)."""
    fed, fed_bad = federated_posts(raw, with_rejects=True)
    bsky, bsky_bad = bluesky_posts(raw, with_rejects=True)
    both = fed.unionByName(bsky)
    echo = F.col("text_content").contains(own_site)
    rejects = (fed_bad.unionByName(bsky_bad)
               .unionByName(both.where(echo).select(*_KEYS, F.lit("echo").alias("reason"))))
    return both.where(~echo), rejects


def publish_posts(posts: DataFrame, users: DataFrame, own_site: str = OWN_SITE) -> DataFrame:
    """Local posts wrapped as federated messages: ``(post_id, topic, value)``."""
    local = posts.where(F.col("source").isNull() | (F.col("source") == "local"))
    named = local.join(users.select("user_id", "username"), "user_id", "left")
    url = F.lower(F.col("image_url"))
    ctype = (F.when(F.col("image_url").isNull(), F.lit("text/html"))
              .when(url.endswith(".jpg") | url.endswith(".jpeg"), F.lit("image/jpeg"))
              .when(url.endswith(".png"), F.lit("image/png"))
              .otherwise(F.lit("application/octet-stream")))
    attach = F.when(F.col("image_url").isNotNull(),
                    F.struct(F.col("image_url").alias("url"), ctype.alias("content_type")))
    body = F.struct(F.struct(F.col("username"), F.col("text_content").alias("post_text"),
                             F.col("post_id").alias("post_uuid_within_site"),
                             ctype.alias("content_type"), F.lit(own_site).alias("source_site"),
                             attach.alias("attach")).alias("post_json"))
    return named.select("post_id", F.lit(FEDERATED_TOPIC).alias("topic"),
                        F.to_json(body).alias("value"))
