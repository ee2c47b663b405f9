"""Typed access to the social tables stored as Parquet.

Each table has a declared schema; ``load_table`` projects and casts the stored
columns to it so that operators see stable types whatever the writer produced.
Columns are selected explicitly, which keeps the scan's ReadSchema minimal once
Catalyst prunes what a query does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, FloatType,
                               IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, B, T = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType(), TimestampType()

SCHEMAS: dict[str, StructType] = {
    "users": _schema(("user_id", L), ("username", S), ("hashtags", S), ("linked_nconst", S),
                     ("profile_photo", S), ("selfie_photo", S), ("first_name", S),
                     ("last_name", S), ("birthday", DateType()), ("email", S),
                     ("affiliation", S)),
    "posts": _schema(("post_id", L), ("user_id", L), ("image_url", S), ("text_content", S),
                     ("hashtags", S), ("source", S)),
    "comments": _schema(("comment_id", L), ("post_id", L), ("parent_id", L), ("user_id", L),
                        ("text_content", S)),
    "likes": _schema(("like_id", L), ("post_id", L), ("user_id", L)),
    "friends": _schema(("followed", L), ("follower", L)),
    "chat_rooms": _schema(("room_id", L), ("room_name", S), ("is_group_chat", B)),
    "chat_members": _schema(("room_id", L), ("user_id", L), ("joined_at", T)),
    "chat_messages": _schema(("message_id", L), ("room_id", L), ("sender_id", L),
                             ("content", S), ("sent_at", T)),
    "user_actions": _schema(("seq", L), ("ts", T), ("user_id", L), ("action", S),
                            ("socket_id", S), ("room_ref", S), ("target_id", L),
                            ("target_name", S), ("post_id", L), ("body", S), ("details", S)),
    "post_stream": _schema(("topic", S), ("kafka_partition", I), ("kafka_offset", L),
                           ("kafka_ts", T), ("value", S)),
    "actors": _schema(("nconst", S), ("primary_name", S), ("birth_year", S),
                      ("death_year", S), ("path", S)),
    "face_vectors": _schema(("face_id", S), ("image_path", S), ("face_no", I),
                            ("confidence", D), ("embedding", ArrayType(FloatType())),
                            ("detected_at", T)),
    "embeddings": _schema(("vec_id", L), ("embedding", ArrayType(FloatType())), ("label", I)),
    "documents": _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S),
                         ("n_chars", L)),
    # Result tables written by the ranking job.
    "social_rank": _schema(("user_id", L), ("social_rank", D)),
    "post_weights": _schema(("post_id", L), ("user_id", L), ("weight", D)),
    "friend_recs": _schema(("user_id", L), ("recommendation", L), ("strength", L)),
    "chat_invites": _schema(("sender_id", L), ("receiver_id", L), ("room_id", L)),
    "online_users": _schema(("user_id", L), ("socket_id", S)),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: cast present columns, add absent ones as null."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with the declared column types."""
    df = spark.read.parquet(table_path(base, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


class Tables:
    """Lazy, memoised table handles over one snapshot folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self._load(name)
        return self._cache[name]

    def _load(self, name: str) -> DataFrame:
        return load_table(self.spark, self.base, name)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
