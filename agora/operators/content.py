"""Content checks, lookups, searches, catalog cleaning and file round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.text import four_digit_year, is_blank, strip_prefix, ws_trim
from agora.operators.changes import BARRED_FROM_POSTS
from agora.operators.chat import log_rows
from agora.operators.text_index import contains_all

PROFILE_COLUMNS = ["user_id", "username", "hashtags", "linked_nconst", "profile_photo",
                   "selfie_photo", "first_name", "last_name", "birthday", "email", "affiliation"]


def validate_posts(posts: DataFrame) -> DataFrame:
    """``(post_id, is_valid, reject_reason)`` under the posting rule."""
    reason = (F.when(is_blank("text_content"), "blank")
               .when(F.col("text_content").rlike(BARRED_FROM_POSTS), "bad_characters"))
    return posts.select("post_id", reason.isNull().alias("is_valid"), reason.alias("reject_reason"))


def validate_comments(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """``(comment_id, is_valid, reject_reason)``: needs an existing post and text."""
    existing = posts.select("post_id").distinct().withColumn("known", F.lit(True))
    x = comments.join(existing, "post_id", "left")
    reason = (F.when(F.col("known").isNull(), "missing_post")
               .when(is_blank("text_content"), "blank"))
    return x.select("comment_id", reason.isNull().alias("is_valid"), reason.alias("reject_reason"))


def profile_lookup(users: DataFrame, actions: DataFrame) -> DataFrame:
    """Profiles requested by name (trimmed, case-insensitive), without credentials."""
    rq = (log_rows(actions, "view_profile").where(F.col("target_name").isNotNull())
          .select("seq", F.lower(ws_trim("target_name")).alias("k")))
    u = users.select(*PROFILE_COLUMNS).withColumn("k", F.lower(ws_trim("username")))
    return rq.join(u, "k").select("seq", *PROFILE_COLUMNS)


def search_posts(posts: DataFrame, actions: DataFrame) -> DataFrame:
    """``(seq, post_id)`` for posts whose text contains every searched word.

    Words are matched as case-sensitive substrings (not tokens), see ``contains_all``.
    """
    searches = (log_rows(actions, "search")
                .select("seq", F.array_distinct(F.filter(
                    F.split(F.coalesce("body", F.lit("")), r"(?U)\s+"), lambda w: w != "")).alias("words"))
                .where(F.size("words") > 0))
    texts = posts.select(F.col("post_id").alias("id"), F.col("text_content").alias("text"))
    return contains_all(texts, searches).withColumnRenamed("id", "post_id")


def clean_actor_catalog(actors: DataFrame) -> DataFrame:
    """``(nconst, name, birth_year, death_year, path)`` with typed years."""
    return actors.select("nconst", F.col("primary_name").alias("name"),
                         four_digit_year("birth_year").alias("birth_year"),
                         four_digit_year("death_year").alias("death_year"),
                         strip_prefix("path", "raw/").alias("path"))


def actors_in_years(actors: DataFrame, born_from: int = 1950, died_by: int = 2000) -> DataFrame:
    """Actors with birth_year >= ``born_from`` and death_year <= ``died_by``."""
    c = clean_actor_catalog(actors)
    return (within_bounds(c, "birth_year", born_from, "death_year", died_by)
            .select("nconst", "name", "birth_year", "death_year"))


def write_tsv(df: DataFrame, path: str) -> None:
    """Tab-separated export with a header; null is an empty field and tabs or
    line breaks inside values become one space so every row stays one line."""
    cols = [F.regexp_replace(F.coalesce(F.col(c).cast("string"), F.lit("")), r"[\t\r\n]", " ")
            .alias(c) for c in df.columns]
    (df.select(*cols).write.mode("overwrite")
       .option("sep", "\t").option("header", True).option("quote", "")
       .option("escape", "").option("emptyValue", "").option("nullValue", "")
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_tsv(spark: SparkSession, path: str, trim: bool = True) -> DataFrame:
    """Read delimited text with a header: all columns strings, names and values
    trimmed (unless ``trim`` is off), blank lines skipped, missing fields as ''
    and no quoting."""
    raw = (spark.read.option("sep", "\t").option("header", True).option("quote", "")
           .option("escape", "").option("mode", "PERMISSIVE").option("emptyValue", "")
           .csv(path))
    def value(c: str):
        v = F.col(f"`{c}`")
        return F.coalesce(ws_trim(v) if trim else v, F.lit(""))

    return raw.select(*[value(c).alias(c.strip() if trim else c) for c in raw.columns])


def read_blobs(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """List and read stored objects: ``(key, length, content)``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    return df.select(F.col("path").alias("key"), "length", "content")


def to_documents(records: DataFrame) -> DataFrame:
    """Delimited records to vector-collection documents ``(id, document, metadata)``.

    id is the first non-empty of the columns named exactly ``id``, ``ID`` or
    ``title``, else a SHA-256 of the whole record (stable across runs). The
    document is ``content``, else ``Description``, else all values joined by
    spaces. metadata holds every field by its header name. Column names are
    matched exactly (case-sensitively) on the driver, since Spark resolves
    names without regard to case.
    """
    cols = records.columns

    def first_present(names: list[str]):
        picked = [F.nullif(F.col(f"`{n}`"), F.lit("")) for n in names if n in cols]
        return F.coalesce(*picked) if picked else F.lit(None).cast("string")

    values = [F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in cols]
    whole = F.concat_ws("\u0001", *[F.concat(F.lit(c + "="), v) for c, v in zip(cols, values)])
    doc_id = F.coalesce(first_present(["id", "ID", "title"]), F.sha2(whole, 256))
    text = F.coalesce(first_present(["content", "Description"]), F.concat_ws(" ", *values))
    meta = F.create_map(*[x for c, v in zip(cols, values) for x in (F.lit(c), v)])
    return records.select(doc_id.alias("id"), text.alias("document"), meta.alias("metadata"))


def read_actor_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Actor catalog from positional CSV files (header skipped, first column a
    row number): ``(nconst, name, birth_year, death_year, path)`` typed as in
    ``clean_actor_catalog``."""
    raw = (spark.read.option("header", True)
           .schema("row_no string, nconst string, name string, birth_year string, "
                   "death_year string, path string")
           .csv(path))
    return clean_actor_catalog(raw.select("nconst", F.col("name").alias("primary_name"),
                                          "birth_year", "death_year", "path"))


def lookup(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``on`` columns match some row of ``keys`` (semi join)."""
    return df.join(keys.select(*on).distinct(), on, "left_semi")


def within_bounds(df: DataFrame, lo_col: str, lo, hi_col: str, hi) -> DataFrame:
    """Rows with ``lo_col >= lo`` and ``hi_col <= hi``: inclusive, over two columns."""
    return df.where((F.col(lo_col) >= F.lit(lo)) & (F.col(hi_col) <= F.lit(hi)))
