"""Line dedup with a log-template tree: boilerplate lines that recur across documents go.

A line is parsed to a fixed depth: first by its number of words, then by its leading
words. Words holding a digit, such as page numbers, dates or ids, are variable from the
start, so "Page 3 of 17" and "Page 4 of 20" are one template. Within a leaf of the tree,
places where many different words stand, such as names or months, are variable too. A
template met in several documents recurs.

Most lines of prose are alone in their leaf. Leaves are counted first, by one number a
line, and only lines of leaves that could hold a recurring template are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.iterate import cut_lineage

SHARES = 10_000  # no task gets much more than one of so many shares of the lines, whatever their template


def parse_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", depth: int = 3) -> DataFrame:
    """Every line with a word: (id, ``line_no``), its ``leaf`` and its ``words``.

    ``words`` are hashes, with 0 for variable words. The leaf stands for the number of words
    and the first ``depth`` of them.
    """
    def codes(words):
        return F.transform(words, lambda w: F.when(w.rlike("[0-9]"), 0).otherwise(F.hash(w)))

    # Apart from line ends all ASCII blanks are as good as spaces.
    lines = F.split(F.translate(text_col, "\t\x0b\x0c\r", "    "), "\n", -1)
    return (docs.select(F.col(id_col), F.posexplode(lines).alias("line_no", "line"))
            .select(id_col, "line_no", F.array_remove(F.split("line", " "), "").alias("words"))
            .where(F.size("words") > 0)
            .select(id_col, "line_no", F.xxhash64(F.size("words"), codes(F.slice("words", 1, depth))).alias("leaf"),
                    codes("words").alias("words")))


def join_counted(lines: DataFrame, found: DataFrame, key: list[str], id_col: str) -> DataFrame:
    """``lines`` with the columns of ``found``, which has every ``key`` once, with ``n_lines``, its number of lines.

    Lines of a popular key are dealt to several tasks. Only keys with over one share of all
    lines are popular, so there are at most ``SHARES`` of them, and these are broadcast.
    """
    total = found.agg(F.sum("n_lines")).first()[0] or 1
    found = found.withColumn("_parts", F.ceil(F.col("n_lines") * SHARES / total).cast("int"))
    popular = found.where("_parts > 1").select(*key, "_parts")
    part = F.pmod(F.xxhash64(id_col), F.coalesce("_parts", F.lit(1))).cast("int")
    dealt = lines.join(F.broadcast(popular), key, "left").withColumn("_part", part).drop("_parts")
    copies = found.withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts", "n_lines")
    return dealt.join(copies, [*key, "_part"]).drop("_part")


def with_open_places(lines: DataFrame, id_col: str = "doc_id", min_docs: int = 3) -> DataFrame:
    """Lines of leaves with open places: those where many different words stand. These become 0 in ``words``.

    A place is open if at least ``min_docs`` different words stand there. Lines of a leaf
    with over a third of its places open have too little in common to be one template; they
    are left out, as are leaves without an open place.
    """
    leaves = (lines.groupBy("leaf", "words").agg(F.count(F.lit(1)).alias("n"))
              .select("leaf", "n", F.posexplode("words").alias("place", "word"), F.size("words").alias("n_words"))
              .groupBy("leaf", "n_words", "place", "word").agg(F.sum("n").alias("n"))
              .groupBy("leaf", "n_words", "place").agg(F.count(F.lit(1)).alias("n_different"), F.sum("n").alias("n_lines"))
              .where(F.col("n_different") >= min_docs)
              .groupBy("leaf", "n_words").agg(F.collect_set("place").alias("open"), F.max("n_lines").alias("n_lines"))
              .where(3 * F.size("open") <= F.col("n_words"))
              .groupBy("leaf").agg(F.first("open").alias("open"), F.max("n_lines").alias("n_lines")))
    return (join_counted(lines, cut_lineage(leaves), ["leaf"], id_col)
            .withColumn("words", F.transform("words", lambda w, i: F.when(F.array_contains("open", i), 0).otherwise(w)))
            .drop("open"))


def recurring_lines(lines: DataFrame, id_col: str = "doc_id", min_docs: int = 3) -> DataFrame:
    """Lines to drop: (id, ``line_no``) of every line of a recurring template but its first.

    Templates are counted with partial aggregation, so one found in a third of all
    documents costs no task more than the others.
    """
    key = ["leaf", "template"]
    lines = lines.select(id_col, "line_no", "leaf", F.xxhash64("words").alias("template"))
    templates = (lines.groupBy(*key, id_col).agg(F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("n"))
                 .groupBy(*key).agg(F.count(F.lit(1)).alias("n_docs"), F.sum("n").alias("n_lines"),
                                    F.min(F.struct(id_col, "line_no")).alias("first"))
                 .where(F.col("n_docs") >= min_docs).drop("n_docs"))
    return (join_counted(lines, cut_lineage(templates), key, id_col)
            .where(~F.struct(id_col, "line_no").eqNullSafe(F.col("first")))
            .select(id_col, "line_no"))


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", depth: int = 3,
                         min_docs: int = 3) -> DataFrame:
    """``docs`` without lines whose template recurs in at least ``min_docs`` documents.

    The first such line (smallest id, then line) stays, so no content is lost. Adds
    ``n_lines`` and ``n_dropped``, in place of columns of these names. All rows stay; null
    texts stay null with no lines. Rows that repeat an id count as one document and lose the
    same lines.
    """
    lines = parse_lines(docs, id_col, text_col, depth)
    leaves = cut_lineage(lines.groupBy("leaf").agg(F.count(F.lit(1)).alias("n_lines")).where(F.col("n_lines") >= min_docs))
    stored = cut_lineage(join_counted(lines, leaves, ["leaf"], id_col))
    drops = (recurring_lines(stored, id_col, min_docs)
             .unionByName(recurring_lines(with_open_places(stored, id_col, min_docs), id_col, min_docs))
             .groupBy(F.col(id_col).alias("_id")).agg(F.collect_set("line_no").alias("_drop")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_drop"))
    return (docs.drop("n_lines", "n_dropped").join(drops, F.col(id_col).eqNullSafe(F.col("_id")), "left")
            .withColumn("_lines", F.split(text_col, "\n", -1))
            .withColumn(text_col, F.when(F.col("_drop").isNull(), F.col(text_col)).otherwise(
                F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")))
            .withColumn("n_lines", F.greatest(F.coalesce(F.size("_lines"), F.lit(0)), F.lit(0)).cast("bigint"))
            .withColumn("n_dropped", F.greatest(F.coalesce(F.size("_drop"), F.lit(0)), F.lit(0)).cast("bigint"))
            .drop("_id", "_drop", "_lines"))
