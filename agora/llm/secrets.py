"""Secret scan: credential parts found by pattern and linked with an interval join.

Strong parts (a value assigned to a telling name, an access key id, a long hexadecimal
run) are always reported. Weak parts (a login name, an endpoint, an opaque token) mean
little alone: they are reported only if a complementary part begins within ``reach``
characters in the same document, as the pieces of one credential do.

Everything is DataFrame functions. Positions count code points, ends are exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.words import bind
from agora.operators.iterate import cut_lineage


@dataclass(frozen=True)
class Part:
    """One kind of credential part: where it matches, and what completes it if weak.

    A match counts if its ``value_group`` has ``min_length`` characters and contains
    each pattern of ``needs``.
    """

    kind: str
    role: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    needs: tuple[str, ...] = ()
    completed_by: tuple[str, ...] = ()


# In reporting order. ``completed_by`` is empty for strong parts.
PARTS = [
    Part("assign", "secret",
         r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         value_group=2, min_length=12),
    Part("access", "identifier", r"AKIA[A-Z0-9]+", min_length=18),
    Part("hex", "secret", r"[0-9a-f]{16,}+"),
    Part("login", "identifier",
         r"""(?i:username|user_?id|login|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""",
         value_group=1, min_length=3, completed_by=("secret",)),
    Part("endpoint", "endpoint", r"""(?i:https?|ftp|jdbc:[a-z]+|postgres|mysql|redis|amqp)://[^\s"'<>]+""",
         completed_by=("secret",)),
    Part("opaque", "secret", r"(?<![A-Za-z0-9+/_])[A-Za-z0-9+/_]{32,}+(?![A-Za-z0-9+/_])",
         needs=("[0-9]", "[A-Z]", "[a-z]"), completed_by=("identifier", "endpoint")),
]
KINDS = [p.kind for p in PARTS]


def _matches(text: Column, part: Part) -> Column:
    """All matches of a part as an array of (start, end).

    The text between the matches and the matches themselves alternate, so running sums
    of their lengths are the positions.
    """
    pattern = F.lit(part.pattern)

    def locate(s: Column) -> Column:
        ends = F.aggregate(
            s["found"],
            F.struct(F.lit(0).alias("i"), F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
            lambda a, x: F.struct(
                (a["i"] + 1).alias("i"),
                (a["at"] + F.length(F.get(s["between"], a["i"])) + F.length(x)).alias("at"),
                F.concat(a["starts"], F.array(a["at"] + F.length(F.get(s["between"], a["i"])))).alias("starts")))

        def good(x: Column) -> Column:
            test = F.length(x["value"]) >= part.min_length
            for need in part.needs:
                test = test & x["value"].rlike(need)
            return test

        rows = F.transform(ends["starts"], lambda at, i: F.struct(
            at.alias("start"), (at + F.length(F.get(s["found"], i))).alias("end"),
            F.get(s["values"], i).alias("value")))
        return F.transform(F.filter(rows, good), lambda x: F.struct(x["start"], x["end"]))

    found = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
                     F.regexp_extract_all(text, pattern, F.lit(part.value_group)).alias("values"),
                     F.split(text, part.pattern, -1).alias("between"))
    nothing = F.array().cast("array<struct<start:int,end:int>>")
    return F.when(text.rlike(part.pattern), bind(found, locate)).otherwise(nothing)


def find_parts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, ``kind``, ``start``, ``end``) for every strong or weak part of every text."""
    text = F.coalesce(F.col(text_col), F.lit(""))

    def tagged(part: Part) -> Column:
        return F.transform(_matches(text, part), lambda x: F.struct(
            F.lit(part.kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))

    return (docs.select(F.col(id_col), F.explode(F.concat(*[tagged(p) for p in PARTS])).alias("part"))
            .select(id_col, "part.*"))


def link_parts(parts: DataFrame, id_col: str = "doc_id", reach: int = 300) -> DataFrame:
    """Keep strong parts, and weak ones that begin within ``reach`` of a complementary part.

    Each document is cut into cells of ``reach`` characters. Per cell and role only the
    first and last start are needed, so the join sees at most three rows for each weak
    part and complementary role, however many parts a text has.
    """
    role = F.create_map(*[F.lit(x) for p in PARTS for x in (p.kind, p.role)])
    wanted = F.create_map(*[x for p in PARTS for x in (
        F.lit(p.kind), F.array(*[F.lit(r) for r in p.completed_by]).cast("array<string>"))])
    parts = parts.withColumn("cell", F.floor(F.col("start") / reach))
    strong = parts.where(F.size(wanted[F.col("kind")]) == 0)
    weak = (parts.where(F.size(wanted[F.col("kind")]) > 0)
            .withColumn("needed", F.explode(wanted[F.col("kind")]))
            .withColumn("near", F.explode(F.sequence(F.col("cell") - 1, F.col("cell") + 1))))
    reached = (parts.groupBy(F.col(id_col).alias("_id"), role[F.col("kind")].alias("role"),
                             F.col("cell").alias("_cell"))
               .agg(F.min("start").alias("first"), F.max("start").alias("last")))
    linked = weak.join(reached, (F.col(id_col).eqNullSafe(F.col("_id"))) & (F.col("near") == F.col("_cell"))
                       & (F.col("needed") == F.col("role")) & (F.col("first") <= F.col("start") + reach)
                       & (F.col("last") >= F.col("start") - reach), "left_semi")
    columns = [id_col, "kind", "start", "end"]
    return strong.select(columns).unionByName(linked.select(columns).distinct())


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 300) -> DataFrame:
    """Reported credential parts: (id, ``kind``, ``start``, ``end``).

    Null and empty texts have none. The parts found are written to the checkpoint
    folder once, as the join reads them three times. Rows that repeat an id are scanned
    as texts of one document. Other columns of ``docs`` are not read.
    """
    return link_parts(cut_lineage(find_parts(docs, id_col, text_col)), id_col, reach)


def spans_by_document(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``_spans``: its reported parts in order of start, then kind (never null)."""
    order = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    grouped = (spans.groupBy(F.col(id_col).alias("_id"))
               .agg(F.array_sort(F.collect_set(F.struct(
                   "start", order[F.col("kind")].alias("rank"), "end", "kind"))).alias("_spans")))
    return (docs.join(grouped, docs[id_col].eqNullSafe(grouped["_id"]), "left").drop("_id")
            .withColumn("_spans", F.coalesce("_spans", F.array().cast(grouped.schema["_spans"].dataType))))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 300,
           filler: str = "[SECRET]") -> DataFrame:
    """``docs`` with every reported part of the text replaced by ``filler``.

    Overlapping parts are replaced together. All rows and columns are kept.
    """
    def covered(text: Column, spans: Column) -> Column:
        state = F.aggregate(
            spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")),
            lambda a, s: F.struct(
                F.greatest(a["at"], s["end"]).alias("at"),
                F.when(s["start"] >= a["at"], F.concat(a["out"], F.array(
                    F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(filler))))
                .otherwise(a["out"]).alias("out")))
        return bind(state, lambda a: F.concat(F.array_join(a["out"], ""),
                                              F.substring(text, a["at"] + 1, F.length(text))))

    found = spans_by_document(docs, scan(docs, id_col, text_col, reach), id_col)
    text = F.col(text_col)
    return (found.withColumn(text_col, F.when(F.size("_spans") > 0, covered(text, F.col("_spans"))).otherwise(text))
            .select(*docs.columns))
