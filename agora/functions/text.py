"""Column expressions shared by the operators.

All are built from Spark's JVM-side functions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for white space at either end, Unicode-aware ((?U) makes \s cover
# no-break and other Unicode spaces, as Spark's own trim() does not).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def ws_trim(col: Column | str) -> Column:
    """Strip every kind of white space (not only ASCII spaces) from both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def is_blank(col: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (ws_trim(c) == "")


def split_list(col: Column | str, lower: bool = False) -> Column:
    """Comma-separated list to array: entries trimmed, empties dropped, order kept.

    A null string gives an empty array. ``lower`` lower-cases every entry.
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(F.coalesce(c, F.lit("")), ",", -1)
    trimmed = F.transform(parts, lambda x: F.lower(ws_trim(x)) if lower else ws_trim(x))
    return F.filter(trimmed, lambda x: x != "")


def leading_int(col: Column | str) -> Column:
    """Integer at the start of the text after optional white space and sign.

    '12abc' gives 12, ' -3x' gives -3; text without leading digits gives null,
    as does a value too large for BIGINT.
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, r"(?U)^\s*([+-]?[0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def four_digit_year(col: Column | str) -> Column:
    """Year as INT when the trimmed text is exactly four digits, else null."""
    t = ws_trim(F.col(col) if isinstance(col, str) else col)
    return F.when(t.rlike(r"^[0-9]{4}$"), t.cast("int"))


def strip_prefix(col: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix``; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def strict_json(value: str) -> Column:
    """The JSON value of a text as a variant; null if the text is anything more or less.

    The parser stops after the first value, so it reads the text as the first item of a
    list whose second and last one is known.
    """
    items = F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit(',"end"]')))
    whole = ((F.try_variant_get(items, "$[1]", "string") == "end")
             & F.variant_get(items, "$[2]", "variant").isNull())
    return F.when(whole, F.variant_get(items, "$[0]", "variant"))
