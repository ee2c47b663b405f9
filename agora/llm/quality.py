"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a plain column expression over the text and every rule is one row of
``RULES``, so a whole corpus is judged in a single scan without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.words import bind, word_list

# Frequent function words of the corpus languages (English, German, French, Spanish).
STOP_WORDS = ["the", "of", "and", "to", "in", "that", "is", "with", "for",
              "der", "die", "und", "das", "ist", "von", "den", "mit",
              "de", "la", "le", "les", "et", "un", "une", "que", "en", "dans",
              "el", "los", "las", "y", "por", "con", "para"]


@dataclass(frozen=True)
class Rule:
    """A document passes if ``low <= numerator / denominator <= high``.

    Without a denominator the measure itself is compared. A document whose denominator
    is zero fails the rule only if ``low`` is above zero.
    """

    name: str
    numerator: str
    denominator: str | None = None
    low: float | None = None
    high: float | None = None


# First the two hard limits, then the ratios on length, symbols, stop words and lines.
HARD_RULES = [
    Rule("few_words", "n_words", low=50),
    Rule("repeated_phrases", "n_repeat_words", "n_words", high=0.5),
]
RULES = [
    Rule("many_words", "n_words", high=1_000_000),
    Rule("word_length", "word_chars", "n_words", low=2.5, high=15),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("stop_words", "n_stop_words", "n_words", low=0.01),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
]


def repeated_phrase_words(words: Column, n: int = 3) -> Column:
    """How many words lie in an ``n``-word window whose words occur there twice or more.

    Each window becomes one long, its hash in the high bits and its position in the low
    ones (as few as the text needs, so at least 44 bits of hash for a million words).
    After one primitive sort equal windows are neighbours; their positions, sorted
    again, give the covered length.
    """
    def covered(w: Column) -> Column:
        bits = F.length(F.bin(F.size(w)))

        def windows(b: Column) -> Column:
            return F.array_sort(F.transform(
                F.sequence(F.lit(0), F.size(w) - n),
                lambda i: F.call_function("shiftleft", F.xxhash64(*[F.get(w, i + k) for k in range(n)]), b)
                .bitwiseOR(i.cast("bigint"))))

        def starts(keys: Column, b: Column) -> Column:
            def same(x: Column, j: Column) -> Column:
                own = F.call_function("shiftright", x, b)
                return (F.coalesce(F.call_function("shiftright", F.get(keys, j - 1), b) == own, F.lit(False))
                        | F.coalesce(F.call_function("shiftright", F.get(keys, j + 1), b) == own, F.lit(False)))
            low = F.call_function("shiftleft", F.lit(1).cast("bigint"), b) - 1
            return F.array_sort(F.transform(F.filter(keys, same), lambda x: x.bitwiseAND(low)))

        def length(found: Column) -> Column:
            gaps = F.transform(found, lambda x, j: F.least(
                F.lit(n).cast("bigint"), F.coalesce(F.get(found, j + 1) - x, F.lit(n).cast("bigint"))))
            return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda a, x: a + x)

        return bind(bits, lambda b: bind(windows(b), lambda keys: bind(starts(keys, b), length)))

    return F.when(F.size(words) > n, covered(words)).otherwise(F.lit(0).cast("bigint"))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures of a text: word, character, symbol, stop-word and line counts."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measures = bind(F.struct(word_list(text).alias("w"), lines.alias("l")), lambda s: F.struct(
        F.size(s["w"]).cast("bigint").alias("n_words"),
        F.length(F.array_join(s["w"], "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        F.size(s["l"]).cast("bigint").alias("n_lines"),
        (F.size(s["l"]) - F.size(F.array_distinct(s["l"]))).cast("bigint").alias("n_dup_lines"),
        (F.size(s["w"]) - F.size(F.filter(s["w"], lambda x: ~F.lower(x).isin(STOP_WORDS))))
        .cast("bigint").alias("n_stop_words"),
        bind(s["w"], lambda w: repeated_phrase_words(w)).alias("n_repeat_words")))
    return docs.withColumn("_m", measures)


def passes(rule: Rule, measures: Column) -> Column:
    """Column expression of one row of the threshold table."""
    value = measures[rule.numerator].cast("double")
    scale = measures[rule.denominator].cast("double") if rule.denominator else F.lit(1.0)
    tests = []
    if rule.low is not None:
        tests.append(value >= rule.low * scale if rule.low <= 0 else (value >= rule.low * scale) & (scale > 0))
    if rule.high is not None:
        tests.append(value <= rule.high * scale)
    return reduce(lambda a, b: a & b, tests)


def judge(docs: DataFrame, text_col: str = "text", hard: list[Rule] | None = None,
          rules: list[Rule] | None = None) -> DataFrame:
    """Measure every document and apply the threshold tables.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines``,
    ``n_stop_words`` and ``n_repeat_words``, ``base_failed`` (a hard rule failed),
    ``failed_rules`` (names of all failed rules) and ``kept``. Null, empty and blank
    texts have all counts zero and fail. Repeated rows are judged alike; an existing
    column with a clashing name is replaced.
    """
    hard = HARD_RULES if hard is None else hard
    rules = RULES if rules is None else rules
    measured = measure(docs, text_col)
    names = [f.name for f in measured.schema["_m"].dataType.fields]
    m = F.col("_m")
    failed = F.array_compact(F.array(*[F.when(~passes(r, m), F.lit(r.name)) for r in [*hard, *rules]]))
    return (measured
            .withColumns({n: m[n] for n in names}
                         | {"base_failed": ~reduce(lambda a, b: a & b, [passes(r, m) for r in hard]),
                            "failed_rules": failed})
            .withColumn("kept", F.size("failed_rules") == 0)
            .drop("_m"))
