"""Rule-based quality filter: counts per document, judged by one table.

Every count is a built-in array or text expression, and the threshold table
is compiled into a single boolean column, so a document is judged where it is
read: nothing is shuffled and no user function runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewfunnel.llm.text import SPACE, words

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it was for on are as with be by this from at or an not have has "
    "le la les de des du et un une est que qui dans pour sur au en il elle "
    "der die das und ist ein eine zu den dem von mit auf nicht es im sich "
    "el los las y una por con para del se su lo como"
).split()

SYMBOLS = r"[^#*$%&|<>]+"


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= numerator / denominator <= high``.

    ``denominator`` None takes the numerator as it is.  A ratio over zero
    passes, as there is nothing to judge.
    """

    name: str
    numerator: str
    denominator: str | None = None
    low: float | None = None
    high: float | None = None


# The most a document may be made of its own repeated three-word windows, and
# the fewest words worth keeping.
BASE_RULES = (
    Rule("enough words", "n_words", low=50),
    Rule("own repetition", "n_repeat_words", "n_words", high=0.5),
)

RULES = (
    Rule("word length", "word_chars", "n_words", low=2.5, high=12),
    Rule("symbols per word", "n_symbols", "n_words", high=0.1),
    Rule("stop words", "n_stop_words", "n_words", low=0.02),
    Rule("repeated lines", "n_dup_lines", "n_lines", high=0.3),
    Rule("lines cut off", "n_ellipsis_lines", "n_lines", high=0.3),
)

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_lines",
    "n_ellipsis_lines",
)


def compiled(rules: tuple[Rule, ...]) -> Column:
    """One boolean column that holds when every rule of the table does.

    Bounds are compared by multiplying out, so a zero denominator passes
    and no division can fail.
    """
    verdict = F.lit(True)
    for rule in rules:
        top = F.col(rule.numerator).cast("double")
        base = F.col(rule.denominator).cast("double") if rule.denominator else F.lit(1.0)
        if rule.low is not None:
            verdict = verdict & (top >= base * rule.low)
        if rule.high is not None:
            verdict = verdict & (top <= base * rule.high)
    return verdict


def window_numbers(words_in: str, count: str) -> Column:
    """One sorted number per three-word window of a document.

    The high bits are the window's hash and the low bits (mask ``_low``) its
    position, so equal windows lie side by side.  With up to a million words
    at least 44 bits of the hash remain.
    """

    def window(i: Column) -> Column:
        hashed = F.xxhash64(*[F.get(F.col(words_in), i + k) for k in range(3)])
        return hashed.bitwiseAND(F.bitwise_not(F.col("_low"))).bitwiseOR(i.cast("long"))

    starts = F.sequence(F.lit(0), (F.col(count) - 3).cast("int"))
    return F.when(F.col(count) >= 3, F.sort_array(F.transform(starts, window)))


def repeated_places(windows: str) -> Column:
    """Positions of the windows whose neighbour in sorted order is equal."""
    win = F.col(windows)

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a.bitwiseXOR(b) <= F.col("_low"), F.lit(False)) & (a.bitwiseXOR(b) >= 0)

    repeated = F.filter(win, lambda x, j: same(x, F.get(win, j - 1)) | same(x, F.get(win, j + 1)))
    return F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(F.col("_low"))))


def covered_words(places: str) -> Column:
    """Words inside the three-word windows that start at sorted ``places``."""
    at, three = F.col(places), F.lit(3).cast("long")
    steps = F.transform(at, lambda p, j: F.least(three, F.coalesce(F.get(at, j + 1) - p, three)))
    return F.coalesce(F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step), F.lit(0).cast("long"))


def quality_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts the rules judge (``COUNTS``, all long).

    A NULL text counts as one without words: every count is 0.  Input columns
    named like a count are replaced by it; other columns stay.
    """
    keep = [F.col(f"`{c}`") for c in docs.columns if c not in COUNTS]
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    split = docs.select(
        *keep,
        words(body).alias("_words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")).alias("_lines"),
        F.length(F.regexp_replace(body, SPACE + "+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(body, SYMBOLS, "")).cast("long").alias("n_symbols"),
    )
    counted = split.withColumn("n_words", F.size("_words").cast("long")).withColumn(
        "_low", F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin("n_words"))) - 1
    )
    windows = counted.withColumn("_windows", window_numbers("_words", "n_words"))
    return windows.withColumn("_places", repeated_places("_windows")).select(
        *keep,
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered_words("_places").alias("n_repeat_words"),
        F.size(F.filter("_words", lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.size(F.filter("_lines", lambda line: line.rlike("(\\.\\.\\.|…)\\s*$"))).cast("long").alias("n_ellipsis_lines"),
    )


def judge_quality(
    docs: DataFrame, text: str = "text", base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """``docs`` with its counts, ``base_failed`` and ``kept``.

    ``base_failed`` is true when a rule of ``base`` fails, so for every empty
    or NULL text; ``kept`` needs both tables to pass.  Repeated rows are
    judged alike, an empty table gives an empty one, and input columns named
    like an output column are replaced.
    """
    plain = docs.drop("base_failed", "kept")
    return quality_counts(plain, text).withColumns(
        {"base_failed": ~compiled(base), "kept": compiled(base) & compiled(rules)}
    )


def good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their own columns.

    The optimiser would move the filter below the counts and repeat their
    whole expressions in it many times over.  It leaves a filter in place that
    also reads a row number.
    """
    judged = judge_quality(docs.select(F.col(f"`{text}`").alias("text"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_document")))
    numbered = judged.withColumn("_row", F.monotonically_increasing_id())
    return numbered.where(F.col("kept") & (F.col("_row") >= 0)).select("_document.*")
