"""Rule-based document quality filter, evaluated in one projection.

A table of thresholds names measures and the range each must stay in. The
table is compiled into plain column expressions, so a document is judged
where it is read: no shuffle and no user function.

Words are runs of characters other than ASCII white space. A null text counts
as empty. A text without words or lines has null ratios; a null ratio passes
its rule, and the least number of words rejects such a text anyway.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^ \t-\r]+"
SYMBOL = r"[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "as", "was", "on", "be", "at", "by",
    "der", "die", "das", "und", "zu", "den", "von", "mit", "sich", "des", "dem", "ein", "eine", "ist", "im", "nicht",
    "le", "la", "les", "de", "et", "un", "une", "du", "est", "que", "qui", "dans", "pour", "par", "sur", "au", "pas",
    "el", "los", "las", "y", "del", "se", "por", "con", "una", "su", "para", "es", "al", "lo", "como", "no",
)


class Rule(NamedTuple):
    """A document passes when ``low <= measure / per <= high``; None leaves a side open."""

    name: str
    measure: str
    per: str | None
    low: float | None
    high: float | None


# Rejected before any other rule: short texts, and texts mostly made of
# three-word windows that they repeat.
BASE_RULES = (
    Rule("words", "n_words", None, 50, None),
    Rule("repeated_words", "n_repeat_words", "n_words", None, 0.5),
)
RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 12.0),
    Rule("symbols", "n_symbols", "n_words", None, 0.1),
    Rule("exclamations", "n_exclamations", "n_words", None, 0.3),
    Rule("stop_words", "n_stop_words", "n_words", 0.02, None),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", None, 0.5),
)


def _windows(words: Column) -> Column:
    """Each three-word window's 64-bit hash and position, sorted, so that equal ones are neighbours."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.sort_array(
        F.transform(
            starts,
            lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")),
        )
    )


def _repeated_words(windows: Column) -> Column:
    """Words covered by a window that the text holds more than once."""
    repeated = F.filter(
        windows,
        lambda window, i: (window["hash"] == F.get(windows, i - 1)["hash"]) | (window["hash"] == F.get(windows, i + 1)["hash"]),
    )
    return F.aggregate(
        F.sort_array(F.transform(repeated, lambda window: window["at"])),
        F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda seen, at: F.struct((seen["words"] + F.least(F.lit(3), at - seen["last"])).alias("words"), at.alias("last")),
        lambda seen: seen["words"],
    )


def measures(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Add the struct column ``into`` with the counts that rules refer to."""
    value = F.coalesce(F.col(text), F.lit(""))
    words, lines = F.col(f"{into}.words"), F.col(f"{into}.lines")
    read = docs.withColumn(
        into,
        F.struct(
            F.regexp_extract_all(value, F.lit(WORD), F.lit(0)).alias("words"),
            F.filter(F.split(value, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        ),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(value, F.lit(SYMBOL)),
        "n_exclamations": F.regexp_count(value, F.lit("!")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_stop_words": F.size(F.filter(words, lambda word: F.lower(word).isin(*STOP_WORDS))),
    }
    counted = read.withColumn(into, F.struct(*[c.cast("long").alias(name) for name, c in counts.items()], _windows(words).alias("windows")))
    return counted.withColumn(
        into,
        F.struct(
            *[F.col(f"{into}.{name}").alias(name) for name in counts],
            _repeated_words(F.col(f"{into}.windows")).cast("long").alias("n_repeat_words"),
        ),
    )


def fails(rule: Rule, of: str = "quality") -> Column:
    """Whether the measured value breaks the rule."""
    value = F.col(f"{of}.{rule.measure}")
    if rule.per:
        value = F.try_divide(value, F.col(f"{of}.{rule.per}"))
    broken = []
    if rule.low is not None:
        broken.append(value < F.lit(rule.low))
    if rule.high is not None:
        broken.append(value > F.lit(rule.high))
    return F.coalesce(reduce(lambda a, b: a | b, broken, F.lit(False)), F.lit(False))


def failed_rules(rules: tuple[Rule, ...], of: str = "quality") -> Column:
    """Names of the broken rules, in the order of the table."""
    return F.array_compact(F.array(*[F.when(fails(rule, of), F.lit(rule.name)) for rule in rules]))


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = BASE_RULES + RULES) -> DataFrame:
    """Every row with its measures in ``quality`` and the names of the rules that it breaks in ``failed_rules``.

    Input columns of these two names are replaced.
    """
    return measures(docs, text).withColumn("failed_rules", failed_rules(rules))
