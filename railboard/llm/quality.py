"""Threshold-based text quality rules, compiled into one projection of built-in expressions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railboard.llm.words import text_or_empty

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as by be are this at from have not "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les en un du une que pour est dans qui au par sur pas avec "
    "el y los se las del por con no una su para al es lo"
).split()


class QualityRule(NamedTuple):
    """A rule that passes when a text's ``measure`` is within the inclusive bounds."""

    name: str
    measure: str
    lowest: float | None = None
    highest: float | None = None


RULES = (
    QualityRule("too_short", "n_words", lowest=50),
    QualityRule("repeated_phrases", "repeat_word_ratio", highest=0.5),
    QualityRule("odd_word_length", "mean_word_chars", lowest=2.5, highest=12),
    QualityRule("symbols", "symbols_per_word", highest=0.25),
    QualityRule("few_stop_words", "stop_word_ratio", lowest=0.02),
    QualityRule("repeated_lines", "dup_line_char_ratio", highest=0.4),
    QualityRule("bullet_lines", "bullet_line_ratio", highest=0.9),
    QualityRule("cut_off_lines", "ellipsis_line_ratio", highest=0.5),
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_lines",
    "line_chars",
    "dup_line_chars",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

RATIOS = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "dup_line_char_ratio": ("dup_line_chars", "line_chars"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

_PHRASE_WORDS = 3


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``failed_rules`` and ``kept`` for every row of ``docs``.

    Words are split on ASCII whitespace, and blank lines are ignored. Null text is treated as empty,
    so its counts are 0. Ratios with a zero denominator are 0. Each row is evaluated independently,
    regardless of its id or any duplicates.
    """
    evaluated = _apply_rules(docs.select("doc_id", "text"), rules, stop_words)
    return evaluated.select("row.doc_id", *COUNT_COLUMNS, "failed_rules", "kept")


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Keep the rows that pass every rule, with all their columns unchanged."""
    return _apply_rules(docs, rules, stop_words).filter("kept").select("row.*")


def failed_rules(rules: Sequence[QualityRule]) -> Column:
    """Build an expression over ``COUNT_COLUMNS`` that returns the names of the failed rules."""
    names = [F.when(_violates_rule(rule), rule.name) for rule in rules]
    return F.array_compact(F.array(*names).cast("array<string>"))


def _violates_rule(rule: QualityRule) -> Column:
    if rule.measure in RATIOS:
        value = F.coalesce(F.try_divide(*RATIOS[rule.measure]), F.lit(0.0))
    elif rule.measure in COUNT_COLUMNS:
        value = F.col(rule.measure)
    else:
        raise ValueError(f"rule {rule.name} names no known measure: {rule.measure}")
    too_low = F.lit(False) if rule.lowest is None else value < rule.lowest
    return too_low if rule.highest is None else too_low | (value > rule.highest)


def _apply_rules(
    docs: DataFrame, rules: Sequence[QualityRule], stop_words: Sequence[str]
) -> DataFrame:
    normalized_text = F.regexp_replace("text", r"[\x09-\x0D]", " ")
    lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    tokenized = (
        docs.select(F.struct("*").alias("row"), text_or_empty().alias("text"))
        .withColumns(
            {"words": F.array_remove(F.split(normalized_text, " "), ""), "lines": lines}
        )
        .withColumn("phrases", _sorted_phrases(F.col("words")))
    )
    # Inlining a single-element array blocks predicate pushdown below the counts, which would
    # otherwise re-split the text for every reference to its words.
    counts = F.struct(
        *(count.alias(name) for name, count in _counts(stop_words).items())
    )
    return (
        tokenized.select("row", F.inline(F.array(counts)))
        .withColumn("failed_rules", failed_rules(rules))
        .withColumn("kept", F.size("failed_rules") == 0)
    )


def _counts(stop_words: Sequence[str]) -> dict[str, Column]:
    def count_chars(strings: Column) -> Column:
        return F.length(F.array_join(strings, ""))

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    words, lines = F.col("words"), F.col("lines")
    stop_word_forms = {
        form for word in stop_words for form in (word, word.capitalize())
    }
    counts = {
        "n_words": F.size(words),
        "word_chars": count_chars(words),
        "n_symbols": F.regexp_count("text", F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_phrases(F.col("phrases")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(sorted(stop_word_forms)))
        ),
        "n_lines": F.size(lines),
        "line_chars": count_chars(lines),
        "dup_line_chars": count_chars(lines) - count_chars(F.array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"\A\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    return {name: counts[name].cast("bigint") for name in COUNT_COLUMNS}


def _sorted_phrases(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    count = F.greatest(F.size(words) - (_PHRASE_WORDS - 1), F.lit(0))
    ngrams = F.arrays_zip(*(F.slice(words, n + 1, count) for n in range(_PHRASE_WORDS)))
    positions = F.slice(F.sequence(F.lit(0), count), 1, count)
    return F.sort_array(F.arrays_zip(ngrams.alias("words"), positions.alias("place")))


def _count_words_in_repeated_phrases(phrases: Column) -> Column:
    """Count the words covered by any trigram that occurs more than once."""

    def get_word_positions(index: Column) -> Column:
        starts = (F.get(phrases, index - lag)["place"] for lag in (0, 1))
        return F.array(
            *(start + offset for start in starts for offset in range(_PHRASE_WORDS))
        )

    duplicate_indices = F.filter(
        F.sequence(F.lit(0), F.size(phrases)),
        lambda index: F.get(phrases, index)["words"]
        == F.get(phrases, index - 1)["words"],
    )
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicate_indices, get_word_positions)))
    )
