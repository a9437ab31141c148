"""Threshold-based text quality rules, compiled into a single projection with no shuffles or UDFs."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    length,
    lit,
    ltrim,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from lotlens.functions.arrays import bind_once
from lotlens.llm.text import WORD, null_to_empty, split_words

SYMBOLS = "[#*$%&|<>]"
# The most common function words of English, German, French and Spanish.
STOP_WORDS = (
    *"a and are as at be by for from have in is it of on or that the this to was with".split(),
    *"als auf das dem den der des die ein eine für im ist mit nicht sich und von zu".split(),
    *"au dans de des du en est et la le les par pas pour que qui sur un une".split(),
    *"al con de del el en es la las lo los no para por que se un una y".split(),
)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_EXTRA_COUNTS = (
    "n_stop_words",
    "n_capitals",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
# Maps each ratio metric to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


class Rule(NamedTuple):
    """Inclusive bounds for a count or ratio metric. ``None`` means unbounded on that side."""

    measure: str
    low: float | None
    high: float | None


# Minimum requirements for any usable text.
BASE_RULES = (Rule("n_words", 50, None), Rule("repeat_word_ratio", None, 0.5))
# Mostly based on Rae et al. (2021), appendix A.1.
RULES = (
    *BASE_RULES,
    Rule("mean_word_length", 3, 10),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_ratio", 0.05, None),
    Rule("capital_ratio", None, 0.5),
    Rule("dup_line_ratio", None, 0.3),
    Rule("bullet_line_ratio", None, 0.9),
    Rule("ellipsis_line_ratio", None, 0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Iterable[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Compute quality metrics for each text and check them against ``(measure, low, high)`` rules.

    Adds the counts from :func:`text_counts`, ``failed`` (the out-of-range metrics, in rule order) and ``kept``,
    overwriting any columns with those names. Each row is evaluated independently, using only its ``text``. Null text is
    treated as empty, a ratio with a zero denominator is 0, and empty input gives empty output.
    """
    parsed_rules = [Rule(*rule) for rule in rules]
    count_names = COUNTS + _EXTRA_COUNTS

    def evaluate_rules(counts: Column) -> Column:
        failed = array_compact(
            array(*(_check_rule(counts, rule) for rule in parsed_rules))
        ).cast("array<string>")
        return struct(
            *(counts[name].alias(name) for name in count_names), failed.alias("failed")
        )

    # Use a single expression so that a pushed-down filter computes the metrics once instead of once per rule.
    evaluated = docs.withColumn(
        "failed", bind_once(text_counts("text", stop_words), evaluate_rules)
    )
    results = {name: col("failed")[name] for name in (*count_names, "failed")}
    return evaluated.withColumns(results | {"kept": size(results["failed"]) == 0})


def text_counts(text: Column | str, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of all the text counts used by the quality rules.

    ``word_chars`` counts the code points in words. Lines without words are ignored, and ``n_dup_lines`` counts lines
    that duplicate an earlier one. ``n_repeat_words`` counts the words covered by trigrams that occur more than once.
    """
    text = null_to_empty(text)
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )

    def compute_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(SYMBOLS)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_stop_words": size(
                F.filter(tokens, lambda word: word.isin(stop_word_variants))
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: ltrim(line).substr(1, 1).isin(*"•‣◦·*-"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return bind_once(
        split_words(text),
        lambda tokens: bind_once(
            non_blank_lines, lambda lines: compute_counts(tokens, lines)
        ),
    )


def _check_rule(counts: Column, rule: Rule) -> Column:
    """Return the rule's metric name if its value is out of range, otherwise null."""
    if rule.measure in RATIOS:
        numerator, denominator = RATIOS[rule.measure]
        value = coalesce(try_divide(counts[numerator], counts[denominator]), lit(0.0))
    elif rule.measure in COUNTS + _EXTRA_COUNTS:
        value = counts[rule.measure]
    else:
        raise ValueError(f"unknown measure {rule.measure!r}")
    return when((value < lit(rule.low)) | (value > lit(rule.high)), lit(rule.measure))


def _ends_with_ellipsis(line: Column) -> Column:
    content = rtrim(line, lit(" \t\r"))
    return content.endswith("...") | content.endswith("…")


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting makes duplicates adjacent, keeping the cost O(n log n)."""
    n_trigrams = size(tokens) - 2
    trigrams = transform(
        F.slice(tokens, 1, n_trigrams),
        lambda word, idx: struct(
            concat_ws(" ", word, tokens[idx + 1], tokens[idx + 2]).alias("run"),
            idx.alias("at"),
        ),
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        duplicate_indices = F.filter(
            sequence(lit(1), n_trigrams - 1),
            lambda i: sorted_trigrams[i]["run"] == sorted_trigrams[i - 1]["run"],
        )
        word_positions = transform(
            duplicate_indices,
            lambda i: array(
                *(sorted_trigrams[i - k]["at"] + j for k in (0, 1) for j in (0, 1, 2))
            ),
        )
        return size(array_distinct(flatten(word_positions)))

    return when(
        n_trigrams > 1, bind_once(sort_array(trigrams), count_covered_words)
    ).otherwise(0)
