"""Quality rules: a table of thresholds, compiled into one expression of built-in functions.

Everything is computed inside a document's own row, so there is no shuffle and no Python.
"""

from collections.abc import Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    concat_ws,
    flatten,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from glyphmeans.llm.corpus import WHITE_SPACE, evaluate_once, text_or_empty


class Rule(NamedTuple):
    """A measure must lie from ``low`` to ``high``, both included. None leaves that side open."""

    measure: str
    low: float | None = None
    high: float | None = None


# These hold whatever other rules are given.
BASE_RULES = (Rule("n_words", low=50), Rule("repeat_word_ratio", high=0.5))

RULES = (
    Rule("mean_word_length", 2.5, 12),
    Rule("symbol_ratio", high=0.1),
    Rule("capital_ratio", high=0.3),
    Rule("stop_word_ratio", low=0.04),
    Rule("dup_line_ratio", high=0.5),
    Rule("bullet_line_ratio", high=0.9),
    Rule("ellipsis_line_ratio", high=0.3),
)

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the be to of and a in that have it for not on with as at this by from is are was
    der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par au sur avec
    de la que el en y a los del se las por un para con no una su al lo es
    """.split())

_SYMBOL_PATTERN = "[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"^\s*+[-*•‣◦]\s"
_ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*+$"
_REPEAT_NGRAM_SIZE = 3

# Each ratio, as the two counts that it divides.
_RATIO_METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
_COUNT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRICS = (*_COUNT_METRICS, *_RATIO_METRICS)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """For each row: ``doc_id``, the measures, ``base_failed``, ``kept`` and ``failed_rules``.

    Words are the runs between ASCII white space, and only lines with a word count as lines.
    ``n_repeat_words`` counts the words inside any three-word window that the text holds twice.
    A null text is empty; it has zero for every count and ratio, and fails the base rules. Each
    row is judged alone, whatever its id, and other columns are ignored.
    """
    return docs.select(
        "doc_id", compile_rules(rules, stop_words).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that ``assess_quality`` keeps, with all their columns."""
    return docs.filter(compile_rules(rules, stop_words)["kept"])


def compile_rules(rules: Sequence[Rule], stop_words: Collection[str]) -> Column:
    """Compile a table of (measure, low, high) rows into one struct over the column ``text``."""
    rules = [Rule(*rule) for rule in rules]
    if unknown := {rule.measure for rule in rules} - set(METRICS):
        raise ValueError(f"Unknown measures {sorted(unknown)}; choose from {METRICS}")

    def decide(counts: Column) -> Column:
        measures = {name: counts[name] for name in _COUNT_METRICS}
        for name, (part, whole) in _RATIO_METRICS.items():
            measures[name] = counts[part] / greatest(counts[whole], lit(1))
        failed = _find_failed_rules([*BASE_RULES, *rules], measures)
        return struct(
            *(measures[name].alias(name) for name in _COUNT_METRICS),
            (size(_find_failed_rules(BASE_RULES, measures)) > 0).alias("base_failed"),
            (size(failed) == 0).alias("kept"),
            failed.alias("failed_rules"),
            *(measures[name].alias(name) for name in _RATIO_METRICS),
        )

    text = text_or_empty()
    all_words = array_remove(split(text, f"[{WHITE_SPACE}]"), "")
    all_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )
    counted = evaluate_once(
        struct(all_words.alias("words"), all_lines.alias("lines")),
        lambda parts: _compute_counts(text, parts["words"], parts["lines"], stop_words),
    )
    return evaluate_once(counted, decide)


def _find_failed_rules(rules: Sequence[Rule], measures: dict[str, Column]) -> Column:
    """The names of the measures that lie outside their rules."""
    names = []
    for measure, low, high in rules:
        if low is not None:
            names.append(when(measures[measure] < low, measure))
        if high is not None:
            names.append(when(measures[measure] > high, measure))
    return array_compact(array(*names))


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    spellings = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.rlike(_ELLIPSIS_LINE_PATTERN))
        ),
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows, so that equal ones are neighbours, and count the words they cover."""

    def window(start: Column) -> Column:
        phrase = concat_ws(
            " ", *(words[start + shift] for shift in range(_REPEAT_NGRAM_SIZE))
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    def covered(ordered: Column) -> Column:
        repeats = F.filter(
            sequence(lit(1), size(ordered) - 1),
            lambda at: ordered[at]["phrase"] == ordered[at - 1]["phrase"],
        )
        return size(
            array_distinct(flatten(transform(repeats, partial(places, ordered))))
        )

    def places(ordered: Column, at: Column) -> Column:
        starts = ordered[at - 1]["start"], ordered[at]["start"]
        return array(
            *(start + shift for start in starts for shift in range(_REPEAT_NGRAM_SIZE))
        )

    windows = sort_array(
        transform(sequence(lit(0), size(words) - _REPEAT_NGRAM_SIZE), window)
    )
    return when(
        size(words) > _REPEAT_NGRAM_SIZE, evaluate_once(windows, covered)
    ).otherwise(0)
