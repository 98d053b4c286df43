"""Tests for the quality rules, checked against a Python reference and labelled documents."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from glyphmeans.llm import jobs
from glyphmeans.llm.corpus import read_corpus
from glyphmeans.llm.quality import Rule, assess_quality, filter_by_quality
from tests.llm.made_up import EDGE_CASE_ROWS, make_dataframe, sort_rows, generate_text

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def measured(doc_id, text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "A",
        "b",
        "#",
        "<|>",
        "é",
        "🙂",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        " ",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=i * 3))) for i in range(150)]
    rows += [
        *EDGE_CASE_ROWS,
        (200, "x x x"),
        (201, "x x x x"),
        (202, generate_text(rng, 100_000)),
    ]
    rows += [(203, "same " * 100_000)]
    actual = assess_quality(make_dataframe(spark, rows)).select(*BASE_COLUMNS).collect()
    assert sort_rows(actual) == sort_rows(measured(*row) for row in rows)


def test_thresholds_are_inclusive(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    word_lists = [
        distinct_words[:49],
        distinct_words,
        ["x"] * 25 + distinct_words[:25],
        ["x"] * 26 + distinct_words[:25],
    ]
    docs_df = make_dataframe(spark, list(enumerate(map(" ".join, word_lists))))
    assert [
        row.kept for row in assess_quality(docs_df, []).orderBy("doc_id").collect()
    ] == [
        False,
        True,
        True,
        False,
    ]


def test_each_violation_is_reported_in_failed_rules(spark):
    clean_text = generate_text(random.Random(2), 120)
    # Variants of one synthetic text, each modified to violate a single rule.
    violations = {
        "symbol_ratio": clean_text.replace(" ", " # ", 30),
        "capital_ratio": re.sub(r"\w{5}", lambda match: match[0].upper(), clean_text),
        "stop_word_ratio": re.sub(r"\b(the|of|and|to)\b", "", clean_text),
        "mean_word_length": re.sub(r"\w{5}", lambda match: match[0] * 5, clean_text),
        "dup_line_ratio": "".join(
            f"{line}\nmore\nless\n" for line in clean_text.split("\n")
        ),
        "bullet_line_ratio": "- " + clean_text.replace("\n", "\n- "),
        "ellipsis_line_ratio": clean_text.replace("\n", "...\n"),
    }
    docs_df = make_dataframe(spark, list(enumerate([clean_text, *violations.values()])))
    actual = assess_quality(docs_df).orderBy("doc_id").collect()
    assert [row.failed_rules for row in actual] == [
        [],
        *([name] for name in violations),
    ]
    assert (
        filter_by_quality(docs_df).collect() == docs_df.filter("doc_id = 0").collect()
    )
    assert filter_by_quality(docs_df, [Rule("n_symbols", high=0)]).count() == len(
        violations
    )


def test_rejects_unknown_metrics_and_accepts_empty_input(spark):
    empty_df = make_dataframe(spark, [])
    assert assess_quality(empty_df).count() == filter_by_quality(empty_df).count() == 0
    with pytest.raises(ValueError, match="Unknown measures"):
        assess_quality(empty_df, [("beauty", 1, None)])


def test_quality_report_matches_labels_without_udfs_or_shuffles(spark, medium_dir):
    report_df = jobs.quality_report(spark, medium_dir)
    assert not re.search(
        "Python|Arrow|Exchange|Generate", report_df._jdf.queryExecution().simpleString()
    )
    labelled_df = report_df.filter("n_words >= 50").join(
        read_corpus(spark, medium_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05
