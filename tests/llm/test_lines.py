"""Tests for line deduplication by edit distance, checked against brute-force Levenshtein."""

import random
import re

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from glyphmeans.llm.lines import dedup_lines, drop_repeated_lines, edit_distance_within
from tests.llm.made_up import EDGE_CASE_ROWS, make_dataframe, sort_rows, generate_text


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        diagonal, row[0] = row[0], i
        for j, right_char in enumerate(right, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (left_char != right_char)
            )
    return row[-1]


def add_typos(rng, line, edits):
    for _ in range(edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "x", "é", "🙂"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@settings(max_examples=1500)
@given(st.text("ab🙂", max_size=12), st.text("ab🙂", max_size=12), st.integers(0, 6))
def test_banded_edit_distance_matches_levenshtein(left, right, max_edits):
    assert edit_distance_within(left, right, max_edits) == (
        levenshtein(left, right) <= max_edits
    )


def brute_force_line_dedup(rows, max_edits, min_length):
    def has_word(line):
        return bool(re.search(r"[^\x20\x09-\x0D]", line))

    sorted_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    distinct_lines = list(
        dict.fromkeys(
            line for _, text in sorted_rows for line in (text or "").split("\n")
        )
    )
    # DuckDB measures edit distance in bytes, so map multibyte characters to ASCII placeholders.
    normalized_lines = [
        line.replace("é", "~").replace("🙂", "^") for line in distinct_lines
    ]
    table = pa.table({"n": range(len(normalized_lines)), "line": normalized_lines})
    long_lines = duckdb.from_arrow(table).filter(f"length(line) >= {min_length}")
    join_condition = (
        f"a.n > b.n AND abs(length(a.line) - length(b.line)) <= {max_edits}"
    )
    pairs = long_lines.set_alias("a").join(long_lines.set_alias("b"), join_condition)
    distances = pairs.select("a.n, levenshtein(a.line, b.line)").fetchall()
    lines_to_drop = {
        distinct_lines[i] for i, distance in distances if distance <= max_edits
    }
    results = {}
    for doc_id, text in sorted_rows:
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            if not has_word(line) or line not in lines_to_drop:
                retained_lines.append(line)
                lines_to_drop.add(line)
        counts = sum(map(has_word, lines)), len(lines) - len(retained_lines)
        results[doc_id, text] = doc_id, text and "\n".join(retained_lines), *counts
    return [results[row] for row in rows]


def make_documents(rng, lines):
    rng.shuffle(lines)
    return [
        (i, "\n".join(lines[i : i + 7])) for i in range(0, len(lines), 7)
    ] + EDGE_CASE_ROWS


@pytest.mark.parametrize("edits, min_length", [(0, 1), (2, 20), (3, 4)])
def test_removes_near_duplicates_of_earlier_lines(spark, edits, min_length):
    rng = random.Random(edits)
    originals = [generate_text(rng, 1 + i % 9) for i in range(60)]
    lines = [
        add_typos(rng, line, count)
        for line in originals
        for count in (0, 0, 1, 2, 3, 4)
    ]
    rows = make_documents(rng, lines + ["", " ", "\r"] * 9)
    actual = dedup_lines(make_dataframe(spark, rows), edits, min_length).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force_line_dedup(rows, edits, min_length)
    )


def test_splitting_skewed_buckets_preserves_matches(spark):
    rng = random.Random(9)
    lines = [
        f"posted by user {''.join(rng.choices('abcdef', k=8))}" for _ in range(400)
    ]
    rows = make_documents(
        rng, lines + [add_typos(rng, line, 2) for line in lines[:100]]
    )
    actual = dedup_lines(make_dataframe(spark, rows), bucket_lines=100).collect()
    assert sort_rows(actual) == sort_rows(brute_force_line_dedup(rows, 2, 20))


def test_drops_emptied_documents_and_compares_long_lines_in_full(spark):
    long_line = generate_text(random.Random(10), 40_000, 40_000)
    rows = [
        (1, long_line),
        (2, f"<{long_line}>"),
        (3, f"<<{long_line}>>>\nown"),
        (4, "own\n\nnew"),
        (5, None),
    ]
    docs_df = make_dataframe(spark, rows)
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        rows[0],
        rows[2],
        (4, "\nnew"),
        rows[4],
    ]
