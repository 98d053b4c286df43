"""Tests for suffix sorting against ``sorted`` and substring deduplication against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from glyphmeans.llm import jobs
from glyphmeans.llm.corpus import read_corpus
from glyphmeans.llm.repeats import remove_repeats
from glyphmeans.llm.suffix_array import difference_cover_sort, prefix_sort
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_dataframe,
    sort_rows,
    generate_text,
    replace_random_words,
)

SYMBOL_SEQUENCES = st.lists(st.integers(1, 2), max_size=60) | st.lists(
    st.sampled_from([1, 7, 2**30]), max_size=60
)


@given(SYMBOL_SEQUENCES)
def test_difference_cover_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert difference_cover_sort(np.array(symbols, np.int64)).tolist() == expected


@given(SYMBOL_SEQUENCES, st.integers(1, 20))
def test_prefix_doubling_sorts_to_given_depth(symbols, depth):
    prefixes = [
        symbols[i : i + depth] for i in prefix_sort(np.array(symbols, np.int64), depth)
    ]
    assert prefixes == sorted(symbols[i : i + depth] for i in range(len(symbols)))


def brute_force_substring_dedup(rows, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[i : i + length]
        for _, data in encoded
        for i in range(len(data) - length + 1)
    )
    for doc_id, data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, length, **options):
    result_rows = remove_repeats(
        make_dataframe(spark, rows), length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force_substring_dedup(rows, length))


def test_removes_repeated_passages_at_or_above_min_length(spark):
    rng = random.Random(5)
    short_text, boundary_text, long_text = (
        generate_text(rng, 300)[:size] for size in (399, 400, 1500)
    )
    texts = [
        f"{delimiter}{passage}{delimiter}"
        for passage in (short_text, boundary_text)
        for delimiter in "12"
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 2),
        "a" * 400,
        "b" * 401,
        "né " * 2000,
    ]
    text_to_split = generate_text(rng, 100)[:500]
    texts += [
        text_to_split,
        text_to_split[:250],
        text_to_split[250:],
        f"{generate_text(rng, 40_000)[:131_000]}{long_text[:700]}",
    ]
    repeated_text = generate_text(rng, 90)
    rows = [
        *enumerate(texts),
        (50, f"{repeated_text}-{repeated_text}"),
        *[(51, generate_text(rng, 90))] * 2,
        (None, long_text),
    ]
    assert_matches_brute_force(spark, [*rows, *EDGE_CASE_ROWS], 400)


@pytest.mark.parametrize("length", [1, 13])
def test_dense_repeats_over_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    rows = [(i, "".join(rng.choices("aé", k=rng.randrange(40)))) for i in range(30)]
    assert_matches_brute_force(spark, [*rows, *EDGE_CASE_ROWS], length)


def test_splitting_skewed_buckets_preserves_matches(spark):
    """All documents share a phrase below the minimum length; some also share the adjacent text."""
    rng = random.Random(6)
    phrase = generate_text(rng, 20)[:42]
    affixes = ["".join(rng.choices("abcd", k=30)) for _ in range(6000)]
    texts = [
        f"{prefix}{phrase}{suffix}"
        for prefix, suffix in zip(affixes[::2], affixes[1::2])
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts + texts[:1] * 1500)), 48, bucket_fragments=64
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 400)


def test_repeated_passages_job_matches_brute_force(spark, small_dir):
    rows = read_corpus(spark, small_dir).select("doc_id", "text").collect()
    actual = jobs.repeated_passages(spark, small_dir).drop("kept_sha256").collect()
    expected = [
        (doc_id, n_bytes, n_bytes - len(deduped), len(spans))
        for doc_id, n_bytes, spans, deduped in brute_force_substring_dedup(rows, 400)
    ]
    assert sort_rows(actual) == sort_rows(expected)
