"""Tests for the containment search, checked against a brute-force document-item comparison."""

import random
import re
from fractions import Fraction

import pytest

from glyphmeans.llm import decontamination
from glyphmeans.llm.decontamination import drop_contaminated, flag_contaminated
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_dataframe,
    sort_rows,
    generate_text,
    replace_random_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D!-/:-@\[-`{-~]+", (text or "").lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_contamination(rows, items, threshold):
    item_ngrams = [(item_id, shingles(text)) for item_id, text in items]
    for doc_id, text in rows:
        doc_ngrams = set().union(*(shingles(text, width) for width in range(1, 6)))
        scores = [
            (item_id, Fraction(len(ngrams & doc_ngrams), len(ngrams)))
            for item_id, ngrams in item_ngrams
            if ngrams
        ]
        matches = [
            (item_id, containment)
            for item_id, containment in scores
            if containment >= Fraction(str(threshold))
        ]
        matched_ids = sorted({item_id for item_id, _ in matches} - {None})
        yield doc_id, bool(matches), matched_ids, max(
            (float(containment) for _, containment in matches), default=None
        )


@pytest.fixture(scope="module")
def corpus():
    """Documents with verbatim, truncated, edited and uppercased copies of benchmark items.

    The items vary in length, and some share a template.
    """
    rng = random.Random(4)
    texts = [
        generate_text(rng, n_words, 1000)
        for n_words in (5, 6, 9, 14, 14, 20, 21, 36, 37, 70, 300)
    ]
    texts += [
        f"which of these is the right answer {generate_text(rng, 8)}" for _ in range(12)
    ]
    items = [
        *enumerate(texts),
        (3, texts[3]),
        (50, texts[3]),
        (None, texts[5]),
        (51, None),
        (52, "?"),
    ]
    items.append((53, "two words"))
    injected_texts = ["Two, words!", "which of these is the right answer"]
    for text in texts:
        words = text.split()
        injected_texts += [
            text,
            f'"{text.upper()}"',
            replace_random_words(rng, text, 1),
            replace_random_words(rng, text, 4),
        ]
        injected_texts += [
            " ".join(words[: len(words) - n_dropped]) for n_dropped in (1, 2, 3, 7)
        ]
    rows = [
        (i, f"{generate_text(rng, 30)} {text} {generate_text(rng, 30)}")
        for i, text in enumerate(injected_texts)
    ]
    rows += [
        (900, injected_texts[0]),
        (901, f"{generate_text(rng, 60_000)} {texts[0]} {texts[8]}"),
        rows[2],
    ]
    return [*rows, (None, texts[2]), *EDGE_CASE_ROWS], items


@pytest.mark.parametrize("threshold, filter_bits", [(0.8, 24), (0.5, 4)])
def test_flags_match_brute_force_even_with_saturated_filter(
    spark, corpus, monkeypatch, threshold, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rows, items = corpus
    actual = flag_contaminated(
        make_dataframe(spark, rows),
        make_dataframe(spark, items, ITEMS_SCHEMA),
        threshold,
    ).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force_contamination(rows, items, threshold)
    )


def test_drop_contaminated_preserves_clean_rows(spark, corpus):
    rows, items = corpus
    docs_df = make_dataframe(spark, rows)
    clean_df = drop_contaminated(docs_df, make_dataframe(spark, items, ITEMS_SCHEMA))
    expected = [
        row
        for row, result in zip(rows, brute_force_contamination(rows, items, 0.8))
        if not result[1]
    ]
    assert clean_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in clean_df.collect()) == sort_rows(expected)


def test_short_items_are_found_inside_longer_documents(spark):
    items = [
        (1, "quartz"),
        (2, "blue moon"),
        (3, "one two three"),
        (4, "north south east west"),
    ]
    filler = generate_text(random.Random(5), 30)
    rows = [
        (1, f"Quartz! {filler}"),
        (2, f"{filler} blue\nmoon {filler} one, two, three"),
        (3, f"{filler} north south east west {filler}"),
        (4, "a blue moon"),
        (5, f"quartzite moon blue one two {filler} three north south east"),
    ]
    actual = (
        flag_contaminated(
            make_dataframe(spark, rows), make_dataframe(spark, items, ITEMS_SCHEMA)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.item_ids for row in actual] == [[1], [2, 3], [4], [2], []]


def test_empty_benchmark_flags_no_documents(spark):
    actual = flag_contaminated(
        make_dataframe(spark, EDGE_CASE_ROWS), make_dataframe(spark, [], ITEMS_SCHEMA)
    ).collect()
    assert [row.contaminated for row in actual] == [False] * len(EDGE_CASE_ROWS)
