"""Tests for language model scoring.

The unigram baseline is checked against reference counts. The context-mixing model is checked
for a valid probability distribution and evaluated on held-out data.
"""

import random
from collections import Counter
from math import exp, log, log10

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, median

from glyphmeans.llm import context_mixing, jobs, scoring
from glyphmeans.llm.scoring import score_documents
from glyphmeans.llm.words import split_words
from tests.checking import record_calls
from tests.llm.made_up import EDGE_CASE_ROWS, make_dataframe, sort_rows, generate_text


def compute_unigram_baseline(rows):
    doc_tokens = [[*(text or "").encode().lower().split(), None] for _, text in rows]
    held_out = [doc_id is not None and doc_id >= 100 for doc_id, _ in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(doc_tokens, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    for (doc_id, _), tokens, is_held_out in zip(rows, doc_tokens, held_out):
        score = sum(
            log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
        )
        yield doc_id, is_held_out, len(tokens), sum(
            token in counts for token in tokens
        ), total, round(score, 4)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(13)
    texts = [generate_text(rng, 200) for _ in range(99)] + [
        generate_text(rng, 30_000) + " " + "x" * 50
    ]
    unseen_text = generate_text(rng, 300)
    # Hold out an unseen text and a copy with its characters shuffled.
    return [
        *enumerate(
            [*texts, unseen_text, "".join(rng.sample(unseen_text, len(unseen_text)))]
        ),
        *EDGE_CASE_ROWS,
    ]


def test_scores_are_independent_of_partitioning_and_broadcast_vocabulary(spark, rows):
    held_out = col("doc_id") >= 100
    actual = score_documents(make_dataframe(spark, rows), held_out, 18).collect()
    repartitioned = score_documents(
        make_dataframe(spark, rows[::-1], partitions=1), held_out, 18, 100
    ).collect()
    for result in (actual, repartitioned):
        baseline_rows = [(*row[:5], round(row.base_score, 4)) for row in result]
        assert sort_rows(baseline_rows) == sort_rows(compute_unigram_baseline(rows))
    assert sorted(row.score for row in actual) == pytest.approx(
        sorted(row.score for row in repartitioned), 1e-5
    )
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in actual}
    assert bits_per_byte[100] < 3.5 and bits_per_byte[101] > 5


def test_untrained_model_scores_eight_bits_per_byte(spark):
    actual = score_documents(
        make_dataframe(spark, EDGE_CASE_ROWS), lit(True), 13
    ).collect()
    assert [row.bits_per_byte for row in actual] == pytest.approx(
        [8] * len(EDGE_CASE_ROWS), 1e-5
    )
    assert {(row.n_known, row.train_tokens, row.base_score) for row in actual} == {
        (0, 0, 0)
    }
    assert score_documents(make_dataframe(spark, []), lit(False), 13).count() == 0


def test_probabilities_sum_to_at_most_one(spark):
    """A model trained on a few very short words assigns them nearly all the probability mass."""
    words = ["a", "b", "aa", "ab", "ba", "bb"]
    eval_rows = [(-1, text) for text in (*words, "", "c", "a a", "aaa")]
    docs_df = make_dataframe(spark, [*enumerate(words * 500), *eval_rows])
    actual = (
        score_documents(docs_df, col("doc_id") < 0, 16).filter("held_out").collect()
    )
    assert 0.95 < sum(10**row.score for row in actual) <= 1


def get_bit_contexts(text):
    """Yield ``(contexts, bit)`` for each bit of the text, with all three predictors' contexts."""
    data = b" " * 8 + b" ".join((text or "").encode().lower().split()) + b"\n"
    for i in range(8, len(data)):
        history, bits = data[i - 8 : i], f"{data[i]:08b}"
        contexts = history[-2:], history[-4:], history[max(history.rfind(b" "), 0) :]
        for bit_index in range(8):
            yield [
                (*context, bits[:bit_index]) for context in enumerate(contexts)
            ], int(bits[bit_index])


def test_context_counts_are_exact_with_small_broadcast_limit(spark, rows):
    """Texts of up to 64 bytes end before any weight update, so scores depend only on counts."""
    train_rows = [*rows[:30], (30, "a\x00b a\x00b ac")]
    eval_texts = [
        rows[0][1][:60],
        rows[99][1][:60],
        rows[100][1][:60],
        "",
        "ab 文字 a\x00c",
    ]
    counts = Counter(
        (context, bit)
        for _, text in train_rows
        for contexts, bit in get_bit_contexts(text)
        for context in contexts
    )

    def score_bit(contexts, bit):
        odds = [
            (counts[context, bit] + 0.4) / (counts[context, 1 - bit] + 0.4)
            for context in contexts
        ]
        quantized_logits = [
            max(-127, min(127, round(12 * log(ratio)))) for ratio in odds
        ]
        mixed_logit = sum(
            weight * logit / 12
            for weight, logit in zip((0.2, 0.45, 0.4), quantized_logits)
        )
        return -log10(1 + exp(-mixed_logit))

    docs_df = make_dataframe(spark, [*train_rows, *enumerate(eval_texts, 100)])
    scores_df = (
        score_documents(docs_df, col("doc_id") >= 100, 13)
        .filter("held_out")
        .orderBy("doc_id")
    )
    expected = [
        sum(score_bit(*step) for step in get_bit_contexts(text)) for text in eval_texts
    ]
    assert [row.score for row in scores_df.collect()] == pytest.approx(expected, 1e-5)


def test_scores_are_independent_of_model_sharding(spark, rows, monkeypatch):
    docs_df = make_dataframe(spark, rows)
    held_out = col("doc_id") >= 100
    unsharded_scores = sorted(
        row.score for row in score_documents(docs_df, held_out).collect()
    )
    monkeypatch.setattr(scoring, "_BUCKET_BYTES", 10_000)
    monkeypatch.setattr(scoring, "_SLICE_BYTES", 10_000)
    monkeypatch.setattr(context_mixing, "_COUNTED_CELLS", 100)
    sharded_scores = sorted(
        row.score for row in score_documents(docs_df, held_out, 13).collect()
    )
    assert sharded_scores == pytest.approx(unsharded_scores, 1e-5)


def test_word_counts_are_exact_when_tasks_flush_partial_counts(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(scoring, "_SLICE_BYTES", 5_000)
    monkeypatch.setattr(scoring, "_COUNTED_WORDS", 500)
    actual = score_documents(
        make_dataframe(spark, rows), col("doc_id") >= 100
    ).collect()
    baseline_rows = [(*row[:5], round(row.base_score, 4)) for row in actual]
    assert sort_rows(baseline_rows) == sort_rows(compute_unigram_baseline(rows))


def test_word_lookups_are_deduplicated_within_batch(monkeypatch):
    rng = random.Random(3)
    words = generate_text(rng, 20).split()
    texts = pa.array([" ".join(rng.choices(words, k=500)) for _ in range(40)])
    texts = context_mixing.build_model_input(*split_words(texts))
    empty_table = context_mixing.PredictionTable(
        pa.table({"cells": [b""], "odds": [b""]})
    )
    missing_cells = empty_table.lacking(texts)
    uniform_table = context_mixing.PredictionTable(
        pa.table({"cells": [missing_cells], "odds": [bytes(len(missing_cells))]})
    )

    lookup_calls = record_calls(monkeypatch, context_mixing.PredictionTable, "find")
    n_bytes, bits = context_mixing.compute_code_lengths(
        uniform_table, empty_table, texts
    )
    assert bits == pytest.approx(8 * n_bytes, 1e-5)
    assert sum(len(keys) for _, keys in lookup_calls) < n_bytes.sum() / 10


def test_held_out_documents_compress_nearly_as_well_as_training_documents(
    spark, medium_dir
):
    scores_df = jobs.language_model_scores(spark, medium_dir)
    bits_per_byte = dict(
        scores_df.groupBy("held_out").agg(median("bits_per_byte")).collect()
    )
    assert (
        bits_per_byte[False]
        < bits_per_byte[True]
        < min(1.25 * bits_per_byte[False], 2.8)
    )
