"""Tests that each pipeline stage applies its filter and leaves clean documents unchanged."""

import random

import pytest

import corpus_pipeline
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_dataframe,
    generate_text,
    replace_random_words,
)


def write_data_folder(spark, data_dir, rows, items):
    docs_df = make_dataframe(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_dataframe(spark, items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir), docs_df.columns


def test_each_stage_drops_expected_documents(spark, tmp_path, output, monkeypatch):
    rng = random.Random(16)
    clean_texts = [generate_text(rng, 200) for _ in range(4)]
    item = generate_text(rng, 30, 30)
    repeated_line = clean_texts[0].split("\n")[0]
    rows = [
        *enumerate(clean_texts[:3]),
        (2, clean_texts[2]),
        (3, f"{repeated_line}!\n{clean_texts[3]}"),
        (4, "spam " * 200),
        (5, clean_texts[0]),
        (6, replace_random_words(rng, clean_texts[1].replace("\n", " "), 2)),
        (7, f"{generate_text(rng, 200)} {item}"),
        *EDGE_CASE_ROWS,
    ]
    data_dir, columns = write_data_folder(spark, tmp_path / "data", rows, [(1, item)])
    encoded_rows = corpus_pipeline.run(spark, data_dir, output).collect()

    stage_dfs = [
        spark.read.parquet(f"{output}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.columns == columns for df in stage_dfs[:-1])
    assert [sorted(row.doc_id for row in df.collect()) for df in stage_dfs] == [
        [0, 1, 2, 2, 3, 5, 6, 7],
        [0, 1, 2, 2, 3, 6, 7],
        [0, 1, 2, 3, 7],
        [0, 1, 2, 3],
        [0, 1, 2, 3],
    ]
    cleaned_rows = stage_dfs[3].orderBy("doc_id").collect()
    assert [(row.text, row.n_chars) for row in cleaned_rows] == [
        (text, len(text)) for text in clean_texts
    ]
    assert all(row.round_trip for row in encoded_rows)

    failing_stages = [
        (name, lambda *_: pytest.fail("ran again"))
        for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert corpus_pipeline.run(spark, data_dir, output).count() == 4


def test_detects_benchmark_item_partially_removed_by_line_dedup(spark, tmp_path):
    """Only an item's middle lines are duplicates: its first and last merge with adjacent text."""
    rng = random.Random(18)
    items = [generate_text(rng, 48, 16), generate_text(rng, 40, 8)]
    # The second copy of the short-line item has its first two lines joined.
    injected_texts = [
        items[0],
        items[0],
        items[1],
        items[1].replace("\n", " ", 1),
        items[0][:30],
    ]
    rows = [
        (i, f"{generate_text(rng, 200)} {text} {generate_text(rng, 200)}")
        for i, text in enumerate(injected_texts)
    ]
    data_dir, _ = write_data_folder(
        spark, tmp_path / "data", rows, [*enumerate(items), (None, None)]
    )
    assert [row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()] == [4]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    data_dir, _ = write_data_folder(
        spark, tmp_path / "data", [], [(1, "an item of a few words")]
    )
    assert corpus_pipeline.run(spark, data_dir).count() == 0
