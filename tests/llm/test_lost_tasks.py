"""Tests that results are unchanged when tasks fail partway through and are retried."""

import random

import pytest
from pyspark import TaskContext

from glyphmeans.llm import archive
from glyphmeans.llm.jaccard import jaccard_join
from glyphmeans.llm.lines import dedup_lines
from tests.llm.made_up import (
    make_dataframe,
    sort_rows,
    generate_text,
    replace_random_words,
)


def inject_task_failures(df):
    """Return the same rows, but fail each task's first attempt after it yields one batch."""

    def fail_once(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost on purpose")

    return df.mapInArrow(fail_once, df.schema)


@pytest.mark.parametrize("operator", [dedup_lines, jaccard_join])
def test_operators_that_assign_row_ids_are_retry_safe(spark, operator):
    rng = random.Random(18)
    texts = [generate_text(rng, 120) for _ in range(10)]
    texts += [replace_random_words(rng, text, 1) for text in texts]
    docs_df = make_dataframe(spark, list(enumerate(texts))).select("doc_id", "text")
    assert sort_rows(operator(inject_task_failures(docs_df)).collect()) == sort_rows(
        operator(docs_df).collect()
    )


def test_archive_ignores_files_from_failed_attempts(spark, output, monkeypatch):
    write_records = archive._write_records

    def fail_after_writing(*args):
        yield from write_records(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    monkeypatch.setattr(archive, "_write_records", fail_after_writing)
    rows = [(i, f"http://example.com/{i}", f"page {i}") for i in range(30)]
    pages_df = make_dataframe(
        spark, rows, "page_id bigint, url string, html string", partitions=2
    )
    page_archive = archive.Archive(spark, output).write(pages_df)
    assert len((page_archive.folder / "warc").names()) == 4
    actual = page_archive.read(page_archive.find_pages(pages_df)).collect()
    assert (
        sorted((row.page_id, row.url, row.payload.decode()) for row in actual) == rows
    )
