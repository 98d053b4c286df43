"""Tests that shards are complete, balanced and independent of input partitioning."""

import random
from collections import Counter, defaultdict

import pytest

from glyphmeans import cli
from glyphmeans.llm import jobs
from glyphmeans.llm.sharding import assign_shards, write_shards
from tests.llm.made_up import EDGE_CASE_ROWS, make_dataframe, sort_rows

NUM_SHARDS = 12


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: a third share one text, and some others form small duplicate groups."""
    rng = random.Random(3)
    texts = [f"{i} " + "é" * rng.randrange(100) for i in range(3000)]
    return [
        *enumerate([*texts, *texts[:500] * 2, *["hot " * 25] * 2000]),
        *EDGE_CASE_ROWS,
    ]


def collect_shard_assignments(docs):
    return (
        assign_shards(docs, NUM_SHARDS)
        .select("row.doc_id", "row.text", "size", "shard", "slot")
        .collect()
    )


def test_balances_shards_and_splits_only_oversized_groups(spark, rows):
    actual = collect_shard_assignments(make_dataframe(spark, rows))
    expected = [
        (doc_id, text, len((text or "").encode()) + 16) for doc_id, text in rows
    ]
    assert sort_rows(row[:3] for row in actual) == sort_rows(expected)
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in actual:
        sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text].add(row.shard)
    assert sorted(sizes) == list(range(NUM_SHARDS))
    assert all(
        abs(size - sizes.total() / NUM_SHARDS) <= 3 * 220 for size in sizes.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot " * 25
    ]
    assert sort_rows(
        collect_shard_assignments(make_dataframe(spark, rows[::-1], partitions=1))
    ) == sort_rows(actual)


@pytest.mark.parametrize(
    "few",
    [[], [(1, "x")], [(1, "x")] * 50, [(1, "x" * 3_000_000), (2, "y"), (3, None)]],
    ids=len,
)
def test_assigns_all_rows_when_shards_cannot_be_balanced(spark, few):
    actual = collect_shard_assignments(make_dataframe(spark, few))
    assert len({(row.shard, row.slot) for row in actual}) == len(few)
    assert all(0 <= row.shard < NUM_SHARDS for row in actual)


def test_written_shards_match_assignments(spark, rows, output):
    docs = make_dataframe(spark, rows[:300])
    write_shards(docs, NUM_SHARDS, output)
    saved_df = spark.read.parquet(output).select(
        "row.doc_id", "row.text", "size", "shard", "slot"
    )
    assert sort_rows(saved_df.collect()) == sort_rows(collect_shard_assignments(docs))
    with pytest.raises(FileExistsError):
        write_shards(docs, NUM_SHARDS, output)


def test_shard_documents_defaults_to_forty_shards(spark, medium_dir):
    actual = jobs.shard_documents(spark, medium_dir).collect()
    assert {(row.shard, row.law, row.grown_shard) for row in actual} == {
        (shard, "bytes", None) for shard in range(40)
    }


def test_shard_documents_runs_from_cli(spark, small_dir, output):
    cli.main(
        ["shard_documents", small_dir, "--shards", "2", "--save", output], spark, [jobs]
    )
    assert {row.shard for row in spark.read.parquet(output).collect()} == {0, 1}
