"""Tests for the Jaccard similarity join and connected components, checked against brute force."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from glyphmeans.llm import jaccard, jobs
from glyphmeans.llm.components import find_component_roots
from glyphmeans.llm.corpus import read_corpus
from glyphmeans.llm.jaccard import drop_near_duplicates, jaccard_join
from glyphmeans.sources.scratch import ScratchScope
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_dataframe,
    sort_rows,
    generate_text,
    replace_random_words,
)


def components(n_nodes, edges):
    """Return each node's connected component as a set of nodes."""
    reachable = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if reachable[src] is not reachable[dst]:
            reachable[src] |= reachable[dst]
            for node in reachable[dst]:
                reachable[node] = reachable[src]
    return reachable


def find_similar_pairs(rows, threshold, width):
    doc_tokens = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            b" ".join(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in doc_tokens
    ]
    min_similarity = Fraction(str(threshold))
    edges = []
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= min_similarity * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            edges.append((left, right))
    return shingle_sets, edges


def brute_force_near_duplicates(rows, threshold, width):
    shingle_sets, edges = find_similar_pairs(rows, threshold, width)
    for i, component in enumerate(components(len(rows), edges)):
        min_doc_id = min({rows[node][0] for node in component} - {None}, default=None)
        yield rows[i][0], len(shingle_sets[i]), min_doc_id, sum(
            i in edge for edge in edges
        )


@pytest.fixture(scope="module")
def rows():
    """Rows with near and exact duplicates, a similarity chain, threshold ties and boilerplate."""
    rng = random.Random(7)
    base_text, chain_text, long_text = (
        generate_text(rng, 150),
        generate_text(rng, 120),
        generate_text(rng, 30_000),
    )
    texts = [replace_random_words(rng, base_text, rng.randrange(6)) for _ in range(120)]
    texts += [chain_text := replace_random_words(rng, chain_text, 1) for _ in range(40)]
    distinct_words = [f"w{i}" for i in range(30)]
    texts += [
        " ".join(distinct_words[:size])
        for size in (1, 2, 3, 4, 5, 8, 9, 12, 14, 20, 23)
    ]
    footer = generate_text(rng, 100)
    texts += [f"{generate_text(rng, size)} {footer}" for size in range(0, 60, 2)]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 300),
        base_text.upper(),
        "É e",
        "é E",
        "W1",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, base_text), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("threshold, width, group_size", [(0.85, 4, 8), (0.4, 1, 256)])
def test_edge_counts_and_components_match_brute_force(
    spark, rows, threshold, width, group_size
):
    actual = jaccard_join(
        make_dataframe(spark, rows), threshold, width, group_size
    ).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force_near_duplicates(rows, threshold, width)
    )


def test_components_are_exact_when_skewed_tokens_join_via_hub(spark, rows, monkeypatch):
    monkeypatch.setattr(jaccard, "_CROWDED_GROUPS", 2)
    actual = jaccard_join(
        make_dataframe(spark, rows), 0.85, 4, group_size=2, count_links=False
    ).collect()
    assert sort_rows(actual) == sort_rows(
        row[:3] for row in brute_force_near_duplicates(rows, 0.85, 4)
    )


def test_large_near_duplicate_cluster_generates_few_group_pairs(spark, monkeypatch):
    rng = random.Random(17)
    pair_counts = []
    original_paired = jaccard._paired
    base_text = generate_text(rng, 200)
    rows = [(i, replace_random_words(rng, base_text, 1)) for i in range(4000)]

    def record_pair_count(*args):
        pairs_df = original_paired(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard, "_paired", record_pair_count)
    assert [
        row.doc_id
        for row in drop_near_duplicates(
            make_dataframe(spark, rows), group_size=8
        ).collect()
    ] == [0]
    # An all-pairs comparison of the 500 groups would generate over 120,000 pairs.
    assert sum(pair_counts) < 12_000


def test_drop_near_duplicates_keeps_one_row_per_component(spark, rows):
    docs_df = make_dataframe(spark, rows)
    deduped_df = drop_near_duplicates(docs_df, group_size=8)
    node_components = components(len(rows), find_similar_pairs(rows, 0.8, 5)[1])
    representatives = {
        min(component, key=lambda i: (rows[i][0] is None, rows[i][0], i))
        for component in node_components
    }
    assert deduped_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in deduped_df.collect()) == sort_rows(
        rows[i] for i in representatives
    )


def test_component_roots_for_long_path_and_star_graphs(spark):
    path = random.Random(8).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((499, leaf) for leaf in range(100, 499)),
        (70, 70),
        (71, 72),
        (72, 71),
    ]
    with ScratchScope() as scratch:
        roots_df = find_component_roots(
            spark.createDataFrame(edges, "node bigint, other bigint"), scratch
        )
        actual = dict(roots_df.collect())
    assert actual == {
        node: min(component)
        for node, component in enumerate(components(500, edges))
        if min(component) < node
    }


def test_near_duplicate_job_matches_brute_force(spark, small_dir):
    input_rows = read_corpus(spark, small_dir).select("doc_id", "text").collect()
    actual = jobs.near_copy_classes(spark, small_dir).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force_near_duplicates(input_rows, 0.85, 4)
    )
