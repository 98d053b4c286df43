"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Deduplicate documents with identical shingle sets into one *set* with a copy count.
2. Prune sets that have too many unique tokens to match any other set.
3. Partition the remaining sets into size-bounded groups of similar sets. Each group stores the
   union of its tokens and a token-by-member bitmap.
4. Generate candidate group pairs from the token-group matrix.
5. Use a member's overlap with a candidate group's union as an upper bound on its overlap with any
   member of that group. Compute exact overlaps, by matrix product, only where the bound qualifies.

Comparing two groups yields link counts and a spanning forest; document pairs are never emitted.
When many groups share a hot token, as in a huge near-duplicate cluster, each is first compared
with one hub group, and groups already connected by that pass are not compared with each other.
Based on Li, Yu and Koudas, "LES3: learning-based exact set similarity search", 2021.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from glyphmeans.llm.batches import (
    Batches,
    as_lists,
    run_start_mask,
    map_partitions,
    map_slices,
    lengths_to_offsets,
    slice_batches,
)
from glyphmeans.llm.components import find_component_roots
from glyphmeans.llm.corpus import (
    DOC_KEY_SCHEMA,
    to_exact_fraction,
    select_keyed_rows,
    select_keyed_texts,
)
from glyphmeans.llm.words import shingle_sets
from glyphmeans.sources.scratch import ScratchScope, materialise

_GROUP_TOKENS = 1 << 19
_CROWDED_GROUPS = 32
_PRODUCT_COLUMNS = 4096


class _Group(NamedTuple):
    """Member sets sorted by id, the sorted union of their tokens, and a token-by-member bitmap."""

    set_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    union: np.ndarray
    bitmap: np.ndarray

    def packed(self) -> bytes:
        shape = np.array([len(self.set_ids), len(self.union)], np.int64)
        return b"".join(part.tobytes() for part in (shape, *self))

    def holds(self, token_indices: np.ndarray) -> np.ndarray:
        """Return a 0/1 matrix with one row per given union index and one column per member."""
        return np.unpackbits(
            self.bitmap[token_indices], axis=1, count=len(self.set_ids)
        )

    def only(self, members: np.ndarray, token_indices: np.ndarray) -> "_Group":
        """Select the given members and tokens, dropping tokens that no selected member contains."""
        rows = [
            np.packbits(self.holds(block)[:, members], axis=1)
            for block in _split_column_blocks(token_indices)
        ]
        bitmap = np.concatenate(rows)
        is_used = bitmap.any(axis=1)
        member_fields = (
            values[members] for values in (self.set_ids, self.sizes, self.copies)
        )
        return _Group(
            *member_fields, self.union[token_indices[is_used]], bitmap[is_used]
        )


def _deserialise_group(value: pa.BinaryScalar) -> _Group:
    content = value.as_py()
    n_members, n_tokens = np.frombuffer(content, np.int64, 2).tolist()
    ints = np.frombuffer(content, np.int64, 3 * n_members + n_tokens, 16)
    bitmap = np.frombuffer(content, np.uint8, offset=16 + ints.nbytes).reshape(
        n_tokens, -1
    )
    return _Group(*ints[: 3 * n_members].reshape(3, -1), ints[3 * n_members :], bitmap)


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    group_size: int = 256,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id
    in its connected component) and, if ``count_links`` is set, ``n_links``: the number of other
    rows it matches, including exact duplicates. Counting compares every pair of groups in a
    near-duplicate cluster, so disable it if one cluster may be a large part of the corpus.

    Shingles are ``width``-word n-grams with A-Z lowercased, compared by 64-bit hash. A shorter
    text is a single shingle, and a null or wordless text matches nothing. Duplicate rows match
    each other, ``component_id`` is null only if all ids in the component are null, and other
    columns are ignored. ``group_size`` is a soft limit per group; it does not affect the result.
    """
    components = _classes(docs, threshold, width, group_size, count_links).select(
        "doc.doc_id",
        "n_shingles",
        col("first.doc.doc_id").alias("component_id"),
        "n_links",
    )
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, group_size: int = 256
) -> DataFrame:
    """Keep the lowest-id row of each ``jaccard_join`` component, preserving all columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    components = _classes(docs, threshold, width, group_size, count_links=False)
    canonical_docs = (
        components.filter(col("doc") == col("first.doc")).groupBy("doc").count()
    )
    rows = select_keyed_rows(docs).join(canonical_docs, "doc")
    deduplicated = rows.filter(col("count") > 1).dropDuplicates(["doc"])
    return rows.filter(col("count") == 1).union(deduplicated).select("row.*")


def _classes(
    docs: DataFrame, threshold: float, width: int, group_size: int, count_links: bool
) -> DataFrame:
    share = to_exact_fraction(threshold)
    texts = select_keyed_texts(docs)
    sort_key = struct(col("doc.doc_id").isNull().alias("unnamed"), "doc")
    with ScratchScope() as scratch:
        schema = f"{DOC_KEY_SCHEMA}, high bigint, low bigint, n_shingles bigint, screened array<bigint>"
        profiles = scratch.save(
            map_slices(texts, partial(_profile_sets, share, width), schema).withColumn(
                "set_id", monotonically_increasing_id()
            )
        )
        sets = scratch.save(
            profiles.filter(col("n_shingles") > 0)
            .groupBy("high", "low")
            .agg(
                F.min("set_id").alias("set_id"),
                count("*").alias("copies"),
                F.min(sort_key).alias("first"),
                F.min("n_shingles").alias("size"),
            )
        )
        doc_digests = scratch.save(profiles.select("doc", "high", "low", "n_shingles"))
        assignments = _assign_groups(profiles, sets, share, group_size, scratch)
        scratch.drop(profiles)
        groups = _build_groups(texts, assignments, width, scratch)
        matches, roots = _find_components(groups, share, count_links, scratch)

        matches_to_count = matches if count_links else matches.limit(0)
        link_counts = matches_to_count.groupBy("set_id").agg(
            F.sum("links").alias("links")
        )
        set_components = scratch.save(
            sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
            .join(link_counts, "set_id", "left")
            .select(
                "high",
                "low",
                "first",
                coalesce("root", "set_id").alias("root"),
                (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            )
        )
        canonical_docs = scratch.save(
            set_components.groupBy("root").agg(F.min("first").alias("first"))
        )
        return materialise(
            doc_digests.join(
                set_components.drop("first").join(canonical_docs, "root"),
                ["high", "low"],
                "left",
            ).select(
                "doc",
                "n_shingles",
                coalesce("first", sort_key).alias("first"),
                coalesce("n_links", lit(0)).alias("n_links"),
            )
        )


def _profile_sets(share: Fraction, width: int, batch: pa.RecordBatch) -> list:
    """Compute each set's digest and size, and sample its tokens for frequency counting.

    Every set samples the same hashes, at twice the fraction of tokens that a match may be missing.
    """
    tokens, offsets = shingle_sets(batch["text"], width)
    digests = [
        xxhash.xxh3_128_digest(tokens[a:b]) for a, b in pairwise(offsets.tolist())
    ]
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    sample_mask = (tokens & 255) <= max(16, int(512 * (1 - share)))
    sampled_tokens = as_lists(
        tokens[sample_mask], lengths_to_offsets(sample_mask)[offsets]
    )
    return [batch["doc"], high, low, np.diff(offsets), sampled_tokens]


def _assign_groups(
    profiles: DataFrame,
    sets: DataFrame,
    share: Fraction,
    group_size: int,
    scratch: ScratchScope,
) -> DataFrame:
    """Prune sets that cannot match any other, and assign each remaining set to a group.

    The blocking key is a set's lowest token of near-median frequency, which near-duplicates tend
    to share. This excludes both document-specific edits (rare) and boilerplate (common).
    """
    set_tokens = profiles.join(sets.select("set_id"), "set_id").select(
        "set_id", explode("screened").alias("token")
    )
    token_counts = set_tokens.groupBy("token").agg(
        count("*").alias("holders"), F.min("set_id").alias("set_id")
    )
    is_unique = col("holders") == 1
    # Compute each set's unique-token count and each shared token's frequency in a single pass.
    token_stats = scratch.save(
        token_counts.groupBy(
            when(is_unique, col("set_id")).alias("set_id"),
            when(~is_unique, col("token")).alias("token"),
        ).agg(F.sum("holders").alias("n"))
    )
    unique_counts = token_stats.filter(col("token").isNull()).select("set_id", "n")
    max_missing_scaled = col("size") * (share.denominator - share.numerator)
    candidate_sets = scratch.save(
        sets.join(unique_counts, "set_id", "left")
        .filter(coalesce("n", lit(0)) * share.denominator <= max_missing_scaled)
        .select("set_id", "copies", "size", "first.doc")
    )
    lowest_tokens = profiles.select(
        "set_id", F.slice("screened", 1, 15).alias("screened")
    )
    ranked_tokens = (
        lowest_tokens.join(candidate_sets.select("set_id"), "set_id")
        .select("set_id", explode("screened").alias("token"))
        .join(token_stats.select("token", "n"), "token")
        .groupBy("set_id")
        .agg(sort_array(collect_list(struct("n", "token"))).alias("ranked"))
    )
    median = col("ranked")[(size("ranked") / 2).cast("int")]["n"]
    typical_tokens = F.filter(
        "ranked", lambda token: token["n"].between(median / 2, median * 2)
    )
    signatures = scratch.save(
        candidate_sets.join(ranked_tokens, "set_id", "left").select(
            *candidate_sets.columns,
            coalesce(array_min(typical_tokens["token"]), "set_id").alias("signature"),
        )
    )
    load_factor = greatest(count("*") / group_size, F.sum("size") / _GROUP_TOKENS)
    salt_counts = scratch.save(
        signatures.groupBy("signature").agg(ceil(load_factor).alias("parts"))
    )
    group_id = xxhash64("signature", pmod(xxhash64("set_id"), col("parts")))
    return signatures.join(salt_counts, "signature").select(
        "doc", "set_id", "copies", group_id.alias("group")
    )


def _build_groups(
    texts: DataFrame, assignments: DataFrame, width: int, scratch: ScratchScope
) -> DataFrame:
    def iter_members(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            tokens, offsets = shingle_sets(batch["text"], width)
            metadata = (
                batch[name].to_numpy().tolist()
                for name in ("group", "set_id", "copies")
            )
            yield from zip(
                *metadata, (tokens[a:b] for a, b in pairwise(offsets.tolist()))
            )

    def build_partition_groups(batches: Batches) -> Iterator[list]:
        buffer, buffered_bytes = [], 0
        for group_id, members in groupby(iter_members(batches), itemgetter(0)):
            # Deduplicate by set id, since fully duplicated rows arrive more than once.
            _, set_ids, copies, token_sets = zip(
                *{member[1]: member for member in members}.values()
            )
            sizes = np.array([len(tokens) for tokens in token_sets])
            all_tokens = np.concatenate(token_sets)
            union = np.sort(all_tokens)
            union = union[run_start_mask(union)]
            bitmap = np.zeros((len(union), (len(sizes) + 7) // 8), np.uint8)
            for i, tokens in enumerate(token_sets):
                bitmap[np.searchsorted(union, tokens), i // 8] |= 128 >> i % 8
            content = _Group(
                np.array(set_ids), sizes, np.array(copies), union, bitmap
            ).packed()
            buffer.append((group_id, content))
            buffered_bytes += len(content)
            if buffered_bytes > 8 * _GROUP_TOKENS:
                yield list(zip(*buffer))
                buffer, buffered_bytes = [], 0
        yield list(zip(*buffer))

    partitioned = texts.join(assignments, "doc").repartition("group")
    partitioned = partitioned.sortWithinPartitions("group", "set_id")
    return scratch.save(
        map_partitions(
            partitioned, build_partition_groups, "group bigint, content binary"
        )
    )


def _find_components(
    groups: DataFrame, share: Fraction, count_links: bool, scratch: ScratchScope
) -> tuple[DataFrame, DataFrame]:
    """Return the group comparison results and the sets' connected-component roots."""
    pruned_groups = _prune_groups(groups, share, scratch)
    prefixes = pruned_groups.select("group", explode("prefix").alias("token"))
    token_counts = prefixes.groupBy("token").agg(
        F.min("group").alias("group"), count("*").alias("n")
    )
    hubs = scratch.save(
        token_counts.filter((col("n") > _CROWDED_GROUPS) & lit(not count_links))
    )
    targets = prefixes
    has_hot_tokens = bool(hubs.count())
    if has_hot_tokens:
        targets = prefixes.join(hubs, "token", "left_anti").unionByName(hubs.drop("n"))
    candidates = prefixes.join(targets.withColumnRenamed("group", "target"), "token")
    pairs = _paired(
        pruned_groups, candidates.filter(col("group") > col("target")), scratch
    )
    self_pairs = groups.select("content", lit(None).cast("binary"))
    matches = scratch.save(_compare_group_pairs(pairs.union(self_pairs), share))
    roots = find_component_roots(
        matches.select(col("set_id").alias("node"), "other"), scratch
    )
    if has_hot_tokens:
        unconnected = _find_unconnected_pairs(
            prefixes.join(hubs.select("token"), "token"), pruned_groups, roots, scratch
        )
        new_matches = scratch.save(
            _compare_group_pairs(_paired(pruned_groups, unconnected, scratch), share)
        )
        roots = find_component_roots(
            roots.union(new_matches.drop("links")).toDF("node", "other"), scratch
        )
    return matches, roots


def _find_unconnected_pairs(
    cells: DataFrame, pruned_groups: DataFrame, roots: DataFrame, scratch: ScratchScope
) -> DataFrame:
    """Return group pairs that share a token, excluding pairs entirely within one component."""
    root = coalesce("root", "node")
    # A group that spans multiple components gets a unique negative label.
    label = when(F.min(root) == F.max(root), F.min(root)).otherwise(-1 - F.min("node"))
    members = pruned_groups.select("group", explode("members").alias("node"))
    labels = (
        members.join(roots, "node", "left").groupBy("group").agg(label.alias("label"))
    )
    cells = scratch.save(cells.join(labels, "group"))
    targets = cells.select(
        "token", col("label").alias("rival"), col("group").alias("target")
    )
    return (
        cells.join(scratch.save(targets.select("token", "rival").distinct()), "token")
        .filter(col("label") > col("rival"))
        .join(targets, ["token", "rival"])
    )


def _prune_groups(
    groups: DataFrame, share: Fraction, scratch: ScratchScope
) -> DataFrame:
    """Prune each group to the members and tokens that could match another group."""
    group_tokens = map_slices(
        groups, _union_group_tokens, "group bigint, token bigint", "content"
    )
    shared_counts = scratch.save(
        group_tokens.groupBy("token").count().filter(col("count") > 1)
    )
    rarest_first = sort_array(collect_list(struct("count", "token")))["token"]
    shared_tokens = (
        group_tokens.join(shared_counts, "token")
        .groupBy("group")
        .agg(rarest_first.alias("shared"))
    )
    schema = "group bigint, content binary, members array<bigint>, prefix array<bigint>"
    pruned = map_slices(
        groups.join(shared_tokens, "group"),
        partial(_prune_members, share),
        schema,
        "content",
    )
    return scratch.save(pruned)


def _paired(groups: DataFrame, reached: DataFrame, scratch: ScratchScope) -> DataFrame:
    """Return both serialised groups for each distinct (``group``, ``target``) pair."""
    pairs = scratch.save(reached.select("group", "target").distinct())
    targets = groups.select(
        col("group").alias("target"), col("content").alias("opened")
    )
    return (
        pairs.join(groups, "group").join(targets, "target").select("content", "opened")
    )


def _compare_group_pairs(pairs: DataFrame, share: Fraction) -> DataFrame:
    """Return rows of ``set_id``, a partial ``links`` count, and an ``other`` set in its component."""
    schema = "set_id bigint, links bigint, other bigint"
    return map_slices(pairs, partial(_open, share), schema, "content")


def _union_group_tokens(batch: pa.RecordBatch) -> list:
    unions = [_deserialise_group(content).union for content in batch["content"]]
    return [
        np.repeat(batch["group"].to_numpy(), list(map(len, unions))),
        np.concatenate(unions),
    ]


def _prune_members(share: Fraction, batch: pa.RecordBatch) -> list:
    """Keep members that share enough tokens with other groups, and compute their prefixes.

    Prefix filtering: with tokens ordered by group frequency, two matching sets must share a token
    in their prefixes. The prefix length is one more than the number of tokens that a match may be
    missing. Tokens unique to the group sort first.
    """
    rows = []
    for group_id, content, shared_tokens in zip(
        batch["group"].to_pylist(), batch["content"], batch["shared"]
    ):
        group = _deserialise_group(content)
        most_frequent_first = np.searchsorted(
            group.union, shared_tokens.values.to_numpy()[::-1]
        )
        min_overlap = -(-group.sizes * share.numerator // share.denominator)
        # Scanning by descending frequency, a member's prefix starts when its count hits min_overlap.
        n_shared, prefix_blocks = 0, []
        for block in _split_column_blocks(most_frequent_first):
            membership = group.holds(block)
            counts = n_shared + np.cumsum(membership, axis=0, dtype=np.int32)
            prefix_blocks.append(
                block[(membership & (counts >= min_overlap)).any(axis=1)]
            )
            n_shared = counts[-1]
        if (n_shared >= min_overlap).any():
            pruned = group.only(n_shared >= min_overlap, np.sort(most_frequent_first))
            rows.append(
                (
                    group_id,
                    pruned.packed(),
                    pruned.set_ids,
                    group.union[np.concatenate(prefix_blocks)],
                )
            )
    return list(zip(*rows))


def _open(share: Fraction, batch: pa.RecordBatch) -> list:
    results = [np.empty((3, 0), np.int64)]
    for query_content, target_content in zip(batch["content"], batch["opened"]):
        queries = _deserialise_group(query_content)
        target = (
            _deserialise_group(target_content) if target_content.is_valid else queries
        )
        if target is queries and len(queries.sizes) == 1:
            continue
        adjacency = _match_members(queries, target, share)
        if not adjacency.any():
            continue
        query_roots, target_roots = _label_block_components(
            adjacency, queries.set_ids, target.set_ids
        )
        if target is queries:
            np.fill_diagonal(adjacency, False)
        else:
            results.append(
                np.stack([target.set_ids, queries.copies @ adjacency, target_roots])
            )
        results.append(
            np.stack([queries.set_ids, adjacency @ target.copies, query_roots])
        )
    rows = np.concatenate(results, axis=1)
    return list(rows[:, rows[1] > 0])


def _match_members(queries: _Group, target: _Group, share: Fraction) -> np.ndarray:
    """Return a boolean matrix of matches between the members of ``queries`` and ``target``."""
    target_indices = np.minimum(
        np.searchsorted(target.union, queries.union), len(target.union) - 1
    )
    shared_blocks = _split_column_blocks(
        np.flatnonzero(target.union[target_indices] == queries.union)
    )
    max_overlap = sum(
        queries.holds(columns).sum(axis=0, dtype=np.int64) for columns in shared_blocks
    )
    min_union = np.maximum(queries.sizes, target.sizes.min())
    is_candidate = max_overlap * share.denominator >= min_union * share.numerator
    adjacency = np.zeros((len(queries.sizes), len(target.sizes)), bool)
    if is_candidate.any():
        overlap = np.zeros((is_candidate.sum(), len(target.sizes)), np.int64)
        for columns in shared_blocks:
            query_matrix = queries.holds(columns)[:, is_candidate].astype(np.float32)
            target_matrix = target.holds(target_indices[columns]).astype(np.float32)
            overlap += (query_matrix.T @ target_matrix).astype(np.int64)
        union = queries.sizes[is_candidate, None] + target.sizes - overlap
        adjacency[is_candidate] = overlap * share.denominator >= union * share.numerator
    return adjacency


def _label_block_components(
    adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with the lowest id reachable within one adjacency block."""
    sentinel = np.iinfo(np.int64).max
    while True:
        columns = np.minimum(
            columns, np.where(adjacency, rows[:, None], sentinel).min(axis=0)
        )
        updated_rows = np.minimum(
            rows, np.where(adjacency, columns, sentinel).min(axis=1)
        )
        if (updated_rows == rows).all():
            return rows, columns
        rows = updated_rows


def _split_column_blocks(columns: np.ndarray) -> list[np.ndarray]:
    return [
        columns[i : i + _PRODUCT_COLUMNS]
        for i in range(0, len(columns), _PRODUCT_COLUMNS)
    ]
