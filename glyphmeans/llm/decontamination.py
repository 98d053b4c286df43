"""Benchmark decontamination by size-partitioned MinHash containment search.

A short item inside a long document has a very low Jaccard similarity with it, so the metric is
containment: the fraction of the item's shingles found in the document. Items are partitioned by
size, and each gets a bottom-k sketch, with k set by its partition. Because k exceeds the number of
shingles a contaminated document can be missing, the search has no false negatives. Documents are
probed with all their shingles, and candidates are verified on the words rather than their hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    least,
    length,
    lit,
    pmod,
    row_number,
    sha2,
    size,
    sort_array,
    unhex,
)

from glyphmeans.llm.batches import (
    Batches,
    as_binary,
    as_lists,
    flatten_bytes,
    map_partitions,
    map_slices,
    lengths_to_offsets,
    slice_batches,
)
from glyphmeans.llm.corpus import (
    DOC_KEY_SCHEMA,
    doc_key,
    to_exact_fraction,
    select_keyed_rows,
    select_keyed_texts,
    text_or_empty,
)
from glyphmeans.llm.words import shingle_hashes, shingle_sets, split_words
from glyphmeans.sources.scratch import ScratchScope, materialise

# The broadcast prefilter has at most 2^24 two-byte slots. A benchmark that saturates it sends
# more false positives to the join, but the results are unchanged.
MAX_FILTER_BITS = 24

_NUM_PARTITIONS = 16
_EXTRA_SKETCH_VALUES = 4
_TEMPLATE_ITEMS = 8
_PUNCTUATION = rb"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return every (``doc``, ``item_id``, ``containment``) with containment >= ``threshold``.

    Shingles are runs of ``width`` words; case and ASCII punctuation are ignored. An item with fewer
    words is a single shingle and matches any document containing those words consecutively. Null
    texts and texts without words never match. Duplicate rows on either side produce a single pair.
    """
    min_containment = to_exact_fraction(threshold)
    items = benchmark.select(
        "item_id", unhex(sha2(text_or_empty(), 256)).alias("item"), text_or_empty()
    )
    with ScratchScope() as scratch:
        item_texts = scratch.save(items.select("item", "text").distinct())
        sketches = scratch.save(
            _build_sketches(item_texts, min_containment, width, scratch)
        )
        widths = [row.width for row in sketches.select("width").distinct().collect()]
        probe = partial(
            _probe_prefilter, *_build_prefilter(sketches), widths or [width]
        )
        candidate_docs = scratch.save(
            map_slices(
                select_keyed_texts(docs),
                probe,
                f"{DOC_KEY_SCHEMA}, text string, hits array<bigint>",
            )
        )
        candidate_pairs = scratch.save(
            candidate_docs.select("doc", explode(array_distinct("hits")).alias("value"))
            .join(sketches, "value")
            .groupBy("doc", "item", "needed")
            .count()
            .filter(col("count") >= col("needed"))
            .select("doc", "item")
        )
        verified_pairs = map_slices(
            candidate_pairs.join(
                item_texts.withColumnRenamed("text", "wording"), "item"
            ).join(candidate_docs.select("doc", "text"), "doc"),
            partial(_verify_containment, min_containment, width),
            f"{DOC_KEY_SCHEMA}, item binary, containment double",
        )
        matches = verified_pairs.join(items.select("item", "item_id"), "item")
        return materialise(matches.select("doc", "item_id", "containment").distinct())


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the matched ``item_ids`` and ``containment`` per row.

    ``containment`` is the maximum over those items, or null if none. See ``find_contamination``.
    """
    matches_by_doc = find_contamination(docs, benchmark, threshold, width).groupBy(
        "doc"
    )
    match_summary = matches_by_doc.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    joined = docs.select(doc_key()).join(match_summary, "doc", "left")
    return joined.select(
        "doc.doc_id",
        col("containment").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "containment",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Drop the rows matched by ``find_contamination``, preserving all columns."""
    contaminated_keys = find_contamination(docs, benchmark, threshold, width).select(
        "doc"
    )
    return (
        select_keyed_rows(docs)
        .join(contaminated_keys, "doc", "left_anti")
        .select("row.*")
    )


def with_passages(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Return the benchmark items plus a row for each passage, with the same ``item_id``.

    Each line starts a passage, which extends over the following lines until it has ``min_words``
    words. This lets an item be detected in a document that contains only some of its lines.
    """

    def extract_passages(batch: pa.RecordBatch) -> list:
        passages = []
        for text in batch["text"].to_pylist():
            lines = text.split("\n")
            offsets = split_words(_normalise_texts(pa.array(lines)))[1]
            line_ranges = enumerate(
                np.searchsorted(offsets, offsets[:-1] + min_words).tolist()
            )
            passages.append(
                [
                    text,
                    *(
                        "\n".join(lines[start:stop])
                        for start, stop in line_ranges
                        if stop <= len(lines)
                    ),
                ]
            )
        return [batch["item_id"], passages]

    items = benchmark.select("item_id", text_or_empty())
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, texts array<string>"
    return map_slices(items, extract_passages, schema).select(
        "item_id", explode("texts").alias("text")
    )


def _build_sketches(
    item_texts: DataFrame, share: Fraction, width: int, scratch: ScratchScope
) -> DataFrame:
    """Return one row per sketch value, with its item's width, partition and minimum hit count."""

    def compute_shingles(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches):
            texts = _normalise_texts(batch["text"])
            widths = np.diff(split_words(texts)[1]).clip(1, width)
            for item_width in np.unique(widths).tolist():
                mask = widths == item_width
                hash_sets = as_lists(*shingle_sets(texts.filter(mask), item_width))
                yield [batch["item"].filter(mask), widths[mask], hash_sets]

    schema = "item binary, width bigint, shingles array<bigint>"
    shingles = scratch.save(
        map_partitions(item_texts, compute_shingles, schema).select(
            "item",
            "width",
            size("shingles").cast("bigint").alias("n"),
            explode("shingles").alias("value"),
        )
    )
    # Rank shingles shared by many items last, as one hit would join a document to all those items.
    common_shingles = scratch.save(
        shingles.groupBy("value").count().filter(col("count") > _TEMPLATE_ITEMS)
    )
    rank_window = Window.partitionBy("item").orderBy(asc_nulls_first("count"), "value")

    def max_missing(n_shingles):
        return floor(
            n_shingles * (share.denominator - share.numerator) / share.denominator
        )

    size_class = length(F.bin(2 * col("n") - 1)) - 1
    sketch_size = least(
        max_missing(F.pow(2.0, size_class)) + _EXTRA_SKETCH_VALUES, col("n")
    )
    return (
        shingles.join(common_shingles, "value", "left")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= sketch_size)
        .select(
            "value",
            "item",
            "width",
            least(size_class, lit(_NUM_PARTITIONS - 1)).alias("partition"),
            (sketch_size - max_missing(col("n"))).alias("needed"),
        )
    )


def _build_prefilter(sketches: DataFrame) -> tuple[Broadcast, dict[int, int]]:
    """Return a broadcast hash table of partition bitmasks and each partition's minimum hit count."""
    partition_stats = (
        sketches.groupBy("partition").agg(F.min("needed"), count("*")).collect()
    )
    filter_bits = min(
        MAX_FILTER_BITS, sum(n for _, _, n in partition_stats).bit_length() + 10
    )
    occupied_slots = (
        sketches.groupBy(pmod("value", lit(1 << filter_bits)).cast("int").alias("slot"))
        .agg(expr("bit_or(shiftleft(1, partition))").alias("flags"))
        .toArrow()
    )
    flags = np.zeros(1 << filter_bits, np.uint16)
    flags[occupied_slots["slot"].to_numpy()] = occupied_slots["flags"].to_numpy()
    min_hits = {partition: hits for partition, hits, _ in partition_stats}
    return sketches.sparkSession.sparkContext.broadcast(flags), min_hits


def _probe_prefilter(
    table: Broadcast, needed: dict[int, int], widths: list[int], batch: pa.RecordBatch
) -> list:
    """Return the documents with enough hits in any partition, and their matching shingle hashes."""
    texts = _normalise_texts(batch["text"])

    def find_hits(width: int) -> tuple[np.ndarray, ...]:
        hashes, offsets = shingle_hashes(texts, width)
        flags = table.value[hashes & (len(table.value) - 1)]
        hits = np.flatnonzero(flags)
        return hashes[hits], flags[hits], np.searchsorted(offsets, hits, "right") - 1

    hashes, flags, doc_indices = map(np.concatenate, zip(*map(find_hits, widths)))
    is_candidate = np.zeros(len(batch), bool)
    for partition, min_hits in needed.items():
        in_partition = (flags >> partition) & 1 == 1
        is_candidate |= (
            np.bincount(doc_indices[in_partition], minlength=len(batch)) >= min_hits
        )
    offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(batch)))
    hits_by_doc = as_lists(hashes[np.argsort(doc_indices, kind="stable")], offsets)
    return [
        column.filter(is_candidate)
        for column in (batch["doc"], batch["text"], hits_by_doc)
    ]


def _verify_containment(share: Fraction, width: int, batch: pa.RecordBatch) -> list:
    """Filter pairs by exact containment. A document's pairs are adjacent and reuse its shingles."""
    overlaps, item_sizes = np.zeros((2, len(batch)), np.int64)
    prev_text, shingle_cache = None, {}
    pairs = zip(
        _normalise_texts(batch["text"]).to_pylist(),
        _normalise_texts(batch["wording"]).to_pylist(),
    )
    for i, (doc_text, item_text) in enumerate(pairs):
        if doc_text != prev_text:
            prev_text, shingle_cache = doc_text, {}
        item_shingles = _shingles(item_text, width)
        item_width = len(next(iter(item_shingles)))
        if item_width not in shingle_cache:
            shingle_cache[item_width] = _shingles(doc_text, item_width)
        overlaps[i], item_sizes[i] = len(
            item_shingles & shingle_cache[item_width]
        ), len(item_shingles)
    is_match = overlaps * share.denominator >= item_sizes * share.numerator
    return [
        batch["doc"].filter(is_match),
        batch["item"].filter(is_match),
        (overlaps / item_sizes)[is_match],
    ]


def _shingles(text: str, width: int) -> set[tuple[bytes, ...]]:
    words = text.encode().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def _normalise_texts(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    normalised = data.tobytes().translate(
        bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
    )
    return as_binary(np.frombuffer(normalised, np.uint8), offsets).view(pa.string())
