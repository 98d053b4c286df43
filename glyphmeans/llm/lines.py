"""Exact and fuzzy line deduplication using a partition-based edit-distance join.

If two lines are within ``edits`` edits and one is split into ``edits + 1`` segments, at least one
segment appears unchanged in the other at a nearby offset. Segments are indexed by line length and
segment number, and each line probes the indexes for the lengths it could match. Based on Li, Deng,
Wang and Feng, "Pass-Join: a partition-based method for similarity joins", 2011.
"""

from functools import partial, reduce
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    encode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    overlay,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from glyphmeans.llm.batches import flatten_code_points, map_slices
from glyphmeans.llm.corpus import (
    WHITE_SPACE,
    evaluate_once,
    select_keyed_rows,
    select_keyed_texts,
)
from glyphmeans.sources.scratch import ScratchScope, materialise

_LINE_POSITION_SCHEMA = (
    "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint, number: int>"
)
_BYTES_PER_CHARACTER = 4


def dedup_lines(
    docs: DataFrame, edits: int = 2, min_length: int = 20, bucket_lines: int = 4096
) -> DataFrame:
    """Remove each line that duplicates an earlier one, exactly or within ``edits`` edits.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last), then by position. A line
    is removed even if its earlier match is also removed. Edit distance is measured in code points
    and applies only between lines of at least ``min_length``; shorter lines must match exactly,
    and blank lines are always kept.

    Returns one row per input row with ``doc_id``, the remaining ``text`` (nulls are preserved),
    ``n_lines`` (excluding blank lines) and ``n_removed``. Rows with the same id and text count as
    one document and get the same result; other columns are ignored. Index buckets larger than
    ``bucket_lines`` are partitioned again; this does not affect the result.
    """
    cleaned = _deduplicate_doc_lines(docs, edits, min_length, bucket_lines)
    return cleaned.select(
        "doc.doc_id",
        "text",
        "n_lines",
        (col("n_lines") - col("n_kept")).alias("n_removed"),
    )


def drop_repeated_lines(
    docs: DataFrame, edits: int = 2, min_length: int = 20, bucket_lines: int = 4096
) -> DataFrame:
    """Deduplicate the lines of ``text`` as in ``dedup_lines``, preserving all other columns.

    Documents that lose all their non-blank lines are dropped; those that had none are unchanged.
    """
    cleaned = _deduplicate_doc_lines(docs, edits, min_length, bucket_lines)
    retained = cleaned.filter((col("n_kept") > 0) | (col("n_lines") == 0))
    return retained.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def edit_distance_within(source: str, target: str, edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``edits``.

    Uses Myers's bit-parallel algorithm on a band of ``2 * edits + 1`` diagonals that shifts down
    one row per column (Hyyrö, 2003). Common prefixes and suffixes add no cost and are trimmed.
    """
    length_diff = len(source) - len(target)
    if abs(length_diff) > edits:
        return False
    for _ in range(2):
        prefix_length = len(commonprefix([source, target]))
        source = source[prefix_length:][::-1]
        target = target[prefix_length:][::-1]
    high_bit = 1 << 2 * edits
    band_mask = 2 * high_bit - 1
    score_bit = 1 << edits + length_diff
    v_neg = (1 << edits) - 1
    v_pos = band_mask ^ v_neg
    distance = abs(length_diff)
    # Maps each character to the row where it last entered the band and its match mask at that row.
    char_masks: dict[str, tuple[int, int]] = {}
    for row in range(len(target) + edits):
        if row < len(source):
            last_row, mask = char_masks.get(source[row], (row, 0))
            char_masks[source[row]] = row, mask >> row - last_row | high_bit
        if row < edits:
            continue
        last_row, mask = char_masks.get(target[row - edits], (row, 0))
        match_mask = mask >> row - last_row
        diag_zero = (
            (match_mask & v_pos) + v_pos ^ v_pos | match_mask | v_neg
        ) & band_mask
        distance += not diag_zero & score_bit
        if distance > edits:
            return False
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        v_pos = (h_neg | ~(diag_zero >> 1 | h_pos)) & band_mask
        v_neg = diag_zero >> 1 & h_pos
    return True


def _deduplicate_doc_lines(
    docs: DataFrame, edits: int, min_length: int, bucket_lines: int
) -> DataFrame:
    if not 0 <= edits < min_length:
        raise ValueError("edits must be at least 0 and less than min_length")
    position = struct(col("doc.doc_id").isNull().alias("unnamed"), "doc.*", "number")
    distinct_lines = (
        select_keyed_texts(docs)
        .select("doc", posexplode(split("text", "\n")).alias("number", "line"))
        .filter(_has_word(col("line")))
        .groupBy("line")
        .agg(F.min(position).alias("place"))
    )
    with ScratchScope() as scratch:
        sketches = map_slices(
            distinct_lines,
            _compute_sketches,
            f"line string, place {_LINE_POSITION_SCHEMA}, sketch bigint",
            "line",
        )
        lines = scratch.save(sketches.withColumn("id", monotonically_increasing_id()))
        candidates = _find_candidate_pairs(
            lines.filter(F.length("line") >= min_length), edits, bucket_lines, scratch
        )
        line_lookup = lines.select("id", "line", "place")
        pairs = candidates.join(line_lookup.toDF("one", "line", "place"), "one")
        pairs = pairs.join(
            line_lookup.toDF("other", "other_line", "other_place"), "other"
        )
        duplicates = map_slices(
            pairs.select(
                "line", "other_line", greatest("place", "other_place").alias("place")
            ),
            partial(_verify_candidates, edits),
            f"place {_LINE_POSITION_SCHEMA}",
            "line",
        )
        positions = lines.select("place.*").unionByName(
            duplicates.select("place.*").withColumnRenamed("number", "echo"),
            allowMissingColumns=True,
        )
        retained_expr = array_except(collect_list("number"), collect_set("echo")).alias(
            "kept"
        )
        retained = materialise(
            positions.groupBy(struct("doc_id", "text_hash").alias("doc")).agg(
                retained_expr
            )
        )
    rows = select_keyed_rows(docs).join(retained, "doc", "left")
    retained_indices = coalesce("kept", array())
    all_lines = split(col("row.text").cast("string"), "\n")

    def rebuild_text(lines: Column) -> Column:
        blank_indices = array_compact(
            transform(lines, lambda line, i: when(~_has_word(line), i))
        )
        return array_join(
            transform(
                sort_array(concat(retained_indices, blank_indices)), lambda i: lines[i]
            ),
            "\n",
        )

    n_lines = coalesce(array_size(F.filter(all_lines, _has_word)), lit(0))
    return rows.select(
        "doc",
        "row",
        evaluate_once(all_lines, rebuild_text).alias("text"),
        n_lines.cast("bigint").alias("n_lines"),
        size(retained_indices).alias("n_kept"),
    )


def _has_word(line: Column) -> Column:
    return line.rlike(f"[^{WHITE_SPACE}]")


def _compute_sketches(batch: pa.RecordBatch) -> list:
    """Build 64-bit sketches by flipping one bit per character bigram. An edit flips at most four."""
    code_points, offsets = flatten_code_points(batch["line"])
    next_code_points = np.roll(code_points, -1)
    next_code_points[offsets[1:] - 1] = 0
    hashes = (code_points * np.uint32(0x01000193) + next_code_points) * np.uint32(
        0x9E3779B1
    )
    sketch = np.bitwise_xor.reduceat(
        np.uint64(1) << (hashes >> np.uint32(26)), offsets[:-1]
    )
    return [batch["line"], batch["place"], sketch.view(np.int64)]


def _find_candidate_pairs(
    lines: DataFrame, edits: int, bucket_lines: int, scratch: ScratchScope
) -> DataFrame:
    """Return id pairs (``one``, ``other``) of lines that share a segment and have similar sketches.

    Skewed buckets, larger than ``bucket_lines``, are not joined directly. Their lines match only
    if they still match without the shared segment, so the remainders are segmented again, with
    join keys scoped to that bucket.
    """
    # A fixed-width encoding allows substring extraction without scanning from the start of the line.
    utf32_line = encode("line", "UTF-32").alias("line")
    index_lines = probe_lines = lines.select(
        "id", "sketch", utf32_line, lit(0).cast("bigint").alias("scope")
    )
    index_specs = [(0, segment, 0) for segment in range(edits + 1)]
    # In a line that is `length_diff` longer, the first unchanged segment is at one of these shifts.
    probe_specs = [
        (length_diff, segment, shift)
        for length_diff in range(edits + 1)
        for segment in range(edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shift - length_diff) <= edits - segment
    ]
    candidate_dfs = []
    while True:
        segments, probes = _extract_segments(
            index_lines, index_specs, edits
        ), _extract_segments(probe_lines, probe_specs, edits)
        bucket_sizes = segments.filter(col("size") > 0).groupBy("key").count()
        skewed_keys = scratch.save(
            bucket_sizes.filter(col("count") > bucket_lines).select("key")
        )
        is_last = skewed_keys.isEmpty()
        index = segments if is_last else segments.join(skewed_keys, "key", "left_anti")
        candidate_dfs.append(
            probes.select("key", col("id").alias("one"), "sketch")
            .join(
                index.select("key", "id", "sketch").toDF("key", "other", "theirs"),
                "key",
            )
            .filter(bit_count(col("sketch").bitwiseXOR(col("theirs"))) <= 4 * edits)
            .filter(col("one") != col("other"))
            .select(
                least("one", "other").alias("one"),
                greatest("one", "other").alias("other"),
            )
        )
        if is_last:
            return scratch.save(reduce(DataFrame.union, candidate_dfs).distinct())
        remainder = overlay("line", lit(b""), *_byte_range()).alias("line")
        index_lines, probe_lines = (
            scratch.save(
                df.join(skewed_keys, "key").select(
                    "id", "sketch", remainder, col("key").alias("scope")
                )
            )
            for df in (segments, probes)
        )


def _extract_segments(
    lines: DataFrame, specs: list[tuple[int, int, int]], edits: int
) -> DataFrame:
    """Extract a segment and its join key for each (excess, number, shift) spec that fits the line.

    The bounds are those of segment ``number`` in a line ``excess`` shorter, offset by ``shift``.
    """
    spec_array = array(*(struct(*map(lit, spec)) for spec in specs))
    length = col("length") - col("excess")
    start, end = (
        ((col("number") + offset) * length / (edits + 1)).cast("int")
        for offset in (0, 1)
    )
    segments = (
        lines.withColumn(
            "length", (F.length("line") / _BYTES_PER_CHARACTER).cast("bigint")
        )
        .select("*", inline(spec_array).alias("excess", "number", "shift"))
        .withColumns({"start": start + col("shift"), "size": end - start})
        .filter(
            (length >= 0)
            & (col("start") >= 0)
            & (col("start") + col("size") <= col("length"))
        )
    )
    content = substring("line", *_byte_range())
    return segments.withColumn("key", xxhash64("scope", length, "number", content))


def _byte_range() -> tuple[Column, Column]:
    return col("start") * _BYTES_PER_CHARACTER + 1, col("size") * _BYTES_PER_CHARACTER


def _verify_candidates(edits: int, batch: pa.RecordBatch) -> list:
    pairs = zip(batch["line"].to_pylist(), batch["other_line"].to_pylist())
    return [
        batch["place"].filter([edit_distance_within(*pair, edits) for pair in pairs])
    ]
