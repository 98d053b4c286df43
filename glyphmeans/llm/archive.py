"""WARC archives with a two-level capture index.

Captures are sorted by key: the URL with its host reversed, then the page id. The sorted lines are
stored in compressed blocks, and a sparse directory holds the first and last key of each block. A
lookup binary-searches the directory, range-reads the matching blocks, binary-searches those, and
range-reads the records. The index is written in range-partitioned parts, each with its own
directory, so no single node ever holds the full index.

Tasks access the folder through PyArrow filesystems. A failed task attempt may leave an orphaned
file, but only files referenced by a table that Spark committed belong to the archive.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import batched

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    from_json,
    left,
    length,
    lit,
    lower,
    max_by,
    octet_length,
    regexp_extract,
    regexp_replace,
    reverse,
    sha1,
    shiftright,
    split,
    struct,
    substring_index,
    to_json,
    when,
)

from glyphmeans.llm.batches import SLICE_BYTES, Batches, map_partitions, slice_batches
from glyphmeans.llm.warc import MemberReader, MemberWriter, build_record, parse_record
from glyphmeans.sources.folders import Folder
from glyphmeans.sources.scratch import ScratchScope

MAX_INDEX_PARTS = 100_000

_MEMBER_SCHEMA = "file string, offset bigint, length bigint"
_CAPTURE_SCHEMA = f"page_id bigint, url string, digest string, {_MEMBER_SCHEMA}, original struct<{_MEMBER_SCHEMA}>"
_URL_PATTERN = r"(?s)^(?:[a-zA-Z][a-zA-Z0-9+.-]*+://)?(?:[^/?#@]*+@)?([^/?#:]*+)(?::(?:80|443)\b)?([^#]*+)"
_MAX_KEY_LENGTH = 512


def url_key(url: Column) -> Column:
    """Build a SURT-style sort key, so that URLs from the same site sort together.

    For example, ``http://www.Example.com/a?b#c`` becomes ``com,example,www)/a?b``. The scheme,
    user info, default port and fragment are dropped. A null URL is treated as empty.
    """
    host, suffix = (
        regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group) for group in (1, 2)
    )
    key = concat(
        array_join(reverse(split(lower(host), r"\.")), ","),
        when(suffix.rlike("^[/:]"), ")").otherwise(")/"),
        suffix,
    )
    key = regexp_replace(key, r"[\x00-\x20]", "%20")
    truncated_key = concat(left(key, lit(_MAX_KEY_LENGTH)), sha1(key))
    return when(length(key) > _MAX_KEY_LENGTH, truncated_key).otherwise(key)


class Archive:
    """A folder of WARC files and their index."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def write(
        self,
        pages_df: DataFrame,
        min_revisit_bytes: int = 1000,
        block_captures: int = 500,
        file_bytes: int = 1 << 30,
    ) -> Archive:
        """Write and index one WARC record per row of ``page_id``, ``url`` and ``html``.

        The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at
        least ``min_revisit_bytes`` are deduplicated: all rows with the largest page id become
        response records and the rest become revisit records. Ids and URLs may be null or
        duplicated, and other columns are ignored. Steps already completed in this folder are
        skipped.
        """
        payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
        pages_df = pages_df.select(
            col("page_id").cast("bigint"),
            col("url").cast("string"),
            payload.alias("payload"),
        ).withColumn("digest", sha1("payload"))
        captures_folder = self.folder / "captures"
        parts_folder = self.folder / "index_parts"
        with ScratchScope() as scratch:
            if not captures_folder.exists():
                originals_df = scratch.save(
                    pages_df.filter(octet_length("payload") >= min_revisit_bytes)
                    .groupBy("digest")
                    .agg(
                        F.max(struct("page_id", "url")).alias("original"),
                        count("*").alias("n"),
                    )
                    .filter(col("n") > 1)
                )
                is_revisit = ~col("original.page_id").eqNullSafe(col("page_id"))
                records_df = pages_df.join(originals_df, "digest", "left").withColumn(
                    "original", when(is_revisit, col("original"))
                )
                date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
                write_partition = partial(
                    _write_records, self._uri("warc"), date, file_bytes
                )
                schema = f"page_id bigint, url string, digest string, refers_to bigint, {_MEMBER_SCHEMA}"
                captures_folder.write_once(
                    map_partitions(records_df, write_partition, schema)
                )
            if not parts_folder.exists():
                lines_df = scratch.save(
                    _build_index_lines(captures_folder.read(), scratch)
                )
                write_partition = partial(
                    _write_index, self._uri("index"), block_captures
                )
                sorted_df = lines_df.repartitionByRange("key").sortWithinPartitions(
                    "key"
                )
                parts_folder.write_once(
                    map_partitions(
                        sorted_df,
                        write_partition,
                        f"first string, last string, {_MEMBER_SCHEMA}",
                    )
                )
        return self

    def find_pages(self, pages_df: DataFrame) -> DataFrame:
        """Look up captures matching the ``url`` and ``page_id`` of any input row."""
        key = _capture_key()
        return self._find(
            pages_df.select(key.alias("low"), concat(key, lit(" ")).alias("high"))
        )

    def find_urls(self, urls_df: DataFrame) -> DataFrame:
        """Look up captures with the same ``url_key`` as any value in the ``url`` column."""
        return self._find(
            _build_prefix_ranges(urls_df, concat(url_key(col("url")), lit(" ")))
        )

    def find_domains(self, domains_df: DataFrame) -> DataFrame:
        """Look up captures for each host in the ``domain`` column, including its subdomains."""
        host = substring_index(url_key(col("domain")), ")", 1)
        prefixes_df = domains_df.select(
            explode(array(*(concat(host, lit(sep)) for sep in "),")))
        )
        return self._find(_build_prefix_ranges(prefixes_df, col("col"))).distinct()

    def read(self, captures_df: DataFrame) -> DataFrame:
        """Read captures as ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``.

        Revisit records include the page id and payload of the original response. Digests are verified.
        """
        bucketed_df = captures_df.withColumn("region", shiftright("offset", 22))
        sorted_df = bucketed_df.repartition("file", "region").sortWithinPartitions(
            "file", "offset"
        )
        schema = "page_id bigint, url string, record_type string, refers_to bigint, payload binary"
        return map_partitions(
            sorted_df, partial(_read_records, self._uri("warc")), schema
        )

    def _find(self, wanted: DataFrame) -> DataFrame:
        """Look up captures whose key falls in any of the requested ``[low, high)`` ranges."""
        parts = (self.folder / "index_parts").read().take(MAX_INDEX_PARTS + 1)
        if len(parts) > MAX_INDEX_PARTS:
            raise ValueError(f"An index has at most {MAX_INDEX_PARTS} parts")
        broadcast_parts = self.folder.spark.sparkContext.broadcast(
            sorted(map(tuple, parts))
        )
        ranges_df = (
            wanted.distinct().repartitionByRange("low").sortWithinPartitions("low")
        )
        blocks_df = map_partitions(
            ranges_df,
            partial(_search_directories, self._uri("index"), broadcast_parts),
            f"low string, high string, {_MEMBER_SCHEMA}",
        )
        sorted_df = blocks_df.hint("rebalance", "file", "offset").sortWithinPartitions(
            "file", "offset"
        )
        lines_df = map_partitions(
            sorted_df, partial(_search_blocks, self._uri("index")), "line string"
        )
        return lines_df.select(
            from_json("line", _CAPTURE_SCHEMA).alias("capture")
        ).select("capture.*")

    def _uri(self, name: str) -> str:
        return (self.folder / name).uri()


def _capture_key() -> Column:
    page_id = coalesce(col("page_id").cast("string"), lit("-"))
    return concat_ws(" ", url_key(col("url").cast("string")), page_id)


def _build_prefix_ranges(df: DataFrame, start: Column) -> DataFrame:
    return df.select(start.alias("low"), concat(start, lit("\U0010ffff")).alias("high"))


def _build_index_lines(captures_df: DataFrame, scratch: ScratchScope) -> DataFrame:
    """Build each capture's key and a JSON line locating its record and any original response."""
    originals_df = scratch.save(
        captures_df.filter(col("refers_to").isNull())
        .groupBy("digest", col("page_id").alias("refers_to"))
        .agg(
            max_by(struct("file", "offset", "length"), struct("url")).alias("original")
        )
    )
    revisits_df = captures_df.join(originals_df, ["digest", "refers_to"])
    responses_df = captures_df.filter(col("refers_to").isNull())
    entries_df = responses_df.unionByName(revisits_df, allowMissingColumns=True)
    line = to_json(
        struct("page_id", "url", "digest", "file", "offset", "length", "original")
    )
    return entries_df.select(_capture_key().alias("key"), line.alias("line"))


def _iter_rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(batch[column].to_pylist() for column in columns))


def _write_records(
    folder: str, date: str, file_bytes: int, batches: Batches
) -> Iterator[list]:
    writer = None
    for batch in slice_batches(batches, "payload"):
        pages = _iter_rows(batch, "page_id", "url", "payload", "original")
        locations = []
        for page_id, url, payload, original in pages:
            if writer and writer.size >= file_bytes:
                writer.publish()
                writer = None
            writer = writer or MemberWriter(folder, "warc.gz")
            location = writer.add(build_record(page_id, url, payload, date, original))
            locations.append((original and original["page_id"], *location))
        yield [batch["page_id"], batch["url"], batch["digest"], *zip(*locations)]
    if writer:
        writer.publish()


def _write_index(folder: str, block_captures: int, batches: Batches) -> Iterator[list]:
    """Write one index part's blocks and directory, then yield its key range and directory location."""
    lines = (row for batch in batches for row in _iter_rows(batch, "key", "line"))
    writer, directory = None, []
    for block in batched(lines, block_captures):
        writer = writer or MemberWriter(folder, "cdxj.gz")
        content = "".join(f"{key} {line}\n" for key, line in block)
        directory.append((block[0][0], block[-1][0], *writer.add(content.encode())))
    if writer:
        location = writer.add(json.dumps(directory).encode())
        writer.publish()
        yield [[value] for value in (directory[0][0], directory[-1][1], *location)]


def _find_overlapping(entries: list, low: str, high: str) -> list:
    """Binary-search sorted ``(first_key, last_key, ...)`` entries for overlaps with ``[low, high)``."""
    start = bisect_left(entries, low, key=lambda entry: entry[1])
    return entries[
        start : bisect_left(entries, high, start, key=lambda entry: entry[0])
    ]


def _search_directories(
    folder: str, parts: Broadcast, batches: Batches
) -> Iterator[list]:
    with closing(MemberReader(folder)) as reader:
        read_directory = lru_cache(4)(
            lambda *location: json.loads(reader.read(*location))
        )
        matches = (
            (low, high, *block[2:])
            for batch in batches
            for low, high in _iter_rows(batch, "low", "high")
            for part in _find_overlapping(parts.value, low, high)
            for block in _find_overlapping(read_directory(*part[2:]), low, high)
        )
        yield from (list(zip(*rows)) for rows in batched(matches, 10_000))


def _search_blocks(folder: str, batches: Batches) -> Iterator[list]:
    with closing(MemberReader(folder)) as reader:

        @lru_cache(1)
        def read_block(*location) -> tuple[list[str], list[str]]:
            rows = [
                line.split(" ", 2)
                for line in reader.read(*location).decode().split("\n")[:-1]
            ]
            return [f"{url} {page_id}" for url, page_id, _ in rows], [
                line for _, _, line in rows
            ]

        def iter_matches() -> Iterator[str]:
            for batch in batches:
                for low, high, *location in _iter_rows(
                    batch, "low", "high", "file", "offset", "length"
                ):
                    keys, lines = read_block(*location)
                    yield from lines[bisect_left(keys, low) : bisect_left(keys, high)]

        yield from ([lines] for lines in batched(iter_matches(), 10_000))


def _read_records(folder: str, batches: Batches) -> Iterator[list]:
    def get_page_id(headers: dict[str, str]) -> int | None:
        return int(headers["Page-ID"]) if "Page-ID" in headers else None

    with closing(MemberReader(folder)) as reader, closing(
        MemberReader(folder)
    ) as response_reader:
        read_response = lru_cache(16)(
            lambda *location: parse_record(response_reader.read(*location))
        )
        rows, buffered_bytes = [], 0
        for batch in batches:
            captures = _iter_rows(batch, "url", "original", "file", "offset", "length")
            for url, original, *location in captures:
                headers, payload = parse_record(reader.read(*location))
                response_headers, payload = (
                    read_response(*original.values()) if original else ({}, payload)
                )
                if headers.get("WARC-Refers-To") != response_headers.get(
                    "WARC-Record-ID"
                ):
                    raise ValueError(f"The index names a wrong response for {url}")
                rows.append(
                    (
                        get_page_id(headers),
                        url,
                        headers["WARC-Type"],
                        get_page_id(response_headers),
                        payload,
                    )
                )
                buffered_bytes += len(payload) + 256
                if buffered_bytes > SLICE_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
        yield list(zip(*rows))
