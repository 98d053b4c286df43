"""Tests for exact archive round trips and index lookups, checked against a full scan."""

import gzip
import hashlib
import random
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from glyphmeans.llm import jobs
from glyphmeans.llm.archive import Archive, url_key
from glyphmeans.llm.corpus import read_corpus
from glyphmeans.llm.warc import build_record, parse_record
from tests.llm.made_up import make_dataframe, sort_rows, generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture(scope="module")
def pages():
    """Synthetic pages: a third share a URL and payload; some are near the dedup size threshold."""
    rng = random.Random(15)
    hosts = [
        "example.com",
        "www.example.com",
        "example.org",
        "notexample.com",
        "example.com:8080",
    ]
    rows = [
        (i, f"https://{hosts[i % 5]}/{i % 40}", generate_text(rng, i))
        for i in range(200)
    ]
    rows += [(200 + i, "http://hot.example.net/", "<p>é</p>" * 200) for i in range(100)]
    rows += [(300 + i, None, ("é" * 500)[i % 2 :] + "x" * (i % 2)) for i in range(4)]
    edge_cases = [
        (400, "", None),
        (401, "no url\r\nWARC-Type: x", ""),
        (402, "http://ü.example/" + "文" * 900, "x"),
    ]
    edge_cases += [
        (None, None, "<p>é</p>" * 200),
        (403, "a", "\r\n\r\nWARC/1.0\r\n\r\n" + "y" * 3_000_000),
    ]
    return [*rows, *edge_cases, rows[299], rows[250], rows[3]]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    return Archive(spark, str(archive_dir)).write(
        make_dataframe(spark, pages, PAGES_SCHEMA), block_captures=7, file_bytes=20_000
    )


def test_all_pages_round_trip_through_index(spark, archive, pages):
    expected = []
    for page_id, url, html in pages:
        payload = (html or "").encode()
        latest_id = max(
            other_id or 0 for other_id, _, other_html in pages if other_html == html
        )
        is_revisit = len(payload) >= 1000 and page_id != latest_id
        expected.append(
            (
                page_id,
                url,
                *(("revisit", latest_id) if is_revisit else ("response", None)),
                payload,
            )
        )
    actual = archive.read(
        archive.find_pages(make_dataframe(spark, pages, PAGES_SCHEMA))
    ).collect()
    assert sort_rows((*row[:4], bytes(row.payload)) for row in actual) == sort_rows(
        expected
    )


def test_url_and_domain_lookups_match_full_scan(spark, archive, pages):
    def find_matching_ids(pattern):
        return sorted(
            page_id for page_id, url, _ in pages if re.fullmatch(pattern, url or "")
        )

    urls = [
        "HTTP://Example.com:80/5#top",
        "hot.example.net",
        "https://example.com/none",
        "zzz.zzz",
        "0.0",
    ]
    actual = archive.find_urls(spark.createDataFrame(zip(urls), "url string")).collect()
    assert sorted(row.page_id for row in actual) == find_matching_ids(
        r"https://example\.com/5|.*hot.*"
    )
    domains_df = spark.createDataFrame(
        zip(["example.com", "www.example.com"]), "domain string"
    )
    actual = archive.find_domains(domains_df).collect()
    assert sorted(row.page_id for row in actual) == find_matching_ids(
        r"https://(www\.)?example\.com.*"
    )


def test_archive_files_are_standard_gzipped_warc(archive, pages):
    files = list(Path(archive.folder.path, "warc").glob("*.warc.gz"))
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert len(files) > 3 and content.count(b"WARC/1.1\r\nWARC-Type: ") == len(pages)
    assert content.count("<p>é</p>".encode() * 200) == 2


def test_url_key_reverses_host(spark):
    key = url_key(lit("https://kim@WWW.Example.com:443/A b?c=1#d"))
    assert spark.range(1).select(key).first()[0] == "com,example,www)/A%20b?c=1"


def test_parse_record_rejects_corrupt_records():
    record = build_record(1, "http://example.com/", b"payload", "2024-01-01T00:00:00Z")
    # Corrupt the record by altering its payload or truncating it.
    for corrupt_record in (record.replace(b"payload\r", b"pay1oad\r"), record[:-1]):
        with pytest.raises(ValueError):
            parse_record(corrupt_record)


def test_empty_input_writes_empty_archive(spark, pages, output):
    empty_archive = Archive(spark, output).write(
        make_dataframe(spark, [], PAGES_SCHEMA)
    )
    assert (
        empty_archive.read(
            empty_archive.find_pages(make_dataframe(spark, pages[:3], PAGES_SCHEMA))
        ).count()
        == 0
    )


def test_archive_job_round_trips_all_pages_and_resumes(spark, small_dir, output):
    input_rows = read_corpus(spark, small_dir, "pages").collect()
    digests = sorted(
        (row.page_id, hashlib.sha1(row.html.encode()).hexdigest()) for row in input_rows
    )
    for _ in range(2):
        actual = jobs.archive_pages(spark, small_dir, output).collect()
        assert sorted((row.page_id, row.payload_digest) for row in actual) == digests
