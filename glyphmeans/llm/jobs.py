"""Predefined jobs, each applying one operator to a full table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    transform,
)

from glyphmeans.llm.archive import Archive
from glyphmeans.llm.corpus import read_corpus, text_or_empty
from glyphmeans.llm.decontamination import flag_contaminated
from glyphmeans.llm.jaccard import jaccard_join
from glyphmeans.llm.lines import dedup_lines
from glyphmeans.llm.personal_data import PATTERNS, find_personal_data, train_tagger
from glyphmeans.llm.pieces import PieceCodec
from glyphmeans.llm.quality import assess_quality
from glyphmeans.llm.repeats import remove_repeats
from glyphmeans.llm.scoring import score_documents
from glyphmeans.llm.sharding import assign_shards
from glyphmeans.sources.folders import prepare_job_folder
from glyphmeans.sources.tables import get_table_path

PIECE_MODEL_FILENAME = "piece_bpe_32k.model"


def personal_data_report(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Report the PII found in each document by regexes and by a tagger trained on ``labelled``.

    The per-kind counts and ``base_sha256`` cover regex matches only. ``spans`` lists every span as
    ``kind:start:end``, and ``n_tagged`` counts the spans added by the tagger.
    """

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return find_personal_data(docs, train_tagger(labelled)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERNS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(pattern_spans)).cast("bigint").alias("n_tagged"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, failed rules, and whether it passes the filter."""
    return assess_quality(read_corpus(spark, data_dir))


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive and index all pages, then read each one back and return its record metadata."""
    pages = read_corpus(spark, data_dir, "pages")
    folder = prepare_job_folder(
        spark, output, "archive_pages", [get_table_path(data_dir, "pages")]
    )
    archive = Archive(spark, folder.path).write(pages)
    return archive.read(archive.find_pages(pages)).select(
        "page_id",
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to its text."""
    codec = PieceCodec(spark, model_path or default_piece_model())
    return codec.encode_documents(read_corpus(spark, data_dir))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, the benchmark items that have at least 80% of their shingles in it."""
    return flag_contaminated(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, length: int = 400
) -> DataFrame:
    """Report each document's bytes in duplicate substrings and a digest of the remaining text."""
    return remove_repeats(read_corpus(spark, data_dir), length).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_copy_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.85, width: int = 4
) -> DataFrame:
    """Return each document's shingle count, near-duplicate component id and link count."""
    return jaccard_join(read_corpus(spark, data_dir), threshold, width)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within two edits of an earlier line in the corpus from each document."""
    return dedup_lines(read_corpus(spark, data_dir))


def language_model_scores(
    spark: SparkSession, data_dir: str, folds: int = 7, held_out_fold: int = 2
) -> DataFrame:
    """Score each document with language models trained on all but the held-out fold."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % folds
    return score_documents(read_corpus(spark, data_dir), fold == held_out_fold)


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Return each document's shard, slot, size and text checksum.

    Shards are balanced by bytes, so a row's shard in a larger layout (``grown_shard``) is unknown.
    """
    passthrough_cols = [
        "doc_id",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    ]
    return assign_shards(
        read_corpus(spark, data_dir), shards, carried=passthrough_cols
    ).select(
        "row.doc_id",
        "size",
        "row.text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def default_piece_model() -> str:
    """Return the default model's URI, based on the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a model path, or set TOKENIZER_DIR to the folder with {PIECE_MODEL_FILENAME}"
        )
    return f"file:{Path(os.environ['TOKENIZER_DIR'], PIECE_MODEL_FILENAME).absolute()}"
