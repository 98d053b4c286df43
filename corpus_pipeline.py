"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Every stage takes a SparkSession, the previous stage's output and the data directory. All but the
last preserve the input columns, including extra ones, and empty input produces empty output. The
first stage drops null and empty texts; later stages keep them when called directly. Null ids sort
last. Rows with the same id and text are treated identically until near-duplicate removal, which
keeps one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from glyphmeans.llm.corpus import read_corpus
from glyphmeans.llm.decontamination import drop_contaminated, with_passages
from glyphmeans.llm.jaccard import drop_near_duplicates
from glyphmeans.llm.jobs import default_piece_model
from glyphmeans.llm.lines import drop_repeated_lines
from glyphmeans.llm.pieces import PieceCodec
from glyphmeans.llm.quality import filter_by_quality
from glyphmeans.sources.folders import prepare_job_folder
from glyphmeans.sources.tables import get_table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop any documents left empty."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("bigint"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``, or a passage of one.

    Passages are matched because line dedup may already have removed the rest of the item.
    """
    return drop_contaminated(
        docs, with_passages(read_corpus(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and verify that its token ids decode to the original text."""
    return PieceCodec(spark, default_piece_model()).encode_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result and reading it back for the next.

    Rerunning with the same ``output`` resumes after the last completed stage.
    """
    input_paths = [get_table_path(sf_dir, name) for name in ("documents", "benchmark")]
    folder = prepare_job_folder(spark, output, "corpus_pipeline", input_paths)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        if not (folder / name).exists():
            (folder / name).write_once(stage(spark, docs, sf_dir))
        docs = (folder / name).read()
    return docs
