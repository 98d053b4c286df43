"""Read and parse LIBSVM text: one ``label index:value index:value ...`` line per vector.

Spark's built-in reader fails the whole job on one malformed line and infers the vector length from
the highest index. This parser assigns each line a status instead, using only built-in expressions.
"""

import posixpath
from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    array_min,
    array_repeat,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    to_json,
    transform,
    url_decode,
    when,
    zip_with,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from glyphmeans.functions.vectors import STATUS_OK, nnz, total
from glyphmeans.layout import ALL_DIGITS, DIGIT_IMAGES, SPLITS, VectorSpec
from glyphmeans.sources.folders import Folder
from glyphmeans.sources.tables import SCHEMAS, get_table_path

SKIPPED = "skipped"
MALFORMED = "malformed"

MAX_INDEX = 2**31 - 1

# Regex patterns for a trimmed line. Possessive quantifiers prevent backtracking, so matching takes
# linear time and does not overflow the stack on long lines.
_TRIM_CHARS = " \t\r"
_PLAIN_LABEL_PATTERN = r"[0-9]++(?:\.0++)?+"
_UNSIGNED_DECIMAL_PATTERN = r"[0-9]++(?:\.[0-9]++)?+"
_SIGNED_NUMBER_PATTERN = rf"[+-]?+{_UNSIGNED_DECIMAL_PATTERN}(?:[eE][+-]?+[0-9]++)?+"
_INDEX_PATTERN = r" ([0-9]++)"
_VALUE_PATTERN = r":([^ ]++)"


def resolve_line_paths(
    spark: SparkSession, source: str, test_file: str | None = None
) -> list[str]:
    """Return the paths for ``read_lines``: a data folder's ``digit_lines``, or the given paths."""
    if test_file:
        return [str(source), str(test_file)]
    table_path = get_table_path(source, "digit_lines")
    return [table_path if Folder(spark, table_path).exists() else str(source)]


def read_lines(
    spark: SparkSession, path: str, test_file: str | None = None
) -> DataFrame:
    """Read ``id``, ``split`` and ``line`` from a ``.parquet`` table or from text files.

    If ``test_file`` is given, ``path`` is the train file. Ids generated for text files are unique
    but depend on the input partitioning, so save the result before relying on them.
    """
    if path.rstrip("/").endswith(".parquet"):
        lines_df = spark.read.schema(SCHEMAS["digit_lines"]).parquet(path)
        return lines_df.withColumnRenamed("line_id", "id")
    lines_df = read_text_files(spark.read, Folder(spark, path))
    if test_file:
        test_df = read_text_files(spark.read, Folder(spark, test_file))
        lines_df = lines_df.withColumn("split", lit("train"))
        lines_df = lines_df.union(test_df.withColumn("split", lit("test")))
    return lines_df.withColumn("id", monotonically_increasing_id())


def read_text_files(
    reader: DataFrameReader | DataStreamReader, source: Folder
) -> DataFrame:
    """Read ``split``, ``file`` and ``line`` from a text file, or recursively from a folder.

    Each file's split is inferred from its path, in order of precedence:

    1. A partition folder such as ``split=train``.
    2. The first folder below the source, if it is named ``train`` or ``test``.
    3. Either word in the file name, if the file is directly in the source folder.
    4. The source folder's name, if it is a split name or the folder directly contains the file.
    5. The name of the first folder below the source.
    """
    file_path = col("_metadata.file_path")
    root = source
    if source.is_file():
        root = Folder(source.spark, posixpath.dirname(source.uri()))
    root_name = posixpath.basename(root.uri())
    decoded_path = _percent_decode(regexp_replace(file_path, "^[^/]*(//[^/]*)?/", ""))
    child_name = get(F.split(decoded_path, "/"), root.depth())
    is_nested = array_size(F.split(decoded_path, "/")) > root.depth() + 1
    partition_split = regexp_extract(decoded_path, "(?:^|/)split=([^/]+)/", 1)
    filename_split = regexp_extract(
        lower(child_name), "(?<![a-z])(train|test)(?:ing)?(?![a-z])", 1
    )
    split = (
        when(partition_split != "", _percent_decode(partition_split))
        .when(is_nested & child_name.isin(*SPLITS), child_name)
        .when(~is_nested & (filename_split != ""), filename_split)
        .when(~is_nested | lit(root_name in SPLITS), root_name)
        .otherwise(child_name)
    )
    # Split on line feeds only; carriage returns remain part of the line.
    return reader.text(source.path, lineSep="\n", recursiveFileLookup=True).select(
        split.alias("split"), file_path.alias("file"), col("value").alias("line")
    )


def drop_blank_and_comment_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out the lines that ``parse_lines`` would mark as skipped."""
    return lines_df.filter(~_is_blank_or_comment(btrim("line", lit(_TRIM_CHARS))))


def parse_lines(
    lines_df: DataFrame,
    spec: VectorSpec = DIGIT_IMAGES,
    labels: Sequence[int] | None = ALL_DIGITS,
    signed: bool = False,
) -> DataFrame:
    """Validate each ``line`` and parse the valid ones.

    Adds ``status`` ('ok', 'malformed', or 'skipped' for blank lines and comments), a ``reason``
    for malformed lines, and ``label``, one-based ``indices`` and ``values`` for valid lines.
    Numbers must be plain decimals; signs and exponents are allowed if ``signed`` is set or
    ``spec.low`` is negative. If ``labels`` is None, any 32-bit integer is a valid label.
    """
    signed = signed or spec.low < 0
    label_pattern, value_pattern = (
        (_SIGNED_NUMBER_PATTERN, _SIGNED_NUMBER_PATTERN)
        if signed
        else (_PLAIN_LABEL_PATTERN, _UNSIGNED_DECIMAL_PATTERN)
    )
    prefix_pattern = rf"\A({label_pattern})(?: |\z)"
    items_pattern = rf"\A[^ ]++(?: ++[0-9]++:{value_pattern})*+\z"
    label = col("label")
    is_valid_label = (
        label == label.try_cast("int") if labels is None else label.isin(*labels)
    )
    text = col("text")
    indices = col("indices")
    values = col("values")
    is_skipped = _is_blank_or_comment(text)

    def extract_numbers(pattern: str) -> Column:
        # Cast to double because an index may overflow every integer type.
        matches = regexp_extract_all(text, lit(pattern), 1).cast("array<double>")
        return when(col("well_formed"), matches)

    reason = (
        when(is_skipped, lit(None).cast("string"))
        .when(~is_valid_label.eqNullSafe(True), "bad_label")
        .when(~col("well_formed"), "bad_item")
        .when(
            (array_min(indices) < 1) | (array_max(indices) > spec.dims), "index_range"
        )
        .when(indices != sort_array(array_distinct(indices)), "index_order")
        .when(
            (array_min(values) < spec.low) | (array_max(values) > spec.high),
            "value_range",
        )
    )
    is_valid = ~is_skipped & isnull("reason")
    return (
        lines_df.withColumn("text", btrim("line", lit(_TRIM_CHARS)))
        .withColumns(
            {
                "label": regexp_extract(text, prefix_pattern, 1).try_cast("double"),
                "well_formed": text.rlike(prefix_pattern) & text.rlike(items_pattern),
            }
        )
        .withColumns(
            {
                "indices": extract_numbers(_INDEX_PATTERN),
                "values": extract_numbers(_VALUE_PATTERN),
            }
        )
        .withColumn("reason", reason)
        .select(
            *lines_df.columns,
            when(is_skipped, SKIPPED)
            .when(is_valid, STATUS_OK)
            .otherwise(MALFORMED)
            .alias("status"),
            "reason",
            when(is_valid, label.try_cast("int")).alias("label"),
            when(is_valid, indices.try_cast("array<int>")).alias("indices"),
            when(is_valid, values).alias("values"),
        )
    )


def to_points(parsed_df: DataFrame, spec: VectorSpec = DIGIT_IMAGES) -> DataFrame:
    """Convert parsed indices and values to dense ``features`` arrays, with their checksums.

    The raw text is kept only for malformed lines.
    """
    indices = col("indices")
    values = col("values")

    def zeros(count: Column) -> Column:
        return array_repeat(lit(0.0), count)

    def left_pad_value(index: Column, position: Column) -> Column:
        gap = index - coalesce(get(indices, position - 1), lit(0)) - 1
        return array_append(zeros(gap), get(values, position))

    trailing_zeros = zeros(spec.dims - coalesce(array_max(indices), lit(0)))
    return _with_features(
        parsed_df, concat(flatten(transform(indices, left_pad_value)), trailing_zeros)
    )


def to_sparse_points(parsed_df: DataFrame, dims: int) -> DataFrame:
    """Like ``to_points``, but build sparse ML vectors, whose storage is independent of ``dims``."""
    vector_struct = struct(
        lit(0).alias("type"),
        lit(dims).alias("size"),
        transform("indices", lambda index: index - 1).alias("indices"),
        "values",
    )
    # Spark SQL has no sparse vector constructor, so round-trip the VectorUDT struct through JSON.
    vector_json = to_json(
        struct(when(isnotnull("indices"), vector_struct).alias("vector"))
    )
    vector = from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
    return _with_features(parsed_df, vector)


def _with_features(parsed_df: DataFrame, features: Column) -> DataFrame:
    indices = col("indices")
    values = col("values")
    return parsed_df.withColumns(
        {
            "line": when(col("status") == MALFORMED, col("line")),
            "features": features,
            "nnz": nnz(values),
            "ink": total(values),
            "moment": total(
                zip_with(indices, values, lambda index, value: (index - 1) * value)
            ),
        }
    ).drop("indices", "values")


def _is_blank_or_comment(text: Column) -> Column:
    return text.isNull() | (text == "") | text.startswith("#")


def _percent_decode(encoded: Column) -> Column:
    return url_decode(replace(encoded, lit("+"), lit("%2B")))
