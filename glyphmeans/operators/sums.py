"""Sum vectors by key (the aggregation used by every fit) and collect or broadcast small results."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from glyphmeans.errors import ModelTooLargeError
from glyphmeans.functions.matrices import to_matrix
from glyphmeans.session import is_local

KeyedVectors = Iterable[tuple[tuple, np.ndarray]]

# Each key's partial sums are spread over one salted reducer per this many partitions or cores.
PARTITIONS_PER_SALT = 32

MAX_BROADCAST_ROWS = 100_000

_INITIAL_FETCH_ROWS = 256


def sum_vectors(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], KeyedVectors],
    key_schema: str,
    element_type: str = "double",
    onto: DataFrame | None = None,
) -> DataFrame:
    """Sum the keyed vectors that ``aggregate_batch`` yields for each batch of ``df``.

    Returns the key columns and ``total``. Map-side aggregation shuffles one row per key per task,
    so a cluster that holds most of the data does not cause skew. Large sessions add a salted
    aggregation stage, so that no single reducer receives rows from every task.
    ``onto`` is an optional previous result to add to.
    """
    schema = StructType.fromDDL(f"{key_schema}, total array<{element_type}>")
    keys = schema.names[:-1]
    sums_df = df.mapInArrow(_make_partition_aggregator(aggregate_batch, schema), schema)
    if onto is not None:
        sums_df = sums_df.unionByName(onto)
    num_salts = _get_num_salts(df.sparkSession)
    if num_salts > 1:
        salted_df = sums_df.withColumn("salt", spark_partition_id() % num_salts)
        sums_df = _sum_partitions_by_key(
            salted_df.repartition(*keys, "salt").drop("salt"), schema
        )
    return _sum_partitions_by_key(sums_df.repartition(*keys), schema)


def collect_sums(
    sums_df: DataFrame, max_values: int | None = None
) -> dict[tuple, np.ndarray]:
    """Collect the totals by key. Pass ``max_values`` unless a model already bounds their size."""
    table = (
        sums_df.toArrow()
        if max_values is None
        else collect_vectors(sums_df, "total", max_values)
    )
    return {
        key: total
        for batch in table.to_batches()
        for key, total in _iter_keyed_totals(batch)
    }


def collect_vectors(df: DataFrame, column: str, max_values: int) -> pa.Table:
    """Collect like ``collect_bounded``, limiting total elements for vectors of unknown length."""
    head = df.limit(_INITIAL_FETCH_ROWS + 1).toArrow()
    if head.num_rows <= _INITIAL_FETCH_ROWS:
        return head
    return collect_bounded(
        df, max_values // to_matrix(head[column][:1].combine_chunks()).size
    )


def collect_bounded(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect a model-sized DataFrame, raising without a full fetch if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ModelTooLargeError(
            f"More than {max_rows} rows of ({', '.join(df.columns)})"
        )
    return table


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if it is small; otherwise leave it for a shuffle join."""
    try:
        table = collect_bounded(df, MAX_BROADCAST_ROWS)
    except ModelTooLargeError:
        return df
    return broadcast(df.sparkSession.createDataFrame(table))


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from rows that may contain NumPy values."""
    return pa.Table.from_batches(
        [_to_record_batch(rows, to_arrow_schema(StructType.fromDDL(schema)))]
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from rows that may contain NumPy values."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def _get_num_salts(spark: SparkSession) -> int:
    parallelism = spark.sparkContext.defaultParallelism
    if not is_local(spark):
        # With dynamic allocation, the current core count is a poor estimate of the job size.
        parallelism = max(
            parallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    return parallelism // PARTITIONS_PER_SALT


def _sum_partitions_by_key(sums_df: DataFrame, schema: StructType) -> DataFrame:
    return sums_df.mapInArrow(
        _make_partition_aggregator(_iter_keyed_totals, schema), schema
    )


def _make_partition_aggregator(
    read_batch: Callable[[pa.RecordBatch], KeyedVectors], schema: StructType
) -> Callable:
    arrow_schema = to_arrow_schema(schema)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for key, vector in read_batch(batch):
                totals[key] = totals.get(key, 0) + vector
        if totals:
            yield _to_record_batch(
                [(*key, total) for key, total in totals.items()], arrow_schema
            )

    return aggregate_partition


def _iter_keyed_totals(batch: pa.RecordBatch) -> KeyedVectors:
    *key_columns, totals = batch.columns
    keys = zip(*(column.to_pylist() for column in key_columns), strict=True)
    return zip(keys, to_matrix(totals), strict=True)


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.RecordBatch.from_pylist(records, schema=schema)
