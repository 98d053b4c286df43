"""Connected components of an edge list, using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from glyphmeans.sources.scratch import ScratchScope


def find_component_roots(edges_df: DataFrame, scratch: ScratchScope) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the lowest node in its connected component.

    Edges have the columns ``node`` and ``other``. Each iteration hooks every node to its lowest
    neighbour, applies one pointer jump, and rewires all other edges to their endpoints' parents,
    until every component is a star. Minima are aggregated before the shuffle and the joins use
    materialized tables, so a high-degree node does not cause task skew.
    """
    edges_df = _orient_edges(edges_df, "node", "other")
    previous_df = None
    while True:
        parents_df = scratch.save(
            edges_df.groupBy("node").agg(F.min("other").alias("root"))
        )
        next_hop_df = parents_df.select(
            col("node").alias("other"), col("root").alias("onward")
        )
        is_parent_edge = col("other") == col("root")
        rewired_df = scratch.save(
            edges_df.join(parents_df, "node")
            .join(next_hop_df, "other", "left")
            .select(
                when(is_parent_edge, col("node")).otherwise(col("root")).alias("one"),
                coalesce("onward", "other").alias("two"),
                (is_parent_edge & col("onward").isNull()).alias("settled"),
            )
            .distinct()
        )
        if not rewired_df.filter(~col("settled")).count():
            scratch.drop(previous_df, rewired_df)
            return parents_df
        scratch.drop(previous_df, parents_df)
        edges_df = _orient_edges(rewired_df, "one", "two")
        previous_df = rewired_df


def _orient_edges(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return edges_df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("other")
    )
