"""Document scoring with a context-mixing model and a unigram baseline."""

from collections.abc import Iterator
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
)

from glyphmeans.llm.batches import (
    Batches,
    as_lists,
    broadcast_model,
    map_partitions,
    lengths_to_offsets,
    parent_indices,
    slice_batches,
)
from glyphmeans.llm.context_mixing import (
    PredictionTable,
    compute_code_lengths,
    collect_common_predictions,
    lookup_predictions,
    build_model_input,
    train_predictors,
)
from glyphmeans.llm.corpus import text_or_empty
from glyphmeans.llm.words import split_words
from glyphmeans.session import preferred_settings
from glyphmeans.sources.scratch import ScratchScope, materialise

MAX_CELL_BITS = 24

# Bytes of text per model bucket, chosen so that each bucket fits in a single task.
_BUCKET_BYTES = 2 << 20
_COMMON_WORD_BYTES = 32
_SLICE_BYTES = 4 << 20
_COUNTED_WORDS = 1 << 20
_END_TOKEN = ""

# Sorting words costs more than hashing them, so prefer a shuffled hash join when all partitions
# on one side are small.
_SHUFFLED_HASH_JOIN_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
}


def score_documents(
    docs: DataFrame, held_out: Column, cell_bits: int = 21, common_words: int = 1 << 22
) -> DataFrame:
    """Score every row with models trained on the rows where ``held_out`` is false or null.

    Each text is tokenized into ASCII-lowercased words plus an end token; null text has only the
    end token. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, and two log10 probabilities: ``base_score`` from a unigram model
    with add-one smoothing, and ``score`` from context mixing over the token bytes, also reported
    as ``bits_per_byte``. With no training data, every byte costs eight bits. Duplicate rows are
    counted each time, ids may be null, and other columns are ignored.

    Words with a relative frequency above ``1 / common_words`` are broadcast, which caps their
    number at ``common_words`` and avoids hot join keys. All other words are looked up with a join.
    Likewise, the mixing model counts each context separately, and at most ``2 ** cell_bits`` of
    its most frequent cells are broadcast. Neither limit affects the result.
    """
    if not 13 <= cell_bits <= MAX_CELL_BITS:
        raise ValueError(f"cell_bits must be from 13 to {MAX_CELL_BITS}")
    texts_df = docs.select(
        col("doc_id").cast("bigint"),
        coalesce(held_out, lit(False)).alias("held_out"),
        text_or_empty(),
    )
    train_df = texts_df.filter(~col("held_out")).select("text")
    sc = docs.sparkSession.sparkContext
    with ScratchScope() as scratch, preferred_settings(
        docs.sparkSession, _SHUFFLED_HASH_JOIN_CONF
    ):
        counts_df = scratch.save(
            map_partitions(train_df, _count_tokens, "word string, n bigint")
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        n_ends_expr = F.sum(when(col("word") == _END_TOKEN, col("n")))
        train_tokens, vocab_size, n_ends = (
            counts_df.agg(F.sum("n"), count("*"), n_ends_expr).fillna(0).first()
        )
        is_short = octet_length("word") <= _COMMON_WORD_BYTES
        is_common = is_short & (col("n") > train_tokens / common_words)
        common_counts = sc.broadcast(
            counts_df.filter(is_common).toArrow().combine_chunks()
        )
        n_buckets = (
            texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
        ) // _BUCKET_BYTES + 1
        model_df = scratch.save(train_predictors(train_df, n_buckets))
        predictors = broadcast_model(
            docs.sparkSession, collect_common_predictions(model_df, 1 << cell_bits)
        )
        schema = """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, logs double,
            rare array<string>, text string, chunk bigint, cells binary"""
        inputs_df = scratch.save(
            map_partitions(
                texts_df,
                partial(_prepare_scoring_inputs, predictors, common_counts, n_ends),
                schema,
            ).withColumn("row", monotonically_increasing_id())
        )
        predictions_df = scratch.save(
            lookup_predictions(
                model_df, n_buckets, inputs_df.select("chunk", "cells").dropna()
            )
        )
        scratch.drop(model_df)
        code_lengths_df = scratch.save(
            inputs_df.select("chunk", "row", "text")
            .groupBy("chunk")
            .cogroup(predictions_df.groupBy("chunk"))
            .applyInArrow(
                partial(_score_chunk, predictors),
                "row bigint, n_bytes bigint, bits double",
            )
        )
        scratch.drop(predictions_df)
        rare_stats_df = (
            inputs_df.select("row", explode("rare").alias("word"))
            .join(counts_df.filter(~is_common), "word")
            .groupBy("row")
            .agg(
                count("*").alias("rare_known"),
                F.sum(F.log10(col("n") + 1)).alias("rare_logs"),
            )
        )
        joined_df = inputs_df.join(code_lengths_df, "row").join(
            rare_stats_df, "row", "left"
        )
        joined_df = joined_df.na.fill(0, ["rare_known", "rare_logs"])
        base_score = (
            col("logs")
            + col("rare_logs")
            - col("n_tokens") * log10(train_tokens + vocab_size + 1)
        )
        return materialise(
            joined_df.select(
                "doc_id",
                "held_out",
                "n_tokens",
                (col("n_known") + col("rare_known")).alias("n_known"),
                lit(train_tokens).cast("bigint").alias("train_tokens"),
                base_score.alias("base_score"),
                (col("bits") * -log10(2)).alias("score"),
                (col("bits") / col("n_bytes")).alias("bits_per_byte"),
            )
        )


def _count_tokens(batches: Batches) -> Iterator[list]:
    """Yield partial token counts for a partition, flushing periodically to bound memory use."""

    def merge_counts(partial_counts: list[pa.StructArray]) -> list:
        words, counts = pa.concat_arrays(partial_counts).flatten()
        encoded = words.dictionary_encode()
        totals = np.bincount(encoded.indices.to_numpy(), counts.to_numpy())
        return [encoded.dictionary, totals.astype(np.int64)]

    buffer = []
    for batch in slice_batches(batches, limit=_SLICE_BYTES):
        yield [[_END_TOKEN], [len(batch)]]
        buffer.append(pc.value_counts(split_words(batch["text"])[0]))
        if sum(map(len, buffer)) > _COUNTED_WORDS:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


def _prepare_scoring_inputs(
    predictors: Broadcast, common: Broadcast, ends: int, batches: Batches
) -> Iterator[list]:
    """Yield each chunk's common-word baseline terms, rare words and context-mixing input.

    The first row of a chunk lists the cells that must be looked up for the whole chunk.
    """
    log_counts = np.append(np.log10(common.value["n"].to_numpy() + 1), 0)

    def extract_word_features(texts: pa.Array) -> list:
        words, offsets = split_words(texts)
        common_idx = pc.index_in(words, common.value["word"]).fill_null(-1).to_numpy()
        rare_offsets = lengths_to_offsets(common_idx < 0)[offsets]
        return [
            build_model_input(words, offsets),
            np.diff(offsets) + 1,
            np.diff(offsets - rare_offsets) + (ends > 0),
            np.bincount(parent_indices(offsets), log_counts[common_idx], len(texts))
            + log10(ends + 1),
            as_lists(words.filter(common_idx < 0), rare_offsets),
        ]

    first_chunk_id = TaskContext.get().partitionId() << 32
    for chunk_id, batch in enumerate(
        slice_batches(batches, limit=_SLICE_BYTES), first_chunk_id
    ):
        texts, *features = extract_word_features(batch["text"])
        missing_cells = [predictors.value.lacking(texts), *[None] * (len(batch) - 1)]
        yield [
            batch["doc_id"],
            batch["held_out"],
            *features,
            texts,
            np.full(len(batch), chunk_id),
            missing_cells,
        ]


def _score_chunk(predictors: Broadcast, chunk: pa.Table, found: pa.Table) -> pa.Table:
    """Return the byte count and context-mixing code length, in bits, of each text in a chunk."""
    texts = chunk["text"].combine_chunks()
    n_bytes, bits = compute_code_lengths(
        predictors.value, PredictionTable(found), texts
    )
    return pa.table({"row": chunk["row"], "n_bytes": n_bytes, "bits": bits})
