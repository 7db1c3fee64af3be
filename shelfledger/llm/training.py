"""Utilities for training a small model on a bounded sample and scoring a full corpus with it.

A model is a dictionary of NumPy arrays whose sizes are bounded by its configuration rather than the corpus size,
so it can be broadcast and serialized with `numpy.savez`.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, pmod, xxhash64

from shelfledger.llm.arrays import (
    Batches,
    RaggedArray,
    lengths_to_offsets,
    slice_batches,
    to_ragged_bytes,
)
from shelfledger.llm.corpus import documents, text_digest

Model = dict[str, np.ndarray]


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample close to, but no more than, `max_rows` rows by hashing `key`. Inputs within the limit are returned in full."""
    hash_bucket = pmod(xxhash64(key), lit(max(1, df.count())))
    return df.filter(hash_bucket < max_rows).orderBy(xxhash64(key)).limit(max_rows)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return the distinct texts of up to `max_rows` labelled IDs with their mean `label`, using only labels 0 and 1."""
    labels = (
        labels.filter("doc_id is not null and label in (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    # The sample size is bounded, so broadcast it to avoid shuffling the corpus.
    sampled_df = documents(docs).join(
        broadcast(bounded_sample(labels, col("doc_id"), max_rows)), "doc_id"
    )
    return sampled_df.groupBy("text").agg(avg("label").alias("label"))


def fit_on_sample(
    sample_df: DataFrame,
    fit_fn: Callable[[list[pa.RecordBatch]], Model],
    max_rows: int,
    max_bytes: int,
) -> Model:
    """Run `fit_fn` in a single task on untruncated texts, taken in digest order until either limit is reached."""

    def fit_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        selected_batches = []
        remaining_rows = max_rows
        remaining_bytes = max_bytes
        for batch in batches:
            byte_offsets = lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy()
            )
            if remaining_rows > 0 and remaining_bytes > 0:
                selected_batches.append(
                    batch[
                        : min(
                            remaining_rows,
                            np.searchsorted(byte_offsets[:-1], remaining_bytes),
                        )
                    ]
                )
            remaining_rows = remaining_rows - len(batch)
            remaining_bytes = remaining_bytes - byte_offsets[-1]
        np.savez(
            buffer := io.BytesIO(), **fit_fn(list(slice_batches(selected_batches)))
        )
        yield pa.record_batch({"model": [buffer.getvalue()]})

    model_rows = (
        sample_df.repartition(1)
        .sortWithinPartitions(text_digest())
        .mapInArrow(fit_partition, "model binary")
        .collect()
    )
    # Spark launches no task if it knows the sample is empty, so fit on the driver in that case.
    return dict(np.load(io.BytesIO(model_rows[0].model))) if model_rows else fit_fn([])


def score_texts(
    docs: DataFrame,
    model: Model,
    score_fn: Callable[[RaggedArray, Model], np.ndarray],
    output_col: str,
) -> DataFrame:
    """Add or replace `output_col` with the score of each row's `text`, without a shuffle."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        score_fn(to_ragged_bytes(batch["text"]), broadcast_model.value)
                        for batch in batches
                    ),
                ]
            )
        )

    return docs.withColumn(output_col, score_udf("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
