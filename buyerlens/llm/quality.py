"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    pmod,
    xxhash64,
)

from buyerlens.llm.batches import split_text_batches
from buyerlens.llm.characters import SLICE_BYTES
from buyerlens.llm.ftrl import Ftrl, logistic
from buyerlens.llm.ngrams import NgramRows
from buyerlens.llm.rows import sanitize_text, downsample_by_hash
from buyerlens.sources.scratch import materialize_with_metrics
from buyerlens.sources.storage import Location

THRESHOLD = 0.3

_EXAMPLES_PER_SHARD = 1000
_MAX_SHARDS = 8
_BLOCK_BYTES = 4 << 20
_PASSES_PER_BLOCK = 3


@dataclass(frozen=True)
class QualityModel:
    """One weight per hash bucket, followed by the intercept. The bucket count is a power of two."""

    weights: np.ndarray

    def score(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return the probability that the text in ``text_col`` is high quality."""
        broadcast_weights = spark.sparkContext.broadcast(self.weights)
        hash_bits = (len(self.weights) - 1).bit_length() - 1

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            batches = split_text_batches(
                [pa.record_batch({"text": texts})], SLICE_BYTES
            )
            feature_batches = (
                NgramRows.of(batch["text"].to_pylist(), hash_bits) for batch in batches
            )
            dot_products = np.concatenate(
                [
                    [],
                    *(
                        features.dot(broadcast_weights.value)
                        for features in feature_batches
                    ),
                ]
            )
            return pa.array(logistic(dot_products + broadcast_weights.value[-1]))

        return predict_quality(sanitize_text(text_col))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights to a single file as little-endian 32-bit floats."""
        Location(spark, path).write_bytes(self.weights.astype("<f4").tobytes())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by :meth:`save`."""
        return cls(np.frombuffer(Location(spark, path).read_bytes(), "<f4"))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    hash_bits: int = 18,
    num_rounds: int = 2,
    learner: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from ``text`` only, joined on ``doc_id``.

    At most ``max_examples`` labels are sampled by id hash and partitioned into up to eight shards.
    In each of ``num_rounds`` rounds, every shard trains on its own examples from the same broadcast
    state, and the resulting states are averaged. The result does not depend on input partitioning.

    Null labels and ids are ignored, and examples are deduplicated. A text with conflicting labels
    is trained on with both. The intercept is fixed at the prior log odds, so an empty text, or one
    unlike any example, scores the positive class rate. With no examples, that score is 0.5.
    """
    spark = documents.sparkSession
    examples, metrics = materialize_with_metrics(
        _sample_training_examples(documents, labels, max_examples),
        "examples",
        rows=count("*"),
        good=count_if(col("label") == 1),
    )
    prior_odds = (metrics["good"] + 1) / (metrics["rows"] - metrics["good"] + 1)
    learner = replace(learner, intercept=math.log(prior_odds))
    num_shards = min(_MAX_SHARDS, math.ceil(metrics["rows"] / _EXAMPLES_PER_SHARD)) or 1
    partitioned = examples.repartitionById(
        num_shards, pmod("draw", num_shards).cast("int")
    )
    sorted_examples = partitioned.sortWithinPartitions("draw", "label")

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        for block in split_text_batches(batches, _BLOCK_BYTES):
            text_batches = (
                batch["text"].to_pylist()
                for batch in split_text_batches([block], SLICE_BYTES)
            )
            feature_rows = [
                row
                for texts in text_batches
                for row in NgramRows.of(texts, hash_bits).sparse()
            ]
            for _ in range(_PASSES_PER_BLOCK):
                for row, label in zip(
                    feature_rows, block["label"].to_pylist(), strict=True
                ):
                    learner.learn(local_state, *row, label)
        yield pa.record_batch({"state": [local_state.astype(np.float32).tobytes()]})

    state = np.zeros((2, 1 << hash_bits))
    for _ in range(num_rounds if metrics["rows"] else 0):
        broadcast_state = spark.sparkContext.broadcast(state)
        state_rows = sorted_examples.mapInArrow(
            train_partition, "state binary"
        ).collect()
        shard_states = [np.frombuffer(row["state"], np.float32) for row in state_rows]
        state = np.mean(shard_states, axis=0, dtype=float).reshape(2, -1)
    return QualityModel(
        np.append(learner.weights(state), learner.intercept).astype(np.float32)
    )


def score_documents(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row.

    The full text is scored without a shuffle. Null text is scored as an empty string.
    """
    scored = documents.select(
        "doc_id", model.score(documents.sparkSession).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows that :func:`score_documents` predicts as high quality, keeping all columns."""
    return documents.where(model.score(documents.sparkSession) >= threshold)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    label = col("quality").cast("int")
    valid_labels = labels.where(label.isin(0, 1) & isnotnull("doc_id"))
    distinct_labels = (
        downsample_by_hash(valid_labels, 2 * max_examples)
        .select("doc_id", label.alias("label"))
        .distinct()
    )
    sampled_labels = distinct_labels.orderBy(F.hash("doc_id"), "doc_id", "label").limit(
        max_examples
    )
    labelled_texts = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    row_hash = xxhash64("doc_id", "text")
    return labelled_texts.select(
        row_hash.alias("draw"), "label", sanitize_text("text").alias("text")
    ).distinct()
