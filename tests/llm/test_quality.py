"""Tests for the quality classifier, using synthetic low-quality text."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from buyerlens.llm import quality, queries
from buyerlens.llm.ftrl import Ftrl
from buyerlens.llm.ngrams import NgramRows
from buyerlens.sources.tables import create_small_table
from tests.llm.corpus import (
    add_clashing_columns,
    make_documents_df,
    generate_text,
    words,
)
from tests.support import index_by_key, get_physical_plan, collect_rows


def example(doc_id: int) -> tuple[int, str]:
    """Return a (doc_id, text) row. Every fourth document uses one of three low-quality patterns."""
    noise_format = ["{0}###", "{0} |", "{0} {0} {0} {0}"][doc_id % 3]
    return doc_id, " ".join(
        map(("{}" if doc_id % 4 else noise_format).format, words(40, doc_id))
    )


def make_labels_df(spark, rows):
    return add_clashing_columns(
        create_small_table(spark, rows, {"doc_id": "bigint", "quality": "int"})
    )


@pytest.fixture(scope="module")
def training(spark):
    documents_df = make_documents_df(
        spark, [*map(example, range(2400)), (0, None), (None, "no id")]
    )
    labels = [(i, int(i % 4 > 0)) for i in range(2400)] + [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 1),
    ]
    return documents_df, make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(training):
    return quality.train_quality_model(*training)


def test_ftrl_updates_match_published_algorithm():
    alpha, beta, l1, l2 = hyperparams = 0.5, 1.0, 0.3, 0.1
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6
    rng = random.Random(0)

    def get_weight(i: int) -> float:
        scale = (beta + math.sqrt(n[i])) / alpha + l2
        return 0.0 if abs(z[i]) <= l1 else -(z[i] - math.copysign(l1, z[i])) / scale

    for _ in range(50):
        x, label = {i: rng.random() for i in rng.sample(range(6), 3)}, rng.randint(0, 1)
        Ftrl(*hyperparams).learn(state, np.array([*x]), np.array([*x.values()]), label)
        error = (
            1 / (1 + math.exp(-sum(get_weight(i) * value for i, value in x.items())))
            - label
        )
        for i, value in x.items():
            gradient = error * value
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / alpha * get_weight(i)
            n[i] += gradient**2
    assert Ftrl(*hyperparams).weights(state) == pytest.approx(
        [get_weight(i) for i in range(6)]
    )


def test_batch_scores_match_per_text_sparse_dot_products():
    texts = ["a a b!", "", generate_text(50, 0), "b"]
    weights = np.random.default_rng(0).normal(size=256)
    sparse_vectors = [next(NgramRows.of([text], 8).sparse()) for text in texts]
    expected = [weights[features] @ values for features, values in sparse_vectors]
    assert NgramRows.of(texts, 8).dot(weights) == pytest.approx(expected)


def test_drops_unseen_low_quality_documents_without_shuffle(spark, model):
    unseen_df = make_documents_df(spark, map(example, range(5000, 5200)))
    filtered_df = quality.drop_low_quality(unseen_df, model)
    assert filtered_df.dtypes == unseen_df.dtypes
    assert get_physical_plan(filtered_df).count("Exchange") == get_physical_plan(
        unseen_df
    ).count("Exchange")
    assert sorted(index_by_key(filtered_df, "doc_id")) == [
        i for i in range(5000, 5200) if i % 4
    ]


def test_scores_edge_case_rows_without_truncating_long_texts(spark, model):
    noisy_tail_text = generate_text(20_000, 0) + " x###" * 200_000
    documents_df = make_documents_df(
        spark, [(1, None), (2, ""), (2, ""), (None, ""), (3, noisy_tail_text)]
    )
    rows = collect_rows(quality.score_documents(documents_df, model))
    (empty_text_score,) = {row["score"] for row in rows if row["doc_id"] != 3}
    assert len(rows) == 5
    assert empty_text_score == pytest.approx(0.75, abs=0.01)
    assert [row["predicted"] for row in rows if row["doc_id"] == 3] == [0]


def test_model_is_unchanged_by_repartitioning_and_save_load(
    spark, training, model, tmp_path
):
    retrained = quality.train_quality_model(*(df.repartition(7) for df in training))
    retrained.save(spark, str(tmp_path / "model"))
    loaded = quality.QualityModel.load(spark, str(tmp_path / "model"))
    assert np.array_equal(loaded.weights, model.weights)
    assert np.count_nonzero(model.weights) < 0.05 * len(model.weights)


def test_score_defaults_to_one_half_without_labels(spark):
    documents_df = make_documents_df(spark, [example(1)])
    model = quality.train_quality_model(documents_df, make_labels_df(spark, []))
    assert quality.score_documents(documents_df, model).collect() == [(1, 0.5, 1)]


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores = index_by_key(queries.quality_scores(spark, sample_dir), "doc_id")
    held_out_ids = [i for i in scores if zlib.crc32(str(i).encode()) % 5 == 0]
    assert held_out_ids == [i for i, row in scores.items() if row["held_out"]]
    labels_df = queries.table(spark, sample_dir, "labels")
    held_out_rows = labels_df.where(col("doc_id").isin(held_out_ids)).collect()
    assert (
        np.mean(
            [scores[row.doc_id]["predicted"] == row.quality for row in held_out_rows]
        )
        >= 0.97
    )

    flipped_label = F.abs(col("quality") - col("doc_id").isin(held_out_ids).cast("int"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    models = [
        queries.quality_model(spark, data_dir)
        for data_dir in (sample_dir, str(tmp_path))
    ]
    assert np.array_equal(models[0].weights, models[1].weights)
