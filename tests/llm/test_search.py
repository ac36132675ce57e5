"""Tests for exact top-k search."""

import math
import random

import pytest
from pyspark.errors import PythonException

from buyerlens.llm import queries, queries_sql
from buyerlens.llm.search import quantize, top_k
from buyerlens.sources.tables import create_small_table
from tests.llm.corpus import add_clashing_columns
from tests.support import assert_same_rows, run_sql

SPARSE_VECTOR_TYPES = {
    "vec_id": "bigint",
    "terms": "array<bigint>",
    "weights": "array<bigint>",
}


def make_sparse_vectors_df(spark, rows):
    return add_clashing_columns(
        create_small_table(
            spark, [(i, [*v], [*v.values()]) for i, v in rows], SPARSE_VECTOR_TYPES
        )
    )


def brute_force_top_k(query_vectors, candidate_vectors, k: int) -> list[tuple]:
    hits = []
    for query_id, query in query_vectors:
        neg_scores = [
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, vector in candidate_vectors
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(neg_scores)[:k], start=1)
        hits += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return sorted(hits)


@pytest.mark.parametrize(
    ("terms", "largest", "blocks"),
    [(6, 2, (7, 300)), (500, 1000, (4096, 16_384)), (40, 10**9, (20, 10))],
    ids=["ties", "sparse", "huge"],
)
def test_search_matches_brute_force(spark, terms, largest, blocks):
    rng = random.Random(terms)
    vectors = [
        {
            term: rng.randint(-largest, largest)
            for term in rng.sample(range(terms), i % 6)
        }
        for i in range(1500)
    ]
    rows = [(i, vector if i % 3 else vectors[5]) for i, vector in enumerate(vectors)]
    actual_df = top_k(
        make_sparse_vectors_df(spark, rows[::23]),
        make_sparse_vectors_df(spark, rows),
        12,
        *blocks,
    )
    assert sorted(map(tuple, actual_df.collect())) == brute_force_top_k(
        rows[::23], rows, 12
    )


def test_handles_edge_case_embeddings(spark):
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, None),
    ]
    rows += [
        (4, [1.0, None]),
        (5, [math.nan]),
        (6, [-math.inf]),
        (None, [9.0]),
        (7, [0, 1.0, 1.0]),
    ]
    schema = {"vec_id": "bigint", "embedding": "array<float>"}
    vectors_df = quantize(add_clashing_columns(create_small_table(spark, rows, schema)))
    actual = top_k(
        vectors_df.where("vec_id = 0 OR vec_id = 4"), vectors_df, k=20
    ).collect()
    expected = [(0, 1, 1, 2048), (0, 2, 1, 2048), (0, 3, 2, 0), (0, 4, 7, -64)]
    assert sorted(map(tuple, actual)) == expected


def test_handles_empty_tables_and_null_arrays(spark):
    empty_df = make_sparse_vectors_df(spark, [])
    vectors_df = create_small_table(
        spark, [(1, None, None), (2, [], [])], SPARSE_VECTOR_TYPES
    )
    assert (
        top_k(empty_df, vectors_df, 3).count()
        == top_k(vectors_df, empty_df, 3).count()
        == 0
    )
    assert sorted(map(tuple, top_k(vectors_df, vectors_df, 3).collect())) == [
        (1, 1, 2, 0),
        (2, 1, 1, 0),
    ]


def test_raises_on_score_overflow(spark):
    vectors_df = make_sparse_vectors_df(spark, [(1, {0: 1 << 32}), (2, {0: 1 << 32})])
    with pytest.raises(PythonException, match="too large"):
        top_k(vectors_df, vectors_df, 1).collect()


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.NEAREST_VECTORS, sample_dir)
    assert_same_rows(queries.nearest_vectors(spark, sample_dir), expected)
