"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of query and
candidate blocks is scored in a single task. The task builds posting lists for the candidates,
accumulates each term's weighted postings into a dense score array, and selects each query's top k.
Spark then merges the per-block results. There is no pruning, and scoring uses integer arithmetic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
)

from buyerlens.errors import DataQualityError

_HIT_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))

# Tiles are sized so that their scores fit in a CPU core's cache.
_TILE_CANDIDATES = 1024
_TILE_QUERIES = 256
# For terms in at least this fraction of queries, a dense update is cheaper than sparse indexing.
_COMMON_TERM_SHARE = 0.1


def quantize(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Quantize dense vectors to sparse integer rows of ``vec_id``, ``terms`` and ``weights``.

    Each component ``x`` of ``embedding`` becomes ``floor(scale * x)``, and zeros are omitted.
    Vectors that are null or contain a null or non-finite component are dropped.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    entries = transform(
        vector,
        lambda x, term: struct(term.alias("terms"), floor(x * scale).alias("weights")),
    )
    nonzero_entries = F.filter(entries, lambda entry: entry["weights"] != 0).alias(
        "held"
    )
    sparse = embeddings.where(is_finite).select("vec_id", nonzero_entries)
    return sparse.select("vec_id", "held.terms", "held.weights")


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block_size: int = 4096,
    candidate_block_size: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id``, distinct integer ``terms`` and their integer ``weights``.
    Self-matches are excluded, ties go to the smaller id, and zero or negative scores rank as usual.
    Missing terms have weight 0, so vectors may differ in length. Null arrays are treated as empty.

    Rows with a null id are dropped. Duplicate candidates are listed once per occurrence. Identical
    queries are deduplicated, and different queries with the same id share a ranking. The job fails
    if the weights are large enough that a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _select_sparse_vectors(queries).distinct()
    candidates = _select_sparse_vectors(candidates)
    block_counts = {
        "query_block": max(1, math.ceil(queries.count() / query_block_size)),
        "candidate_block": max(1, math.ceil(candidates.count() / candidate_block_size)),
    }
    shuffle_partitions = int(
        queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(shuffle_partitions, 4 * math.prod(block_counts.values()))

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_col: str
    ) -> GroupedData:
        blocked = df.withColumn(
            block_col, pmod(F.hash("vec_id"), block_counts[block_col])
        )
        replicated = blocked.withColumn(
            other_col, explode(sequence(lit(0), lit(block_counts[other_col] - 1)))
        )
        # Byte size is a poor proxy for a block pair's cost, so AQE must not coalesce partitions.
        return replicated.repartition(num_partitions, *block_counts).groupBy(
            *block_counts
        )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_block_pair(query_block, candidate_block.sort_by("vec_id"), k),
            _HIT_SCHEMA,
        )

    block_pairs = group_by_block_pair(queries, *block_counts).cogroup(
        group_by_block_pair(candidates, *reversed(block_counts))
    )
    hits = block_pairs.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _select_sparse_vectors(df: DataFrame) -> DataFrame:
    array_cols = [col(name).cast("array<bigint>") for name in ("terms", "weights")]
    return df.select(col("vec_id").cast("bigint"), *array_cols).where(
        col("vec_id").isNotNull()
    )


@dataclass(frozen=True)
class _Postings:
    """An inverted index mapping each term to its row indices and weights."""

    size: int
    lists: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, vectors: pa.Table, score_dtype: type) -> "_Postings":
        term_lists = vectors["terms"].combine_chunks()
        terms = term_lists.flatten().to_numpy()
        order = np.argsort(terms, kind="stable")
        row_indices = pc.list_parent_indices(term_lists).to_numpy()[order]
        weights = (
            pc.list_flatten(vectors["weights"]).to_numpy()[order].astype(score_dtype)
        )
        unique_terms, starts = np.unique(terms[order], return_index=True)
        postings = [
            (row_indices[a:b], weights[a:b]) for a, b in pairwise([*starts, len(terms)])
        ]
        return cls(
            len(vectors), dict(zip(unique_terms.tolist(), postings, strict=True))
        )


def _search_block_pair(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    if not len(queries) or not len(candidates):
        return
    score_dtype = _choose_score_dtype(_max_norm(queries) * _max_norm(candidates))
    excluded_score = np.iinfo(score_dtype).min
    tiles = [
        _Postings.of(candidates.slice(start, _TILE_CANDIDATES), score_dtype)
        for start in range(0, len(candidates), _TILE_CANDIDATES)
    ]
    vec_ids = candidates["vec_id"].to_numpy()
    for start in range(0, len(queries), _TILE_QUERIES):
        query_tile = queries.slice(start, _TILE_QUERIES)
        query_ids = query_tile["vec_id"].to_numpy()
        scores = _accumulate_scores(
            _Postings.of(query_tile, score_dtype), tiles, score_dtype
        )
        scores[query_ids[:, None] == vec_ids] = excluded_score
        rows, columns = np.nonzero(_top_k_mask(scores, k) & (scores != excluded_score))
        hits = [
            query_ids[rows],
            vec_ids[columns],
            scores[rows, columns].astype(np.int64),
        ]
        yield pa.record_batch(hits, _HIT_SCHEMA)


def _accumulate_scores(
    queries: _Postings, tiles: list[_Postings], score_dtype: type
) -> np.ndarray:
    """Compute the score matrix, with one row per query and one column per candidate."""
    dense_weights = {}
    for term, (query_indices, weights) in queries.lists.items():
        if len(query_indices) >= _COMMON_TERM_SHARE * queries.size:
            dense_weights[term] = np.zeros(queries.size, score_dtype)
            dense_weights[term][query_indices] = weights
    tile_scores = []
    for tile in tiles:
        scores = np.zeros((tile.size, queries.size), score_dtype)
        for term in queries.lists.keys() & tile.lists.keys():
            candidate_indices, weights = tile.lists[term]
            if term in dense_weights:
                scores[candidate_indices] += weights[:, None] * dense_weights[term]
            else:
                query_indices, query_weights = queries.lists[term]
                scores[candidate_indices[:, None], query_indices] += (
                    weights[:, None] * query_weights
                )
        tile_scores.append(np.ascontiguousarray(scores.T))
    return np.hstack(tile_scores)


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top ``k`` scores without sorting. Ties go to the lowest index."""
    kth = max(0, scores.shape[1] - k)
    threshold = np.partition(scores, kth, axis=1)[:, [kth]]
    above = scores > threshold
    tied = scores == threshold
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    return above | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))


def _max_norm(vectors: pa.Table) -> float:
    """Return the largest L2 norm among the vectors, with a minimum of 1."""
    weights = vectors["weights"].combine_chunks()
    squares = weights.flatten().to_numpy().astype(float) ** 2
    return math.sqrt(
        np.bincount(pc.list_parent_indices(weights), squares).max(initial=1)
    )


def _choose_score_dtype(bound: float) -> type:
    """Return the narrowest integer dtype that can hold ``bound``.

    The product of two vectors' norms is a safe bound, since no partial sum can exceed it.
    """
    for score_dtype in (np.int16, np.int32, np.int64):
        if bound < 0.999 * np.iinfo(score_dtype).max:
            return score_dtype
    raise DataQualityError("weights are too large for scores of 64 bits")
