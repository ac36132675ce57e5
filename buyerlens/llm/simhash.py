"""Near-duplicate detection by Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated up front, so exact duplicates add no further cost. Distinct
fingerprints are bucketed by the keys from :mod:`buyerlens.llm.golay` and verified by exact Hamming
distance. Each task emits a few links per fingerprint rather than every matching pair.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    struct,
)
from xxhash import xxh64_intdigest

from buyerlens.llm.batches import (
    split_ranges_by_size,
    lengths_to_offsets,
    parent_indices_and_positions,
)
from buyerlens.llm.components import LINK_SCHEMA, to_star_links, connected_components
from buyerlens.llm.golay import MAX_DISTANCE, fuzzy_keys
from buyerlens.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_keyed_rows,
    select_keyed_texts,
    drop_rows_by_key,
)
from buyerlens.operators.joins import Lookup
from buyerlens.sources.scratch import materialize, materialize_with_metrics

_SEED = 42
_SHINGLES_PER_STEP = 1 << 15
_FINGERPRINTS_PER_TASK = 250_000

# Fingerprints within Hamming distance 3 differ in at most three of their 16 hex digits. Masking
# every choice of three digits produces many keys, but limits each bucket to 16**3 fingerprints.
_HEX_DIGIT_MASKS = [
    sum(15 << 4 * digit for digit in digits) for digits in combinations(range(16), 3)
]
_LARGEST_BUCKET = 16**3


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each document's ``doc_id``, hex ``fingerprint`` and group ``component_id``.

    Fingerprints are linked if they differ in at most ``max_distance`` bits (0 to 3). Each group is
    a connected component, identified by its smallest id. No link is missed, regardless of skew.

    Null, empty and blank texts have fingerprint zero, so they form one group. Rows with null or
    duplicate ids are linked as usual. A group with only null ids has a null ``component_id``.
    """
    return _assign_group_representatives(documents, shingle_words, max_distance).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the :func:`near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and the text hash breaks ties.
    """
    members = _assign_group_representatives(
        documents, shingle_words, max_distance
    ).where("has_company")
    is_representative = struct("leader.doc_id", "leader.version").eqNullSafe(
        struct(*ROW_KEY)
    )
    key_counts = members.groupBy(*ROW_KEY, is_representative.alias("leads")).count()
    duplicate_keys = Lookup.of(
        key_counts.where(~col("leads") | (col("count") > 1)).drop("count")
    )
    deduplicated = drop_rows_by_key(documents, duplicate_keys)
    keys_to_restore = duplicate_keys.where(col("leads"))
    if keys_to_restore.rows.isEmpty():
        return deduplicated
    representative_rows = keys_to_restore.join(
        select_keyed_rows(documents), ROW_KEY, "left_semi"
    )
    return deduplicated.union(
        representative_rows.dropDuplicates(ROW_KEY).select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash by a strict per-bit majority vote over shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` words
    joined by spaces, or all words of a shorter text. Shingles are hashed with XXH64, seed 42.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_STEP):
        shifted = [
            words[start + i : start + i + _SHINGLES_PER_STEP] for i in range(width)
        ]
        hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
        bits = np.unpackbits(np.fromiter(hashes, ">u8").view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Link distinct fingerprints into the same components as all pairs within ``max_distance``."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    keys = _repartition_by_row_count(fingerprints, _FINGERPRINTS_PER_TASK).mapInArrow(
        _explode_fuzzy_keys, "key bigint, fingerprint bigint"
    )
    is_oversized = col("count") > _LARGEST_BUCKET
    bucket_sizes = keys.groupBy("key").count().where("count > 1")
    shared_keys, metrics = materialize_with_metrics(
        bucket_sizes, "keys", keys=F.count("*"), crowded=count_if(is_oversized)
    )
    members = Lookup.of_numbers(shared_keys, metrics["keys"]).join(
        keys, ["key"], sizes=shared_keys
    )
    buckets = _build_buckets(members.where(~is_oversized), "key")
    if metrics["crowded"]:
        oversized_members = materialize(
            members.where(is_oversized).select("fingerprint").distinct(), "crowd"
        )
        buckets = buckets.union(_split_oversized_buckets(oversized_members))
    return buckets.distinct().mapInArrow(
        lambda batches: to_star_links(
            _iter_near_duplicate_pairs(batches, max_distance)
        ),
        LINK_SCHEMA,
    )


def _assign_group_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and group representative's key (``leader``).

    ``has_company`` is true if the group contains more than one row.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    fingerprinted = select_keyed_texts(documents).mapInArrow(
        partial(_compute_fingerprints, shingle_words),
        f"{ROW_KEY_SCHEMA}, fingerprint bigint",
    )
    fingerprinted = materialize(fingerprinted, "fingerprints")
    sort_key = struct(col("doc_id").isNull().alias("is_nameless"), *ROW_KEY)
    exact_groups = fingerprinted.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    )
    exact_groups = materialize(exact_groups, "classes")
    roots = connected_components(
        find_near_duplicate_links(exact_groups.select("fingerprint"), max_distance)
    )

    linked = exact_groups.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    grouped = linked.where(col("root").isNotNull() | (col("n") > 1))
    grouped = materialize(
        grouped.withColumn("root", coalesce("root", "fingerprint")), "groups"
    )
    representatives = Lookup.of(
        grouped.groupBy("root").agg(F.min("first").alias("leader"))
    )
    assignments = Lookup.of(
        representatives.join(grouped, ["root"]).select("fingerprint", "leader")
    )
    return assignments.join(fingerprinted, ["fingerprint"], "left").withColumns(
        {
            "has_company": col("leader").isNotNull(),
            "leader": coalesce("leader", sort_key),
        }
    )


def _compute_fingerprints(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        fingerprints = [fingerprint(text.as_py(), shingle_words) for text in texts]
        yield batch.select(ROW_KEY).append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _repartition_by_row_count(materialized: DataFrame, rows_per_task: int) -> DataFrame:
    """Repartition by row count rather than byte size, for narrow rows about to be exploded."""
    parallelism = materialized.sparkSession.sparkContext.defaultParallelism
    return materialized.repartition(
        max(parallelism, math.ceil(materialized.count() / rows_per_task))
    )


def _explode_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, fingerprints = fuzzy_keys(batch["fingerprint"].to_numpy())
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints})


def _build_buckets(members: DataFrame, *keys: str) -> DataFrame:
    bucket = sort_array(collect_list("fingerprint")).alias("bucket")
    return members.groupBy(*keys).agg(bucket).where(size("bucket") > 1).select("bucket")


def _split_oversized_buckets(members: DataFrame) -> DataFrame:
    masks = lit(~np.array(_HEX_DIGIT_MASKS, np.uint64).view(np.int64))
    with_masks = _repartition_by_row_count(
        members, _FINGERPRINTS_PER_TASK // 10
    ).withColumn("mask", explode(masks))
    masked_fingerprint = col("fingerprint").bitwiseAND(col("mask"))
    return _build_buckets(
        with_masks.withColumn("rest", masked_fingerprint), "rest", "mask"
    )


def _iter_near_duplicate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the fingerprint pairs within ``max_distance`` in each bucket.

    Vectorized across buckets: each member is compared with the one at offset 1, then 2, and so on.
    """
    for batch in batches:
        sizes = batch["bucket"].value_lengths().to_numpy()
        for start, end in split_ranges_by_size(sizes, 4 * _LARGEST_BUCKET):
            members = batch["bucket"][start:end].flatten().to_numpy()
            bucket_indices, positions = parent_indices_and_positions(
                lengths_to_offsets(sizes[start:end])
            )
            max_offsets = sizes[start:end][bucket_indices] - 1 - positions
            active = np.arange(len(members))
            for offset in count(1):
                if not len(active := active[max_offsets[active] >= offset]):
                    break
                left = members[active]
                right = members[active + offset]
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                )
                yield np.column_stack([left[is_match], right[is_match]])
