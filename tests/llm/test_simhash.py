"""Tests for SimHash fingerprints, Golay keys and near-duplicate grouping."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from buyerlens.llm import queries, simhash
from buyerlens.llm.components import connected_components
from buyerlens.llm.golay import fuzzy_keys, find_nearby_codeword_indices
from buyerlens.sources.tables import create_small_table
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import collect_rows, session_settings

# Reference implementation of the fingerprint using Spark SQL built-in functions.
FINGERPRINTS_SQL = r"""
WITH split AS (
    SELECT text, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        r'[^\x20\x09-\x0D]+', 0) AS words
    FROM {documents}
), hashed AS (
    SELECT text, if(size(words) = 0, array(), transform(sequence(1, greatest(size(words) - 2, 1)),
        i -> xxhash64(array_join(slice(words, i, 3), ' ')))) AS hashes
    FROM split
)
SELECT text, aggregate(sequence(0, 63), 0L, (bits, i) -> bits | shiftleft(
    bigint(2 * size(filter(hashes, h -> getbit(h, i) = 1)) > size(hashes)), i))
FROM hashed
"""


def flip_bits(fingerprint: int, bits) -> int:
    return int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64)) ^ fingerprint


def brute_force_groups(
    fingerprints: list[int], ids: list[int], max_distance: int
) -> list[int]:
    """Return the minimum ID in each fingerprint's connected component by comparing all pairs."""
    values = np.array([f % (1 << 64) for f in fingerprints], np.uint64)
    ids = np.array(ids)
    is_close = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while not np.array_equal(
        min_ids := np.where(is_close, ids, ids.max()).min(axis=1), ids
    ):
        ids = min_ids
    return ids.tolist()


def test_fingerprints_match_reference_sql(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_SHINGLES_PER_STEP", 7)
    texts = [
        "",
        " \t",
        "One",
        "one TWO",
        "É a\xa0b\x1cc \vd\fe\r\n",
        "a a a a b",
        generate_text(100, 0),
    ]
    documents_df = make_documents_df(spark, enumerate(texts))
    for text, expected in spark.sql(FINGERPRINTS_SQL, documents=documents_df).collect():
        assert simhash.fingerprint(text.encode()) == expected


def test_words_are_evenly_distributed_across_codewords():
    batches = np.split(np.arange(1 << 23, dtype=np.int32), 64)
    counts = sum(
        np.bincount(find_nearby_codeword_indices(batch)[:, 0], minlength=4096)
        for batch in batches
    )
    assert counts.tolist() == [2048] * 4096


@pytest.mark.parametrize(
    "centre", [0, -1, 0x1234_5678_9ABC_DEF0, -0x0F1E_2D3C_4B5A_6978]
)
def test_all_fingerprints_within_three_bits_share_a_key(centre):
    neighbours = [
        flip_bits(centre, bits)
        for n in (1, 2, 3)
        for bits in combinations(range(64), n)
    ]
    keys, fingerprints = fuzzy_keys(np.array(neighbours))
    assert set(fingerprints[np.isin(keys, fuzzy_keys(np.array([centre]))[0])]) == set(
        neighbours
    )


def test_unrelated_fingerprints_rarely_share_a_key():
    keys, _ = fuzzy_keys(np.random.default_rng(0).integers(-(1 << 63), 1 << 63, 20_000))
    assert len(keys) < 55 * 20_000
    assert len(keys) - len(np.unique(keys)) < 30


@pytest.mark.parametrize(
    ("distance", "largest_bucket"), [(3, 4096), (3, 12), (1, 4096)]
)
def test_near_duplicate_components_match_brute_force(
    spark, monkeypatch, distance, largest_bucket
):
    monkeypatch.setattr(simhash, "_LARGEST_BUCKET", largest_bucket)
    rng = random.Random(1)
    centres = [rng.getrandbits(64) - (1 << 63) for _ in range(60)]
    sparse_clusters = {
        flip_bits(centre, rng.sample(range(64), n))
        for centre in centres
        for n in range(5)
    }
    dense_cluster = {
        flip_bits(centres[0], rng.sample(range(0, 64, 3), n % 6)) for n in range(500)
    }
    values = sorted(sparse_clusters | dense_cluster)
    df = create_small_table(spark, zip(values), {"fingerprint": "bigint"})
    roots = dict(
        connected_components(simhash.find_near_duplicate_links(df, distance)).collect()
    )
    assert [roots.get(v, v) for v in values] == brute_force_groups(
        values, values, distance
    )


def test_components_converge_on_chain_and_star_graphs_across_partitions(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((9999, leaf) for leaf in range(1000, 1500))]
    edges_df = create_small_table(
        spark, map(sorted, edges), {"root": "bigint", "node": "bigint"}
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        roots = connected_components(edges_df).collect()
    assert Counter(root for _, root in roots) == {0: 300, 1000: 501}


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(200_000, 1)
    expected = [
        (1, None, 1),
        (2, "", 1),
        (3, " \n", 1),
        (4, long_text, 4),
        (5, f"{long_text} more", 4),
    ]
    expected += [
        (6, "twice", 6),
        (6, "twice", 6),
        (None, "TWICE", 6),
        (None, "no id", None),
    ]
    expected += [(7, "its own text", 7), (7, long_text, 4)]
    documents_df = make_documents_df(spark, [row[:2] for row in expected])
    groups = simhash.near_duplicate_groups(documents_df).collect()
    assert Counter((g[0], g[2]) for g in groups) == Counter(
        (row[0], row[2]) for row in expected
    )
    assert {group.fingerprint for group in groups if group.component_id == 1} == {
        "0" * 16
    }

    deduped_df = simhash.drop_near_duplicates(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    expected_deduped = [
        (1, None),
        (4, long_text),
        (6, "twice"),
        (None, "no id"),
        (7, "its own text"),
    ]
    assert Counter(
        map(tuple, deduped_df.select("doc_id", "text").collect())
    ) == Counter(expected_deduped)


def test_query_matches_brute_force_without_broadcast(
    spark, sample_dir, nothing_is_small
):
    rows = collect_rows(queries.near_duplicate_groups(spark, sample_dir))
    ids = [r["doc_id"] for r in rows]
    fingerprints = [int(r["fingerprint"], 16) for r in rows]
    assert len(rows) == queries.table(spark, sample_dir, "documents").count()
    assert [row["component_id"] for row in rows] == brute_force_groups(
        fingerprints, ids, 3
    )
