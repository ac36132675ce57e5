"""Tests for sum-of-squares bin packing."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from buyerlens.llm import queries
from buyerlens.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_sum_of_squares,
)
from tests.llm.corpus import make_documents_df, load_reference_tokenizer, generate_text
from tests.support import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture(scope="module")
def vocabulary(spark):
    return queries.packing_vocabulary(spark)


def expected_pieces(rows, capacity: int) -> Counter:
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        ends = sorted(range(len(ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces[
                doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end])
            ] += 1
    return pieces


def group_and_check_sequences(
    pieces: list[dict], capacity: int
) -> dict[int, list[dict]]:
    """Group pieces by sequence ID and assert each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, size = 0, *accumulate(piece["length"] for piece in sequence_pieces)
        assert offsets == [piece["offset"] for piece in sequence_pieces]
        assert size <= capacity
    return sequences


@pytest.mark.parametrize("seed", range(10))
def test_each_placement_minimizes_sum_of_squared_gap_counts(seed):
    lengths = random.Random(seed).choices(range(1, 13), k=150)
    gaps = []

    def compute_cost(bin_index: int, length: int) -> int:
        gap_counts = Counter(
            gap - length * (i == bin_index) for i, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    for length, bin_index, offset in zip(
        lengths, *pack_sum_of_squares(lengths, 12), strict=True
    ):
        candidate_bins = [i for i, gap in enumerate(gaps) if gap >= length]
        if candidate_bins:
            costs = {i: (compute_cost(i, length), gaps[i]) for i in candidate_bins}
            assert costs[bin_index] == min(costs.values())
        else:
            assert bin_index == len(gaps)
            gaps.append(12)
        assert offset == 12 - gaps[bin_index]
        gaps[bin_index] -= length


def test_equal_length_items_use_minimum_number_of_bins():
    assert len(set(pack_sum_of_squares([100] * 3000, 2048)[0])) == 150


def test_packs_edge_case_rows_losslessly_regardless_of_partitioning(spark, vocabulary):
    rows = [
        (None, "no id"),
        (0, None),
        (1, ""),
        (2, "again"),
        (2, "again"),
        (2, "other"),
    ]
    rows += [
        (3, generate_text(20_000, 0)),
        *((n, " a" * n) for n in (62, 63, 64, 127, 128)),
    ]
    rows += [(200 + i, generate_text(i % 30, i)) for i in range(200)]
    documents_df = make_documents_df(spark, rows)
    packed_df = pack_documents(
        documents_df, vocabulary, capacity=64, group_bytes=50_000
    )
    pieces = collect_rows(packed_df)
    actual = [(*list(piece.values())[:4], zlib.crc32(piece["ids"])) for piece in pieces]
    assert Counter(actual) == expected_pieces(rows, 64)

    sequences = group_and_check_sequences(pieces, 64)
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 2
    assert {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(packed_df))
    } == {
        sequence_id: b"".join(piece["ids"] for piece in sequence_pieces)
        for sequence_id, sequence_pieces in sequences.items()
    }
    assert_same_rows(
        pack_documents(documents_df.repartition(5), vocabulary, 64, 50_000), pieces
    )


@pytest.mark.parametrize("group_bytes", [400, 2000])
def test_repacks_partially_filled_sequences_across_groups(
    spark, vocabulary, group_bytes
):
    rows = [(i, " a a a") for i in range(240)]
    pieces = collect_rows(
        pack_documents(make_documents_df(spark, rows), vocabulary, 64, group_bytes)
    )
    assert sorted(piece["doc_id"] for piece in pieces) == list(range(240))
    assert len(group_and_check_sequences(pieces, 64)) == 240 * 4 / 64


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert (
        assemble_sequences(
            pack_documents(make_documents_df(spark, []), vocabulary)
        ).count()
        == 0
    )


def test_query_packs_sample_documents_with_one_shuffle_and_minimal_padding(
    spark, sample_dir
):
    result_df = queries.packed_pieces(spark, sample_dir)
    assert get_physical_plan(result_df).count("Exchange") == 1
    pieces = collect_rows(result_df)
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = expected_pieces(zip(documents["doc_id"], documents["text"]), 2048)
    assert Counter(tuple(piece.values())[:5] for piece in pieces) == expected
    assert (
        len(group_and_check_sequences(pieces, 2048))
        <= 1.01 * sum(p["length"] for p in pieces) / 2048
    )
