"""Pack documents into fixed-length training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006) counts open
sequences by remaining capacity and places each piece to minimise the sum of the squared counts.
This keeps a variety of gap sizes available, so most gaps end up filled exactly.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
)

from buyerlens.llm.batches import (
    to_binary_array,
    split_ranges_by_size,
    get_string_buffers,
    lengths_to_offsets,
    parent_indices_and_positions,
)
from buyerlens.llm.rows import ROW_KEY, ROW_KEY_SCHEMA, select_keyed_texts
from buyerlens.llm.tokenizing import ID_TYPE, Vocabulary

_PIECE_SCHEMA = f"{ROW_KEY_SCHEMA}, piece int, start bigint, length bigint, ids binary"
_PACKED_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)
_TOKENS_PER_BATCH = 1 << 20
# Fan-in for repacking: N groups merge their leftovers, each giving at most 1/N of its sequences.
_POOLED_GROUPS = 32


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    group_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize each document's ``text`` and assign its pieces to positions in sequences.

    Only documents longer than ``capacity`` tokens, including the end token, are split. The first
    piece holds the remainder and the others are full. Returns one row per piece: ``doc_id``,
    ``piece`` (zero-based), ``start`` in the document, ``length``, ``sequence_id``, ``offset`` in
    the sequence (contiguous from 0), and ``ids`` as little-endian unsigned 32-bit integers.

    Pieces are hash-partitioned into groups of about ``group_bytes`` of text, one per task. The
    least filled sequences of several groups are then merged into a group of no greater size and
    repacked, until one group remains. Only those pieces are shuffled more than once, and the
    result does not depend on input partitioning or order.

    A null or empty text yields one piece containing the end token. Rows with null or duplicate ids
    are packed normally. Pieces of equal length are placed in document id order.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    texts = select_keyed_texts(documents)
    pieces = texts.mapInArrow(
        partial(_encode_and_split, vocabulary, capacity), _PIECE_SCHEMA
    )
    # Add a fixed per-row overhead, since even empty documents use memory.
    row_bytes = coalesce(octet_length("text"), lit(0)) + 64
    total_bytes = documents.agg(F.sum(row_bytes)).first()[0] or 1
    num_groups = math.ceil(total_bytes / group_bytes)
    pieces = pieces.withColumn("group", pmod(F.hash(*ROW_KEY, "piece"), num_groups))
    packed_dfs, earlier_groups = [], 0
    while True:
        partitioned = pieces.repartitionById(num_groups, "group")
        pack_partition = partial(
            _pack_group,
            vocabulary.narrow_type,
            capacity,
            earlier_groups,
            num_groups == 1,
        )
        packed_dfs.append(partitioned.mapInArrow(pack_partition, _PACKED_SCHEMA))
        if num_groups == 1:
            return reduce(DataFrame.union, packed_dfs)
        # Reuse the shuffle output to avoid materializing all the packed token ids.
        leftovers = partitioned.mapInArrow(
            partial(_select_leftover_pieces, capacity), partitioned.schema
        )
        earlier_groups = earlier_groups + num_groups
        num_groups = math.ceil(num_groups / _POOLED_GROUPS)
        pieces = leftovers.withColumn("group", pmod("group", num_groups))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's token ``ids`` and its pieces' ``doc_ids`` and ``lengths``, in order."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order and return each item's bin and offset within it.

    Ties go to the smallest gap. A new bin is opened only when the item fits no existing bin. If
    opening one were always an option, many equal-length items would waste nearly a third of the
    capacity.
    """
    gap_counts = np.zeros(capacity, np.int64)
    bins_by_gap = defaultdict(list)
    bins, offsets, num_bins = [], [], 0
    for length in lengths:
        gaps = np.flatnonzero(gap_counts[length:]) + length
        if len(gaps):
            # Placement decrements this gap's count and, unless the bin fills, increments a smaller gap's.
            cost_deltas = (1 - 2 * gap_counts[gaps]) + (
                2 * gap_counts[gaps - length] + (gaps > length)
            )
            gap = int(gaps[cost_deltas.argmin()])
            gap_counts[gap] -= 1
            bin_id = bins_by_gap[gap].pop()
        else:
            gap = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        if gap > length:
            gap_counts[gap - length] += 1
            bins_by_gap[gap - length].append(bin_id)
        bins.append(bin_id)
        offsets.append(capacity - gap)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def _encode_and_split(
    vocabulary: Vocabulary, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, token_ids, offsets in vocabulary.encode(batches):
        token_counts = np.diff(offsets)
        piece_counts = -(-token_counts // capacity)
        row_indices, piece_indices = parent_indices_and_positions(
            lengths_to_offsets(piece_counts)
        )
        end = (
            token_counts[row_indices]
            - (piece_counts[row_indices] - 1 - piece_indices) * capacity
        )
        start = np.maximum(end - capacity, 0)
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_indices) for name in ROW_KEY},
                "piece": piece_indices.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": to_binary_array(token_ids, lengths_to_offsets(end - start)),
            }
        )


def _assign_bins(pieces: pa.RecordBatch, capacity: int) -> tuple[np.ndarray, ...]:
    """Pack pieces longest first. Return sort indices, and lengths, bins and offsets in that order."""
    sort_keys = [
        ("length", "descending"),
        *((key, "ascending") for key in [*ROW_KEY, "piece"]),
    ]
    order = pc.sort_indices(pieces, sort_keys).to_numpy()
    lengths = pieces["length"].to_numpy()[order]
    return order, lengths, *pack_sum_of_squares(lengths.tolist(), capacity)


def _is_in_underfilled_bin(
    lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> np.ndarray:
    """Return a mask of the pieces in the least filled bins, which the next round repacks."""
    bin_loads = np.bincount(bins, lengths)
    least_filled_bins = np.argsort(bin_loads, kind="stable")[
        : math.ceil(len(bin_loads) / _POOLED_GROUPS)
    ]
    return np.isin(bins, least_filled_bins[bin_loads[least_filled_bins] < capacity])


def _select_leftover_pieces(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    pieces = pa.concat_batches([first_batch, *batches])
    order, lengths, bins, _ = _assign_bins(pieces, capacity)
    if len(leftover_indices := order[_is_in_underfilled_bin(lengths, bins, capacity)]):
        yield pieces.take(leftover_indices)


def _pack_group(
    id_type: str,
    capacity: int,
    earlier_groups: int,
    is_last: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    group_id = earlier_groups + first_batch["group"][0].as_py()
    pieces = pa.concat_batches([first_batch, *batches])
    order, lengths, bins, offsets = _assign_bins(pieces, capacity)
    output_indices = np.flatnonzero(
        is_last | ~_is_in_underfilled_bin(lengths, bins, capacity)
    )
    indices_by_sequence = output_indices[
        np.argsort(bins[output_indices], kind="stable")
    ]
    for start, end in split_ranges_by_size(
        lengths[indices_by_sequence], _TOKENS_PER_BATCH
    ):
        batch_indices = indices_by_sequence[start:end]
        batch = pieces.take(order[batch_indices])
        token_ids = get_string_buffers(batch["ids"])[0].view(id_type).astype(ID_TYPE)
        yield pa.record_batch(
            {
                **{
                    name: batch[name] for name in ("doc_id", "piece", "start", "length")
                },
                "sequence_id": (group_id << 32) + bins[batch_indices],
                "offset": offsets[batch_indices],
                "ids": to_binary_array(
                    token_ids, lengths_to_offsets(lengths[batch_indices])
                ),
            }
        )
