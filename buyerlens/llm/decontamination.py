"""Benchmark contamination detection, including items with changed numbers, names or units.

Documents and items are converted to templates (see :mod:`buyerlens.llm.templates`), whose token
windows are joined on their hash. Matches with the same offset between item and document form an
alignment, which counts only if it fills the item's slots consistently. A size-bounded Bloom filter
drops nearly all corpus windows before the join, with no false negatives.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    every,
    explode,
    expr,
    flatten,
    get,
    least,
    lit,
    nullif,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from buyerlens.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    parent_indices_and_positions,
    split_text_batches,
)
from buyerlens.llm.characters import SLICE_BYTES
from buyerlens.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_keyed_texts,
    sanitize_text,
    drop_rows_by_key,
)
from buyerlens.llm.templates import LITERAL, NAME, Template, build_templates
from buyerlens.operators.joins import Lookup
from buyerlens.sources.scratch import materialize

WINDOW_TOKENS = 8
# Windows with fewer literal (non-placeholder) tokens would match unrelated text and are widened.
MIN_LITERALS = 5

_WINDOW_SCHEMA = (
    "hash bigint, view int, width int, place bigint, tokens bigint, "
    "slots array<bigint>, names array<bigint>"
)
_FILTER_BITS_PER_WINDOW = 4096
_MAX_FILTER_BITS = 1 << 28


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_tokens: int = 13,
    min_share: float = 0.8,
) -> DataFrame:
    """Return each document's ``doc_id``, a ``contaminated`` flag and details of its best match.

    A document is contaminated if consistent alignments cover ``min_tokens`` tokens of a benchmark
    item (``item_id``, ``text``), or ``min_share`` of a shorter item. An alignment is consistent if
    values that are equal in the item are equal in the document, and distinct names stay distinct.
    A contiguous verbatim match of that length always counts. ``item_id`` is the item with the most
    ``matched_tokens`` (the smallest on ties), and ``changed_slots`` is the number of its values
    that the document replaces. Clean documents have a null ``item_id`` and zero counts.

    Where an item is dense with numbers, units or names, its windows are widened until they contain
    five literal tokens. An item with only one to four literal tokens must match as a whole template.

    Null and empty texts are clean, and every row gets a result regardless of its ID. Items with
    fewer than five tokens, including null items, never match, as they could occur by chance.
    """
    keys = select_keyed_texts(documents).select(ROW_KEY)
    contaminated = _find_contaminated_rows(documents, benchmark, min_tokens, min_share)
    return contaminated.join(keys, ROW_KEY, "left").select(
        "doc_id",
        col("matched_tokens").isNotNull().alias("contaminated"),
        "item_id",
        *[
            coalesce(name, lit(0)).alias(name)
            for name in ("matched_tokens", "changed_slots")
        ],
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_tokens: int = 13,
    min_share: float = 0.8,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    return drop_rows_by_key(
        documents, _find_contaminated_rows(documents, benchmark, min_tokens, min_share)
    )


def _find_contaminated_rows(
    documents: DataFrame, benchmark: DataFrame, min_tokens: int, min_share: float
) -> Lookup:
    """Return the row key and best-matching item of each contaminated row."""
    threshold = ceil(least(lit(min_tokens), col("tokens") * min_share)).cast("int")
    run_starts = F.filter(
        "places", lambda pos, i: get("places", i + threshold - 1) == pos + threshold - 1
    )
    is_verbatim = (col("view") == LITERAL) & (size(run_starts) > 0)
    is_variant = (size("places") >= threshold) & ~col("is_contradicted")
    sort_key = struct((-size("places")).alias("lack"), "changed_slots", "item_id")
    valid_matches = _compute_coverage(
        _find_matching_windows(documents, benchmark)
    ).where(is_verbatim | is_variant)
    aggregated = valid_matches.groupBy(*ROW_KEY).agg(F.min(sort_key).alias("best"))
    best_matches = aggregated.select(*ROW_KEY, "best.*")
    return Lookup.of(best_matches.withColumn("matched_tokens", -col("lack")))


def _compute_coverage(matches: DataFrame) -> DataFrame:
    """Compute the item positions covered by consistent alignments, per document, item and view.

    The positions are returned in ``places``. ``is_contradicted`` is true if a view with more
    placeholders has an inconsistent alignment. Each group belongs to a single document, so its
    size is bounded by that document's length.
    """
    pair_keys = [*ROW_KEY, "item_id", "item_version", "tokens"]
    bindings = zip_with(
        "slots", "found_slots", lambda expected, actual: xxhash64(expected, actual)
    )
    changed = zip_with(
        "slots", "found_slots", lambda expected, actual: nullif(expected, actual)
    )
    has_unique_bindings = size(_collect_distinct_elements(bindings)) == size(
        _collect_distinct_elements("slots")
    )
    has_distinct_names = size(_collect_distinct_elements("found_names")) == size(
        _collect_distinct_elements("names")
    )
    alignments = (
        matches.repartition(*ROW_KEY)
        .groupBy(*pair_keys, "view", col("found_place") - col("place"))
        .agg(
            _collect_distinct_elements(
                sequence("place", col("place") + col("width") - 1)
            ).alias("places"),
            _collect_distinct_elements(array_compact(changed)).alias("changed"),
            (has_unique_bindings & has_distinct_names).alias("is_consistent"),
        )
    )
    is_consistent = col("is_consistent")
    coverage = alignments.groupBy(*pair_keys, "view").agg(
        sort_array(
            _collect_distinct_elements(when(is_consistent, col("places")))
        ).alias("places"),
        size(_collect_distinct_elements(when(is_consistent, col("changed")))).alias(
            "changed_slots"
        ),
        every(is_consistent).alias("is_consistent"),
    )
    max_inconsistent_view = F.max(when(~is_consistent, col("view"))).over(
        Window.partitionBy(*pair_keys)
    )
    return coverage.withColumn(
        "is_contradicted", coalesce(max_inconsistent_view > col("view"), lit(False))
    )


def _collect_distinct_elements(arrays: Column | str) -> Column:
    """Aggregate: collect the distinct elements of all arrays in the group."""
    return array_distinct(flatten(collect_list(arrays)))


def _find_matching_windows(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Join item windows to the position, slots and names of document windows with the same hash."""
    items = benchmark.groupBy(sanitize_text("text").alias("text")).agg(
        F.min(col("item_id").cast("bigint")).alias("item_id")
    )
    index = Lookup.of(
        items.withColumn("item_version", F.hash("text")).mapInArrow(
            _extract_item_windows,
            f"item_id bigint, item_version int, {_WINDOW_SCHEMA}, lead bigint",
        )
    )
    item_hashes = index.rows.select(
        struct("view", "width").alias("shape"),
        explode(array_compact(array("hash", "lead"))).alias("hash"),
    )
    num_windows, shapes = item_hashes.agg(count("*"), collect_set("shape")).first()
    bits = documents.sparkSession.sparkContext.broadcast(
        _build_bit_filter(item_hashes, num_windows)
    )
    candidates = select_keyed_texts(documents).mapInArrow(
        partial(_extract_document_windows, bits, shapes),
        f"{ROW_KEY_SCHEMA}, {_WINDOW_SCHEMA}",
    )
    doc_columns = [
        col(name).alias(f"found_{name}") for name in ("place", "slots", "names")
    ]
    return index.join(
        materialize(candidates.select(*ROW_KEY, "hash", *doc_columns), "windows"),
        ["hash"],
    )


def _build_bit_filter(index: DataFrame, num_windows: int) -> np.ndarray:
    """Build a power-of-two bitmap of at most 32 MiB, indexed by the leading bits of each hash."""
    target_bits = min(max(num_windows, 1) * _FILTER_BITS_PER_WINDOW, _MAX_FILTER_BITS)
    address_bits = target_bits.bit_length() - 1
    addresses = index.select(
        shiftrightunsigned("hash", 64 - address_bits).alias("address")
    )
    words = addresses.groupBy(shiftright("address", 6))
    indices, values = (
        words.agg(bit_or(expr("shiftleft(1L, int(address))"))).toArrow().columns
    )
    bits = np.zeros(1 << (address_bits - 6), "<i8")
    bits[indices.to_numpy()] = values.to_numpy()
    return bits.view(np.uint8)


def _probe_bit_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes whose bit is set in the filter."""
    address = (hashes >> (64 - (8 * len(bits) - 1).bit_length())).view(np.int64)
    return np.flatnonzero(
        (bits.take(address >> 3) >> (address.astype(np.uint8) & 7)) & 1
    )


def _extract_item_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the token windows of each benchmark item.

    Widened windows also get a ``lead``: the bitwise-inverted hash of their standard-width prefix.
    """
    for batch in split_text_batches(batches, SLICE_BYTES):
        for template in build_templates(batch["text"].to_pylist()):
            starts, ends = _select_informative_windows(template)
            prefix_ends = np.minimum(starts + WINDOW_TOKENS, ends)
            prefix_hashes = ~template.hashes(starts, prefix_ends).view(np.int64)
            windows = _build_window_batch(
                batch, template, starts, ends, template.hashes(starts, ends)
            )
            yield windows.append_column(
                "lead", pa.array(prefix_hashes, mask=prefix_ends == ends)
            )


def _select_informative_windows(template: Template) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the windows to index, which together cover each item."""
    item_starts, item_ends = np.searchsorted(
        template.rows, [template.rows, template.rows + 1]
    )
    starts = np.arange(len(item_starts))
    ends = starts + np.clip(item_ends - item_starts, MIN_LITERALS, WINDOW_TOKENS)
    starts, ends, item_starts, item_ends = np.stack(
        [starts, ends, item_starts, item_ends]
    )[:, ends <= item_ends]

    cum_literals = lengths_to_offsets(template.types == LITERAL)
    # The interior of a long run of placeholders is covered by the widened windows at its edges.
    is_needed = (
        (cum_literals[ends] > cum_literals[starts])
        | (starts == item_starts)
        | (ends == item_ends)
    )
    # Widen in each direction separately so that a partial copy is covered up to both ends.
    wide_ends = np.maximum(
        ends, np.searchsorted(cum_literals, cum_literals[starts] + MIN_LITERALS)
    )
    wide_starts = np.minimum(
        starts,
        np.searchsorted(cum_literals, cum_literals[ends] - MIN_LITERALS, "right") - 1,
    )
    literal_counts = cum_literals[item_ends] - cum_literals[item_starts]
    windows = [
        np.stack([starts, wide_ends])[:, is_needed & (wide_ends <= item_ends)],
        np.stack([wide_starts, ends])[:, is_needed & (wide_starts >= item_starts)],
        np.stack([item_starts, item_ends])[
            :, (literal_counts > 0) & (literal_counts < MIN_LITERALS)
        ],
    ]
    return tuple(np.unique(np.hstack(windows), axis=1))


def _extract_document_windows(
    bits: Broadcast,
    shapes: Sequence[tuple[int, int]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, SLICE_BYTES):
        for template in build_templates(batch["text"].to_pylist()):
            widths = {width for view, width in shapes if view == template.view}
            for starts, width, hashes in _iter_candidate_windows(
                bits.value, template, widths
            ):
                if len(starts):
                    yield _build_window_batch(
                        batch, template, starts, starts + width, hashes
                    )


def _iter_candidate_windows(
    bits: np.ndarray, template: Template, widths: set[int]
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Yield the start offsets, width and hashes of the windows that pass the filter.

    Widened windows are probed only where their prefix hash passes.
    """
    extended_widths = {width for width in widths if width > WINDOW_TOKENS}
    for width, hashes in template.windows(
        {min(width, WINDOW_TOKENS) for width in widths}
    ):
        if width in widths:
            starts = _probe_bit_filter(bits, hashes)
            yield starts, width, hashes[starts]
        if (
            extended_widths
            and width == WINDOW_TOKENS
            and len(prefix_hits := _probe_bit_filter(bits, ~hashes))
        ):
            for extended_width in extended_widths:
                starts = prefix_hits[prefix_hits + extended_width <= len(template.rows)]
                extended_hashes = template.hashes(starts, starts + extended_width)
                hits = _probe_bit_filter(bits, extended_hashes)
                yield starts[hits], extended_width, extended_hashes[hits]


def _build_window_batch(
    batch: pa.RecordBatch,
    template: Template,
    starts: np.ndarray,
    ends: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per window with its text's key columns, dropping windows that span texts."""
    in_bounds = template.rows[starts] == template.rows[ends - 1]
    starts, widths, hashes = (
        starts[in_bounds],
        (ends - starts)[in_bounds],
        hashes[in_bounds],
    )
    window_indices, positions = parent_indices_and_positions(
        offsets := lengths_to_offsets(widths)
    )
    rows = template.rows[starts]
    token_indices = starts[window_indices] + positions
    text_starts, text_ends = np.searchsorted(template.rows, [rows, rows + 1])

    def collect_values(mask: np.ndarray) -> pa.Array:
        values = template.values[token_indices[mask]].view(np.int64)
        return to_list_array(values, lengths_to_offsets(mask)[offsets])

    return pa.record_batch(
        {
            **{
                name: batch[name].take(rows)
                for name in batch.schema.names
                if name != "text"
            },
            "hash": hashes.view(np.int64),
            "view": np.full(len(starts), template.view, np.int32),
            "width": widths.astype(np.int32),
            "place": starts - text_starts,
            "tokens": text_ends - text_starts,
            "slots": collect_values(template.types[token_indices] != LITERAL),
            "names": collect_values(template.types[token_indices] == NAME),
        }
    )
