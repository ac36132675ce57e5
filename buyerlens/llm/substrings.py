"""Removing passages that an earlier document has, found by their content-defined chunks.

Every window of ``min_words`` words has an anchor: a chunk inside it that is cut alike wherever the
window stands. A chunk's context is the stretch of text that its windows cover. Three rounds of
deduplication by digest follow, each on what the one before could not decide:

1. Chunks. Most are in one document only, and clear their windows. Of a shared chunk with the same
   context everywhere, all contexts but the earliest document's are repeats.
2. Contexts, for the shared chunks that have several. Again the later ones are repeats.
3. Single windows, of each such context once. These find where a passage ends, to the word.

So the result is that of comparing all windows, for about one shuffled digest per eleven words.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    get,
    inline,
    isnotnull,
    length,
    lit,
    rank,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from buyerlens.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    parent_indices_and_positions,
    split_text_batches,
)
from buyerlens.llm.characters import SLICE_BYTES, hash_spans
from buyerlens.llm.chunking import Chunker, tokenize_words
from buyerlens.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_keyed_rows,
    select_keyed_texts,
    sanitize_text,
)
from buyerlens.operators.joins import Lookup, hot_keys, salted_join
from buyerlens.sources.scratch import materialize

_CHUNK_LIST_TYPES = {
    "digest": "bigint",
    "context": "bigint",
    "first": "int",
    "words": "int",
}
# A stretch of a document is so many ``words`` from the ``first`` on.
_WORD_RANGE_COLUMNS = [*ROW_KEY, "first", "words"]
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_EDIT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})

_MIN_PASSAGE_WORDS = 20
_MIN_HOT_KEY_ROWS = 1000
_WORD_PATTERN = re.compile(r"\S+")


def cut_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Per document: ``doc_id``, the remaining ``text``, ``removed_chars`` and ``removed_spans``.

    A word goes if, and only if, it lies in a passage of at least ``min_words`` words that a
    document with a smaller id has. So a passage's first occurrence stays. Case and punctuation must
    agree, but not white space. A span counts code points of the original text from 0, and includes
    the white space after its words.

    A document's repetitions of itself stay, also across rows with one id. Rows without id, null
    texts and empty texts come back unchanged, and repeated rows are all cut alike.
    """
    spans = coalesce("edit.spans", array())
    removed = aggregate(
        spans, lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]
    )
    return _with_edits(documents, min_words).select(
        "doc_id",
        coalesce("edit.text", "row.text").alias("text"),
        removed.alias("removed_chars"),
        spans.alias("removed_spans"),
    )


def drop_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """The documents, with all their columns, after :func:`cut_repeated_passages`.

    Those that lose every word are dropped. Where a text changes, ``n_chars`` follows, if present.
    """
    edited = _with_edits(documents, min_words)
    changed = col("row").withField("text", col("edit.text"))
    if kind := dict(documents.dtypes).get("n_chars"):
        changed = changed.withField("n_chars", length("edit.text").cast(kind))
    is_whole = col("edit").isNull()
    kept = edited.where(is_whole | col("edit.text").rlike(r"(?U)\S"))
    return kept.select(when(is_whole, col("row")).otherwise(changed).alias("r")).select(
        "r.*"
    )


def _with_edits(documents: DataFrame, min_words: int) -> DataFrame:
    """Keyed rows with an ``edit``, which is null where nothing goes."""
    if min_words < _MIN_PASSAGE_WORDS:
        raise ValueError(f"min_words must be at least {_MIN_PASSAGE_WORDS}")
    texts = select_keyed_texts(documents).where(isnotnull("doc_id"))
    passages = Lookup.of(_merge_ranges(_find_repeated_ranges(texts, min_words)))

    @arrow_udf(from_arrow_type(_EDIT_TYPE))
    def edit(texts: pa.Array, bounds: pa.Array) -> pa.Array:
        rows = zip(texts, bounds, strict=True)
        return pa.array(
            [_remove_spans(text.as_py(), own.as_py()) for text, own in rows], _EDIT_TYPE
        )

    # Only texts with repeats go to Python, and only once however often the result is used.
    touched = when(col("bounds").isNotNull(), sanitize_text("row.text"))
    planned = passages.join(select_keyed_rows(documents), ROW_KEY, "left")
    return planned.withColumn("edit", edit.asNondeterministic()(touched, "bounds"))


def _find_repeated_ranges(texts: DataFrame, min_words: int) -> DataFrame:
    """Stretches that hold, between them, just the windows that an earlier document has."""
    lists = ", ".join(
        f"{name} array<{kind}>" for name, kind in _CHUNK_LIST_TYPES.items()
    )
    cut = texts.mapInArrow(
        partial(_build_chunk_lists, min_words), f"{ROW_KEY_SCHEMA}, {lists}"
    )
    chunks = materialize(cut, "chunks").select(
        *ROW_KEY, inline(arrays_zip(*_CHUNK_LIST_TYPES))
    )
    varies = (F.min("context") < F.max("context")).alias("varies")
    shared = materialize(
        _join_earliest_document(chunks, "digest", "inner", varies).drop("digest"),
        "shared",
    )

    varying = shared.where("varies").select(*_WORD_RANGE_COLUMNS, "context")
    contexts = materialize(
        _join_earliest_document(varying, "context", "left").drop("context"), "contexts"
    )

    is_later = coalesce(col("doc_id") > col("owner"), lit(False))
    rounds = shared.where(~col("varies")), contexts
    first, second = (
        rows.where(is_later).select(_WORD_RANGE_COLUMNS) for rows in rounds
    )
    return first.union(second).union(
        _find_duplicate_windows(texts, contexts.where(~is_later), min_words)
    )


def _join_earliest_document(
    rows: DataFrame, key: str, how: str, *measures: Column
) -> DataFrame:
    """Join the rows to the keys that several documents hold, whose smallest id is the ``owner``."""
    ids = F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")
    holders = rows.groupBy(key).agg(*ids, count("*").alias("count"), *measures)
    shared = materialize(
        holders.where(col("owner") < col("last")).drop("last"), "owners"
    )
    hot = hot_keys(shared.select(key, "count"), _MIN_HOT_KEY_ROWS)
    return salted_join(rows, shared.drop("count"), hot, how)


def _find_duplicate_windows(
    texts: DataFrame, stretches: DataFrame, min_words: int
) -> DataFrame:
    """The runs of windows inside the stretches that an earlier document has, each as a stretch.

    Only a window's earliest holder hears back, and every other window is a repeat. So the copies of
    a common window are never joined, and each task shuffles those of one document at most.
    """
    own = collect_set(struct("first", "words")).alias("stretches")
    listed = Lookup.of(stretches.groupBy(*ROW_KEY).agg(own))
    schema = f"{ROW_KEY_SCHEMA}, first int, window bigint"
    windows = listed.join(texts, ROW_KEY).mapInArrow(
        partial(_compute_window_digests, min_words), schema
    )
    originals = (
        windows.withColumn(
            "rank", rank().over(Window.partitionBy("window").orderBy("doc_id"))
        )
        .where(col("rank") == 1)
        .groupBy(*ROW_KEY)
        .agg(collect_set("first").alias("originals"))
    )

    def firsts_in(stretch: Column) -> Column:
        return sequence(
            stretch["first"], stretch["first"] + stretch["words"] - min_words
        )

    firsts = flatten(transform("stretches", firsts_in))
    later = sort_array(array_except(firsts, coalesce("originals", array())))
    judged = listed.rows.join(originals, ROW_KEY, "left").select(
        *ROW_KEY, later.alias("later")
    )
    return judged.select(*ROW_KEY, inline(_windows_to_ranges(col("later"), min_words)))


def _windows_to_ranges(firsts: Column, min_words: int) -> Column:
    """From the sorted first words of windows to the stretches that consecutive ones cover."""
    starts = F.filter(
        firsts, lambda first, at: ~get(firsts, at - 1).eqNullSafe(first - 1)
    )
    lasts = F.filter(
        firsts, lambda first, at: ~get(firsts, at + 1).eqNullSafe(first + 1)
    )

    def stretch(start: Column, last: Column) -> Column:
        return struct(start.alias("first"), (last - start + min_words).alias("words"))

    return zip_with(starts, lasts, stretch)


def _merge_ranges(repeats: DataFrame) -> DataFrame:
    """Per document, the ``bounds`` of its passages in words: a start, an end, a start and so on.

    No stretch lies inside another, so in order each needs comparing with its neighbours only.
    """
    stretch = struct("first", (col("first") + col("words")).alias("end"))
    listed = repeats.groupBy(*ROW_KEY).agg(
        sort_array(collect_set(stretch)).alias("all")
    )

    def is_gap_before(number: Column) -> Column:
        is_gap = get("all", number - 1)["end"] < get("all", number)["first"]
        return coalesce(is_gap, lit(True))

    starts = F.filter("all.first", lambda _, number: is_gap_before(number))
    ends = F.filter("all.end", lambda _, number: is_gap_before(number + 1))
    return listed.select(*ROW_KEY, sort_array(concat(starts, ends)).alias("bounds"))


def _build_chunk_lists(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Per document, its anchors: their digests, and those and the stretches of their contexts."""
    chunker = Chunker.for_passages(min_words)
    for batch in split_text_batches(batches, SLICE_BYTES):
        words, every_row = tokenize_words(batch["text"].to_pylist()), np.arange(
            len(batch) + 1
        )
        chunks = chunker.chunks(words)
        origins = np.searchsorted(words.rows, every_row)
        reach = chunks.firsts - chunker.lead
        first = np.maximum(reach, 0)
        end = np.minimum(
            reach + chunks.words + min_words - 1, np.diff(origins)[chunks.rows]
        )
        anchors = end - first >= min_words
        rows, first, end = chunks.rows[anchors], first[anchors], end[anchors]
        contexts = hash_spans(words.hashes, origins[rows] + first, origins[rows] + end)
        values = [
            chunks.digests[anchors],
            contexts.view("i8"),
            *np.int32([first, end - first]),
        ]
        lists = [
            to_list_array(part, np.searchsorted(rows, every_row)) for part in values
        ]
        yield pa.record_batch(
            [*batch.select(ROW_KEY).columns, *lists], [*ROW_KEY, *_CHUNK_LIST_TYPES]
        )


def _compute_window_digests(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, SLICE_BYTES):
        words = tokenize_words(batch["text"].to_pylist())
        firsts, lengths = (
            field.to_numpy() for field in batch["stretches"].flatten().flatten()
        )
        stretches, steps = parent_indices_and_positions(
            lengths_to_offsets(lengths - min_words + 1)
        )
        rows = pc.list_parent_indices(batch["stretches"]).to_numpy()[stretches]
        first = firsts[stretches] + steps
        starts = np.searchsorted(words.rows, rows) + first
        digests = hash_spans(words.hashes, starts, starts + min_words)
        keys = {name: batch[name].take(rows) for name in ROW_KEY}
        yield pa.record_batch(
            keys | {"first": first.astype("i4"), "window": digests.view("i8")}
        )


def _remove_spans(text: str | None, bounds: list[int] | None) -> dict | None:
    if not bounds:
        return None
    starts = [*map(re.Match.start, _WORD_PATTERN.finditer(text)), len(text)]
    cuts = [0, *(starts[place] for place in bounds), len(text)]
    return {
        "text": "".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)),
        "spans": [
            {"start": a, "end": b}
            for a, b in zip(cuts[1:-1:2], cuts[2::2], strict=True)
        ],
    }
