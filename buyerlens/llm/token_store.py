"""Store token ids in binary shards, compressing each document with a shared dictionary.

Store directory layout:

    store.json        id dtype, EOS id, and the SHA-256 of the dictionary and of the tokenizer
    dictionary.zstd   the Zstandard dictionary, trained on serialised id arrays
    shards/*.zst      a header with the dictionary's hash, then one frame per document, by doc_id
    index/            Parquet, per document: its shard, byte offset, byte size and token offset
    starts/           Parquet, per shard: the number of tokens in all earlier shards

Random access to a document takes one seek and one small frame read. The shared dictionary keeps
compression effective for short documents.
"""

import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id, xxhash64

from buyerlens.errors import StorageError
from buyerlens.llm.batches import (
    to_binary_array,
    split_ranges_by_size,
    lengths_to_offsets,
)
from buyerlens.llm.files import create_file, open_file
from buyerlens.llm.rows import sanitize_text, downsample_by_hash
from buyerlens.llm.tokenizing import ID_TYPE, Vocabulary
from buyerlens.sources.storage import Location

_INDEX_SCHEMA = (
    "doc_id bigint, shard int, byte_offset bigint, byte_size bigint, "
    "start_in_shard bigint, n_tokens bigint"
)
_INDEX_COLUMNS = [field.split()[0] for field in _INDEX_SCHEMA.split(",")]

# Magic number of a Zstandard skippable frame, so standard tools can decompress a whole shard.
_SKIPPABLE_FRAME = 0x184D2A50
# Train the dictionary on short documents, since they benefit from it the most.
_MAX_SAMPLE_TEXT_BYTES = 8192
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 10
_TOKENS_PER_READ = 1 << 20


def write_token_store(
    documents: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    sample_documents: int = 1000,
    dictionary_bytes: int = 112 << 10,
    level: int = 3,
) -> None:
    """Tokenize the ``text`` of every document and write the store to the new directory ``path``.

    The dictionary is trained on at most ``sample_documents`` short documents, sampled by id hash.
    It is empty if the sample is too small to train on. Each shuffle partition produces one shard.
    ``store.json`` is written last and serves as the completion marker.

    Null or empty text is stored as just the EOS id. Null ids sort first, and rows with duplicate
    ids are all stored, ordered by text. Empty input produces a store with no shards.
    """
    store = Location(documents.sparkSession, path).qualified()
    if store.exists():
        raise StorageError(f"{store.path} exists already")
    texts_df = documents.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    dictionary = _train_dictionary(
        texts_df, vocabulary, sample_documents, dictionary_bytes, level
    )
    (store / "dictionary.zstd").write_bytes(dictionary)

    shards = _ShardFiles(f"{store.path}/shards", dictionary, vocabulary.narrow_type)
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    sharded_df = sorted_df.withColumn("shard", spark_partition_id())
    index_df = sharded_df.mapInArrow(
        partial(shards.write, vocabulary, level), _INDEX_SCHEMA
    )
    index_df.write.parquet(f"{store.path}/index")

    sizes_df = (
        _read_index(store).groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    )
    # An unpartitioned window is safe here: it has at most one row per shuffle partition.
    start = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    sizes_df.select("shard", start.alias("shard_start")).write.parquet(
        f"{store.path}/starts"
    )
    (store / "store.json").write_json(
        {
            "id_type": vocabulary.narrow_type,
            "end_id": vocabulary.end_id,
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "tokenizer_sha256": vocabulary.sha256,
        }
    )


def read_token_store(
    spark: SparkSession, path: str, where: Column | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, and ``byte_size`` is their size on disk.
    ``where`` is a predicate on ``doc_id`` or ``n_tokens``. It is pushed down to the index, so only
    matching frames are read. A dictionary mismatch or a corrupt frame raises an error.
    """
    store = Location(spark, path).qualified()
    if not (store / "store.json").exists():
        raise StorageError(f"{store.path} is not a complete token store")
    metadata = (store / "store.json").read_json()
    dictionary = (store / "dictionary.zstd").read_bytes()
    if hashlib.sha256(dictionary).hexdigest() != metadata["dictionary_sha256"]:
        raise StorageError(f"{store.path} was written with another dictionary")
    index_df = _read_index(store) if where is None else _read_index(store).where(where)
    starts_df = spark.read.schema("shard int, shard_start bigint").parquet(
        f"{store.path}/starts"
    )
    start = col("shard_start") + col("start_in_shard")
    entries_df = index_df.join(starts_df, "shard").withColumn("start", start)
    return entries_df.sortWithinPartitions("shard", "byte_offset").mapInArrow(
        _ShardFiles(f"{store.path}/shards", dictionary, metadata["id_type"]).read,
        "doc_id bigint, start bigint, n_tokens bigint, byte_size bigint, ids binary",
    )


@dataclass(frozen=True)
class _ShardFiles:
    """Executor-side reader and writer for a store's shard files."""

    folder: str
    dictionary: bytes
    id_type: str

    def write(
        self, vocabulary: Vocabulary, level: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(self.dictionary), write_checksum=True
        )
        with create_file(self._file(first_batch["shard"][0].as_py())) as stream:
            byte_offset, token_offset = stream.write(self._header()), 0
            for batch, ids, offsets in vocabulary.encode(chain([first_batch], batches)):
                sizes = [
                    stream.write(compressor.compress(ids[a:b]))
                    for a, b in pairwise(offsets)
                ]
                frame_offsets = byte_offset + lengths_to_offsets(sizes)
                entries = [
                    frame_offsets[:-1],
                    sizes,
                    token_offset + offsets[:-1],
                    np.diff(offsets),
                ]
                yield pa.record_batch(
                    [batch["doc_id"], batch["shard"], *entries], _INDEX_COLUMNS
                )
                byte_offset, token_offset = (
                    frame_offsets[-1],
                    token_offset + offsets[-1],
                )

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        for entries in chain.from_iterable(map(_group_contiguous_entries, batches)):
            frame_offsets = lengths_to_offsets(entries["byte_size"].to_numpy())
            shard_path = self._file(entries["shard"][0].as_py())
            with open_file(shard_path) as stream:
                if stream.read(len(header := self._header())) != header:
                    raise StorageError(
                        f"{shard_path} was written with another dictionary"
                    )
                frames = stream.read_at(
                    frame_offsets[-1], entries["byte_offset"][0].as_py()
                )
            raw = b"".join(
                decompressor.decompress(frames[a:b]) for a, b in pairwise(frame_offsets)
            )
            ids = np.frombuffer(raw, self.id_type).astype(ID_TYPE)
            offsets = lengths_to_offsets(entries["n_tokens"].to_numpy())
            if len(ids) != offsets[-1]:
                raise StorageError(f"{shard_path} does not match the index")
            doc_metadata = entries.select(["doc_id", "start", "n_tokens", "byte_size"])
            yield doc_metadata.append_column("ids", to_binary_array(ids, offsets))

    def _file(self, shard: int) -> str:
        return f"{self.folder}/{shard:07d}.zst"

    def _header(self) -> bytes:
        digest = hashlib.sha256(self.dictionary).digest()
        return struct.pack("<II", _SKIPPABLE_FRAME, len(digest)) + digest


def _group_contiguous_entries(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield runs of index entries with contiguous frames, so each run takes a single read."""
    shard, offset, size = (
        index[name].to_numpy() for name in ("shard", "byte_offset", "byte_size")
    )
    gaps = np.flatnonzero((np.diff(shard) != 0) | (np.diff(offset) != size[:-1])) + 1
    for run_start, run_end in pairwise([0, *gaps, len(index)]):
        run = index.slice(run_start, run_end - run_start)
        for start, end in split_ranges_by_size(
            run["n_tokens"].to_numpy(), _TOKENS_PER_READ
        ):
            yield run.slice(start, end - start)


def _read_index(store: Location) -> DataFrame:
    return store.spark.read.schema(_INDEX_SCHEMA).parquet(f"{store.path}/index")


def _train_dictionary(
    texts_df: DataFrame, vocabulary: Vocabulary, documents: int, size: int, level: int
) -> bytes:
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = vocabulary.encode(batches)
        samples = [
            ids[a:b].tobytes()
            for _, ids, offsets in encoded
            for a, b in pairwise(offsets)
        ]
        dict_size = min(
            size, sum(map(len, samples)) // _SAMPLE_BYTES_PER_DICTIONARY_BYTE
        )
        try:
            dictionary = zstandard.train_dictionary(
                dict_size, samples, k=256, d=6, level=level
            )
        except zstandard.ZstdError:
            return
        yield pa.record_batch({"dictionary": [dictionary.as_bytes()]})

    short_texts_df = downsample_by_hash(
        texts_df.where(octet_length("text") <= _MAX_SAMPLE_TEXT_BYTES), 4 * documents
    )
    sample_df = short_texts_df.orderBy(xxhash64("doc_id")).limit(documents)
    rows = sample_df.mapInArrow(train, "dictionary binary").collect()
    return bytes(rows[0]["dictionary"]) if rows else b""
