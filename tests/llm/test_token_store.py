"""Tests for tokenization and token store round trips."""

import pickle
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col
from tokenizers import normalizers

from buyerlens.errors import StorageError
from buyerlens.llm import queries, tokenizing
from buyerlens.llm.token_store import read_token_store, write_token_store
from buyerlens.llm.tokenizing import Vocabulary
from tests.llm.corpus import make_documents_df, load_reference_tokenizer, generate_text
from tests.support import index_by_key, collect_rows, session_settings

FRAGMENTS = [*" \n\t\r\xa0\x85 　́.,'sa1Σé語!", "  ", " the", "'ll", "<|endoftext|>"]


def encode_to_token_ids(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    slices = vocabulary.encode(
        [pa.record_batch({"text": pa.array(texts, pa.string())})]
    )
    return [
        ids[start:end].tolist()
        for _, ids, offsets in slices
        for start, end in pairwise(offsets)
    ]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, "word_bpe_49k.json", end_id=1)


@pytest.fixture
def store(spark, vocabulary, tmp_path) -> Path:
    rows = [
        (i, f"{generate_text(25, i % 7)} {generate_text(3, i)}") for i in range(400)
    ]
    write_token_store(
        make_documents_df(spark, rows), vocabulary, str(tmp_path / "a store")
    )
    return tmp_path / "a store"


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name, monkeypatch):
    vocabulary = Vocabulary.load(spark, name, end_id=7)
    tokenizer = load_reference_tokenizer(name)
    assert vocabulary.by_word
    assert b"buyerlens" not in pickle.dumps(vocabulary.shared.value)
    monkeypatch.setattr(tokenizing, "_SLICE_BYTES", 20)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 150)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=8
        )
    )
    def assert_matches_reference(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
        ]
        assert encode_to_token_ids(vocabulary, texts) == expected

    assert_matches_reference()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_whitespace_before_added_token_is_not_split(spark, name):
    texts = [
        f"end{space}<|endoftext|> <b"
        for space in ("\n\n", " \n", "\n\n\n\n", "  ", " ")
    ]
    tokenizer = load_reference_tokenizer(name)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]
    assert (
        encode_to_token_ids(Vocabulary.load(spark, name, end_id=7), texts) == expected
    )


def test_context_dependent_tokenizer_encodes_full_text_with_32_bit_ids(spark, tmp_path):
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(str(tmp_path / "prefixing.json"))
    vocabulary = Vocabulary.load(
        spark, "prefixing.json", end_id=70_000, folder=str(tmp_path)
    )
    assert not vocabulary.by_word
    assert encode_to_token_ids(vocabulary, ["a b"]) == [
        tokenizer.encode("a b").ids + [70_000]
    ]


def test_edge_case_rows_round_trip_in_id_order_across_shards(
    spark, vocabulary, tmp_path
):
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, " \n"),
        (2, "again"),
        (2, "again"),
    ]
    rows += [
        (2, "other"),
        (3, "x" * 20_000),
        (4, generate_text(60_000, 0)),
        (5, "語 é \0"),
    ]
    rows += [(10 + 3 * i, generate_text(20, i)) for i in range(60)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            make_documents_df(spark, rows), vocabulary, str(tmp_path / "store")
        )
    assert len(list(tmp_path.glob("store/shards/*.zst"))) > 3

    tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in rows
    ]
    stored_df = read_token_store(spark, str(tmp_path / "store"))
    actual = sorted(collect_rows(stored_df), key=lambda row: row["start"])
    assert [row["doc_id"] for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in actual] == expected_ids
    assert [row["start"] for row in actual] == [0, *accumulate(map(len, expected_ids))][
        :-1
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_round_trip_with_too_little_data_to_train_dictionary(
    spark, vocabulary, tmp_path, rows
):
    write_token_store(
        make_documents_df(spark, rows), vocabulary, str(tmp_path / "store")
    )
    stored_rows = collect_rows(read_token_store(spark, str(tmp_path / "store")))
    assert [row["ids"] for row in stored_rows] == [b"\1\0\0\0"] * len(rows)


def test_long_documents_do_not_affect_dictionary_sample(spark, vocabulary, tmp_path):
    short_docs = [
        (i, f"{generate_text(60, i % 7)} {generate_text(3, i)}") for i in range(20)
    ]
    long_docs = [(i, "lengthy " * 1100) for i in range(20, 1000)]
    dictionaries = []
    for name, rows in {"alone": short_docs, "mixed": short_docs + long_docs}.items():
        path = tmp_path / name
        write_token_store(
            make_documents_df(spark, rows), vocabulary, str(path), sample_documents=20
        )
        dictionaries.append((path / "dictionary.zstd").read_bytes())
    assert dictionaries[0] == dictionaries[1] != b""


def test_short_document_is_stored_as_one_dictionary_compressed_frame(spark, store):
    (entry,) = pq.read_table(
        store / "index", filters=[("doc_id", "=", 123)]
    ).to_pylist()
    shard = (store / "shards" / f"{entry['shard']:07d}.zst").read_bytes()
    frame = shard[entry["byte_offset"] :][: entry["byte_size"]]
    dictionary = zstandard.ZstdCompressionDict((store / "dictionary.zstd").read_bytes())
    decompressed = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert len(frame) < len(zstandard.compress(decompressed)) / 2

    actual = index_by_key(
        read_token_store(spark, str(store), col("doc_id").isin(7, 123)), "doc_id"
    )
    assert sorted(actual) == [7, 123]
    assert (
        actual[123]["ids"] == np.frombuffer(decompressed, "<u2").astype("<u4").tobytes()
    )


def test_store_rejects_overwrite_and_detects_dictionary_mismatch(
    spark, vocabulary, store
):
    with pytest.raises(StorageError, match="exists already"):
        write_token_store(make_documents_df(spark, []), vocabulary, str(store))
    # Simulate corruption by zeroing the dictionary hash in the shard header.
    shard = next(store.glob("shards/*.zst"))
    shard.write_bytes(shard.read_bytes()[:8] + bytes(32) + shard.read_bytes()[40:])
    with pytest.raises(PythonException, match="another dictionary"):
        read_token_store(spark, str(store)).collect()


def test_stored_tokens_query_matches_reference_tokenizer(spark, sample_dir):
    actual = index_by_key(queries.stored_tokens(spark, sample_dir), "doc_id")
    start = 0
    documents = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    encodings = load_reference_tokenizer("word_bpe_49k.json").encode_batch(
        documents["text"], False, False
    )
    for doc_id, encoding in zip(documents["doc_id"], encodings, strict=True):
        ids = np.array(encoding.ids + [1], "<u4")
        row = actual.pop(doc_id)
        expected = (start, len(ids), zlib.crc32(ids))
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == expected
        start += len(ids)
    assert not actual
