"""Tokenize text with a ``tokenizers`` vocabulary, caching each word's token ids per worker."""

import hashlib
import os
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from buyerlens.llm.batches import (
    to_list_array,
    get_string_buffers,
    lengths_to_offsets,
    split_text_batches,
)

# Operators return token ids as raw bytes of this dtype: ``np.frombuffer(ids, ID_TYPE)``.
ID_TYPE = "<u4"

_SLICE_BYTES = 4 << 20
_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_CALL = 512

# UTF-8 leading bytes that never start whitespace. The excluded bytes can start Unicode spaces.
_STARTS_WORD = np.arange(256) > 0x20
_STARTS_WORD[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

_PROBE_TEXTS = [
    "It's one of the  3.5 New York\n\ncafés, e.g. this.\nIs it ?   Yes \t no ",
    " in a, b",
]


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and the EOS id appended to each document."""

    shared: Broadcast
    sha256: str
    end_id: int
    narrow_type: str
    by_word: bool

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer JSON file from ``folder``, which defaults to ``TOKENIZER_DIR``.

        Only the driver needs the file. If word-level and full-text encoding disagree on the probe
        texts, tokenization is context-dependent and texts are encoded without splitting.
        """
        content = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
        encoder = _CachingEncoder(content, ID_TYPE, by_word=True)
        tokenizer = encoder.tokenizer
        added_probes = [
            f"a {token.content} b"
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        expected_ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in _PROBE_TEXTS + added_probes
        ]
        by_word = np.array_equal(
            encoder.encode(pa.array(_PROBE_TEXTS + added_probes))[0],
            np.concatenate(expected_ids),
        )
        id_type = (
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else ID_TYPE
        )
        broadcast = spark.sparkContext.broadcast({"definition": content})
        return cls(
            broadcast, hashlib.sha256(content).hexdigest(), end_id, id_type, by_word
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize ``text`` on an executor, yielding batch slices, flattened ids and row offsets.

        No special tokens are added, other than the EOS id after every text.
        """
        # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        worker_state = self.shared.value
        new_encoder = _CachingEncoder(
            worker_state["definition"], self.narrow_type, self.by_word
        )
        encoder = worker_state.setdefault("encoder", new_encoder)
        for batch in split_text_batches(batches, _SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            # Arrow would otherwise retain the hash tables' memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()
            yield batch, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )


class _CachingEncoder:
    """An encoder with a size-bounded word cache that calls the tokenizer only on cache misses."""

    def __init__(self, definition: bytes, id_type: str, by_word: bool) -> None:
        self._definition = definition
        self._id_type = id_type
        self._by_word = by_word
        self._forget()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _starts_word(self) -> np.ndarray:
        """Mask of bytes that can start a word, excluding the first byte of each added token.

        Whitespace before an added token is encoded as trailing whitespace, so it must not be split.
        """
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        mask = _STARTS_WORD.copy()
        mask[[token.content.encode()[0] for token in added_tokens]] = False
        return mask

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = self._split(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets].astype(
            np.int64
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        # It is cheaper to build the hash table on the small input and probe with the large cache.
        matches = pc.index_in(self._words, distinct_words)
        indices = np.full(len(distinct_words), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        chunk_starts = range(0, len(misses), _WORDS_PER_CALL)
        new_ids = [
            self._tokenize(misses.slice(start, _WORDS_PER_CALL))
            for start in chunk_starts
        ]
        words = pa.concat_arrays([self._words, misses])
        ids = pa.concat_arrays([self._ids, *new_ids])
        self._words, self._ids = words, ids
        return ids.take(indices)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words and return them with the index of each text's first word.

        A word includes its leading space or line feed, but not a trailing comma or full stop.
        """
        data, offsets = get_string_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
            is_boundary[spaces] = self._starts_word[data[spaces + 1]]
            is_boundary[offsets - 1] = False
            punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))
            is_boundary[punctuation] = _IS_LETTER[data[punctuation - 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
        return words, np.searchsorted(boundaries, offsets)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        encoding = self.tokenizer.encode(
            words.to_numpy(zero_copy_only=False).tolist(),
            is_pretokenized=True,
            add_special_tokens=False,
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(
            np.array(encoding.ids, self._id_type), lengths_to_offsets(lengths)
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = to_list_array(np.empty(0, self._id_type), lengths_to_offsets([]))
