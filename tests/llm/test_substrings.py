"""Tests for content-defined chunking and passage deduplication."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from buyerlens.llm import queries, substrings
from buyerlens.llm.characters import Characters
from buyerlens.llm.chunking import Chunker, gear_hashes, tokenize_words
from buyerlens.llm.rows import select_keyed_texts
from buyerlens.llm.substrings import cut_repeated_passages, drop_repeated_passages
from tests.llm.corpus import make_documents_df, generate_text, words
from tests.support import index_by_key, get_physical_plan, collect_rows


def brute_force_dedup(texts: dict[int, str], length: int = 50) -> dict[int, list[str]]:
    """Return each document's words, removing ``length``-word windows seen in earlier documents."""
    seen, deduped = set(), {}
    for doc_id in sorted(texts):
        tokens = texts[doc_id].split()
        windows = [
            hash(tuple(tokens[i : i + length])) for i in range(len(tokens) - length + 1)
        ]
        removed = {
            i + k
            for i, window in enumerate(windows)
            if window in seen
            for k in range(length)
        }
        deduped[doc_id] = [
            word for position, word in enumerate(tokens) if position not in removed
        ]
        seen.update(windows)
    return deduped


def collect_remaining_words(deduped_df) -> dict[int, list[str]]:
    return {row.doc_id: row.text.split() for row in deduped_df.collect()}


def test_rolling_gear_hash_resets_for_each_text():
    characters = Characters([generate_text(30, 1), "", generate_text(5, 2)])
    tokens = characters.tokens(characters.mapped(str.isalpha), fold_case=False)
    rolling_hash, expected = 0, []
    for position, word_hash in zip(tokens.places, tokens.hashes.tolist(), strict=True):
        rolling_hash = ((rolling_hash << 8 if position else 0) + word_hash) % (1 << 64)
        expected.append(rolling_hash)
    assert gear_hashes(tokens).tolist() == expected


def test_chunks_cover_text_and_insertion_only_changes_nearby_chunks():
    tokens = words(2000, 0)
    edited_text = "\n ".join([*tokens[:900], "new", *tokens[900:]])
    chunks = Chunker(16).chunks(tokenize_words([" ".join(tokens), edited_text]))
    before, after = (set(chunks.digests[chunks.rows == row]) for row in (0, 1))
    assert len(before ^ after) <= 8
    assert chunks.words.sum() == 4001
    assert chunks.words.max() <= 16
    assert 7 < chunks.words.mean() < 10
    assert len(Chunker(16).chunks(tokenize_words(["again " * 5000])).words) < 10


@settings(max_examples=300, deadline=None)
@given(st.integers(20, 60), st.integers(1, 30), st.integers())
def test_passage_anchor_is_position_independent(length, vocab_size, seed):
    rng = random.Random(seed)
    vocab = words(vocab_size, seed)
    passage = rng.choices(vocab, k=length)
    chunker = Chunker.for_passages(length)
    anchors = set()
    for before, after in [(0, 0), (1, 40), (40, 1), (40, 40)]:
        text = " ".join(
            rng.choices(vocab, k=before) + passage + rng.choices(vocab, k=after)
        )
        chunks = chunker.chunks(tokenize_words([text]))
        anchors.add(chunks.digests[chunks.firsts <= before + chunker.lead][-1])
    assert len(anchors) == 1


@pytest.mark.parametrize("min_words", [50, 20])
def test_removes_exact_span_of_duplicate_passages_at_any_offset(spark, min_words):
    rng, texts = random.Random(0), {}
    for passage_id in range(150):
        shared = words(
            min_words + rng.choice([-10, -1, 0, 0, 1, 70]), ("shared", passage_id)
        )
        for copy_id in range(3 if passage_id else 200):
            context = [
                words(rng.choice([0, 1, 40]), (passage_id, copy_id, side))
                for side in "ab"
            ]
            separator = rng.choice([" ", "\n"])
            texts[1000 * copy_id + passage_id] = separator.join(
                context[0] + shared + context[1]
            )
    actual = index_by_key(
        cut_repeated_passages(make_documents_df(spark, texts.items()), min_words),
        "doc_id",
    )
    assert {i: row["text"].split() for i, row in actual.items()} == brute_force_dedup(
        texts, min_words
    )
    for doc_id, row in actual.items():
        text = texts[doc_id]
        for span in reversed(row["removed_spans"]):
            text = text[: span["start"]] + text[span["end"] :]
        assert (row["text"], row["removed_chars"]) == (
            text,
            len(texts[doc_id]) - len(text),
        )


def test_detects_duplicate_passage_despite_earlier_partial_match(spark):
    texts = {}
    for i in range(100):
        passage = words(52, i)
        texts[i] = " ".join(passage[3 + i % 25 :][:20])
        for id_offset in (1000, 2000):
            texts[id_offset + i] = " ".join(
                [*words(9, id_offset + i), *passage, f"end{id_offset}"]
            )
    actual_df = cut_repeated_passages(make_documents_df(spark, texts.items()))
    assert collect_remaining_words(actual_df) == brute_force_dedup(texts)


def test_frequent_passage_avoids_per_window_join(spark):
    texts = {
        i: f"{generate_text(30, i)} {generate_text(70, -1)} end{i}"
        for i in range(2, 102)
    }
    documents_df = make_documents_df(spark, texts.items())
    ranges_df = substrings._find_repeated_ranges(select_keyed_texts(documents_df), 50)
    assert not re.search(r"Join .*window#", get_physical_plan(ranges_df))
    assert re.search(r"WindowGroupLimit .*Partial", get_physical_plan(ranges_df))
    assert ranges_df.count() <= 5 * len(texts)
    assert collect_remaining_words(
        cut_repeated_passages(documents_df)
    ) == brute_force_dedup(texts)


def test_short_matches_from_different_documents_are_not_merged(spark):
    tokens = words(120, 0)
    texts = {start: " ".join(tokens[start : start + 49]) for start in range(0, 80, 5)}
    texts[100] = " ".join(tokens)
    assert (
        collect_remaining_words(
            cut_repeated_passages(make_documents_df(spark, texts.items()))
        )[100]
        == tokens
    )


def test_matches_brute_force_on_mixed_excerpts_and_repeated_phrases(spark):
    rng, texts = random.Random(1), [words(200, 0)]
    for i in range(400):
        tokens = []
        for part in range(rng.randint(1, 5)):
            source = rng.choice(texts)
            excerpt = source[rng.randrange(len(source)) :][: rng.randint(30, 120)]
            repeats = words(rng.randint(1, 3), "stutter") * rng.randint(10, 60)
            tokens += rng.choice(
                [excerpt, excerpt, repeats, words(rng.randint(1, 60), (i, part))]
            )
        texts.append(tokens)
    rng.shuffle(texts)
    texts = dict(enumerate(map(" ".join, texts)))
    actual_df = cut_repeated_passages(make_documents_df(spark, texts.items()))
    assert collect_remaining_words(actual_df) == brute_force_dedup(texts)


def test_handles_edge_case_rows_without_broadcast(spark, nothing_is_small):
    shared = generate_text(60, 1)
    long_text = generate_text(150_000, 2)
    unique = generate_text(60, 3)
    unchanged = [
        (1, None),
        (2, ""),
        (3, f"{shared} {long_text}"),
        (None, shared),
        (4, f"{unique} {unique}"),
    ]
    unchanged += [(4, f"{unique} {unique}"), (6, "another text with the same id")]
    changed = [
        (5, f"é {long_text} ü"),
        (5, f"é {long_text} ü"),
        (6, f"{shared}\nend"),
        (7, f" {shared} "),
    ]
    documents_df = make_documents_df(spark, unchanged + changed).withColumn(
        "n_chars", lit(-1)
    )
    deduped_df = drop_repeated_passages(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    expected = [
        *((*row, -1) for row in unchanged),
        (5, "é ü", 3),
        (5, "é ü", 3),
        (6, "end", 3),
    ]
    actual = [
        (row["doc_id"], row["text"], row["n_chars"]) for row in collect_rows(deduped_df)
    ]
    assert Counter(actual) == Counter(expected)


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    texts = dict(
        queries.table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert collect_remaining_words(
        queries.deduplicated_passages(spark, sample_dir)
    ) == brute_force_dedup(texts)
