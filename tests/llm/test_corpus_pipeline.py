"""End-to-end tests for the corpus pipeline on sample and synthetic documents."""

from collections import Counter

import numpy as np

import corpus_pipeline
from buyerlens.llm import queries
from buyerlens.sources.scratch import materialize
from tests.llm.corpus import make_documents_df, load_reference_tokenizer, generate_text
from tests.support import collect_rows


def test_each_stage_removes_only_targeted_content(spark, sample_dir):
    benchmark_text = queries.table(spark, sample_dir, "benchmark").first().text
    passage = generate_text(70, "passage")
    long_text = generate_text(30_000, "long")
    rows = [
        (1, long_text),
        (1, long_text),
        (2, f"{generate_text(200, 2)} {passage}"),
        (None, generate_text(80, "no id")),
    ]
    rows += [
        (10, "BUY!! NOW!! " * 50),
        (11, f"{long_text} more"),
        (12, f"{passage} {generate_text(300, 12)}"),
    ]
    rows += [(13, f"{generate_text(100, 13)} {benchmark_text}"), (20, None), (21, "")]
    docs = input_df = make_documents_df(spark, rows)
    remaining_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir), name)
        assert docs.dtypes == input_df.dtypes
        remaining_ids.append(
            Counter(row.doc_id for row in docs.where("text != ''").collect())
        )
    expected = [[1, 1, 11, 13], [1, 13], [1, 13], [1]]
    assert remaining_ids == [Counter([None, 2, 12, *ids]) for ids in expected]

    chunks = collect_rows(corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir))
    (token_ids,) = [
        np.frombuffer(chunk["ids"], "<u4") for chunk in chunks if chunk["doc_id"] == 12
    ]
    assert load_reference_tokenizer("byte_bpe_50k.json").decode(
        token_ids[:-1].tolist()
    ) == generate_text(300, 12)


def test_empty_input_returns_no_rows(spark, sample_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents_df(spark, []), sample_dir).collect() == []


def test_run_keeps_most_high_quality_documents_and_drops_low_quality_and_duplicates(
    spark, sample_dir
):
    packed_ids = corpus_pipeline.run(spark, sample_dir).select("doc_id").distinct()
    documents, labels = (
        queries.table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    assert (
        documents.join(packed_ids, "doc_id").select("text").distinct().count()
        == packed_ids.count()
    )
    counts_before, counts_after = (
        Counter(row.quality for row in df.collect())
        for df in (labels, labels.join(packed_ids, "doc_id"))
    )
    assert counts_after[1] > 0.8 * counts_before[1]
    assert counts_after[0] < 0.05 * counts_before[0]
