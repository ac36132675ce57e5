"""Queries that run each operator with production settings on a full table in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
``<name>.parquet``. Tokenizer files are loaded from ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, greatest, length, regexp_extract, sha2

from buyerlens.llm import (
    decontamination,
    extraction,
    packing,
    quality,
    reputation,
    search,
    simhash,
    substrings,
    token_store,
    warc,
)
from buyerlens.llm.tokenizing import Vocabulary
from buyerlens.llm.urls import ALLOW, BLOCK, UrlRule, extract_path
from buyerlens.operators.joins import hot_keys, salted_join
from buyerlens.sources.folder import DataFolder
from buyerlens.sources.scratch import materialize, new_scratch_path

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(DataFolder(spark, data_dir).path(name))


def packing_vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the vocabulary used to pack training sequences."""
    return Vocabulary.load(spark, "byte_bpe_50k.json", end_id=0)


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the ``labels`` table, excluding the 20% holdout set."""
    train_labels = table(spark, data_dir, "labels").where(~_is_held_out())
    return quality.train_quality_model(
        table(spark, data_dir, "documents"), train_labels
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back and return per-document metadata."""
    path = new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.load(spark, "word_bpe_49k.json", end_id=1)
    token_store.write_token_store(table(spark, data_dir, "documents"), vocabulary, path)
    stored = token_store.read_token_store(spark, path)
    checksum = crc32("ids").alias("ids_crc32")
    return stored.select("doc_id", "start", "n_tokens", checksum, "byte_size")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its group at Hamming distance <= 3."""
    return simhash.near_duplicate_groups(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked by rule, falling back to host reputation.

    Labels are stored per document. A page whose path ends in a labelled document's id inherits
    that label, and counts as bad if it is toxic or low quality. All other pages are unlabelled.
    """
    pages = table(spark, data_dir, "pages")
    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    labels = (
        table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("is_bad"))
    )
    url_doc_id = regexp_extract(
        extract_path(col("url")), r"/([0-9]+)(\.\w+)?/?$", 1
    ).try_cast("bigint")
    urls_with_doc_id = pages.select("url", url_doc_id.alias("doc_id")).dropna()
    hot_doc_ids = hot_keys(urls_with_doc_id.groupBy("doc_id").count(), min_piece=100)
    labelled_urls = salted_join(urls_with_doc_id, labels, hot_doc_ids, "inner")
    return reputation.classify_urls(
        pages, reputation.fit_reputation(labelled_urls), URL_RULES
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return per-page metadata."""
    path = new_scratch_path(spark, "archives")
    warc.write_warc(table(spark, data_dir, "pages"), path)
    payload_columns = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha2("payload", 256),
    }
    records = materialize(
        warc.read_warc(spark, path).withColumns(payload_columns).drop("payload"), "warc"
    )
    resolved = warc.resolve_revisits(records, *payload_columns)
    return resolved.select("page_id", *payload_columns, "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with numbers and names changed."""
    documents, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    packed = packing.pack_documents(
        table(spark, data_dir, "documents"), packing_vocabulary(spark)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, removing site boilerplate."""
    return extraction.extract_main_text(table(spark, data_dir, "pages"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    model = quality_model(spark, data_dir)
    scored = quality.score_documents(table(spark, data_dir, "documents"), model)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantized inner product."""
    vectors = search.quantize(table(spark, data_dir, "embeddings"), scale=64)
    return search.top_k(vectors.where(col("vec_id") % 20 == 0), vectors, k=20)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return substrings.cut_repeated_passages(table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
