"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the full output of the previous stage, and the data directory
containing the labels and benchmark. All stages but the last preserve the input schema. Null text is
treated as empty, extra columns pass through regardless of name, and empty input produces empty
output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from buyerlens.llm import (
    decontamination,
    packing,
    quality,
    queries,
    simhash,
    substrings,
)
from buyerlens.session import build_session
from buyerlens.sources.scratch import materialize_step


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``."""
    return quality.drop_low_quality(docs, queries.quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest ID per SimHash group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words seen in an earlier document, and drop documents left empty."""
    return substrings.drop_repeated_passages(docs, min_words=50)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, including variants with different parameters."""
    return decontamination.drop_contaminated(
        docs, queries.table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with token IDs and position in a 2,048-token sequence."""
    return packing.pack_documents(
        docs, queries.packing_vocabulary(spark), capacity=2048
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline, and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.data)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
