"""Helpers for building small DataFrames of synthetic documents and pages."""

import os
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from buyerlens.sources.tables import create_small_table

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéö"]

# Names that operators use for output or intermediate columns.
CLASHING_NAMES = """
    version row score predicted fingerprint component_id root key digest count start end piece
    length group shard ids host path rule verdict payload first item_id contaminated spans terms
    weights rank _salt _pieces _right_doc_id
""".split()


def load_reference_tokenizer(name: str) -> Tokenizer:
    """Load a tokenizer directly with the ``tokenizers`` library."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def words(count: int, seed: object) -> list[str]:
    """Generate synthetic words deterministically from ``seed``."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(count: int, seed: object) -> str:
    """Generate a string of ``count`` space-separated synthetic words."""
    return " ".join(words(count, seed))


def make_documents_df(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) rows with clashing columns added."""
    return add_clashing_columns(
        create_small_table(spark, rows, {"doc_id": "bigint", "text": "string"})
    )


def make_pages_df(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (page_id, url, html) rows with clashing columns added."""
    types = {"page_id": "bigint", "url": "string", "html": "string"}
    return add_clashing_columns(create_small_table(spark, rows, types))


def add_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with clashing or dotted names that operators must tolerate, then repartition."""
    extra_columns = {
        name: lit("extra") for name in CLASHING_NAMES if name not in df.columns
    }
    return df.withColumns(
        extra_columns | {"a.map": create_map(lit("a"), lit(1))}
    ).repartition(3)
