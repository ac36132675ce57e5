"""Join a large, possibly skewed table to a lookup whose size is not known in advance."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from buyerlens.functions.numeric import null_to_zero
from buyerlens.sources.scratch import materialize, materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.buyerlens.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# A key is hot if it has more than 1 / _SHARES of all rows, and it is split into salt buckets of
# about that size. There are therefore always fewer than _SHARES hot keys.
_SHARES = 10_000
_ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class Lookup:
    """A materialized table with few rows per key, and an upper bound on its in-memory size."""

    rows: DataFrame
    size_in_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize the DataFrame and estimate its size."""
        rows, metrics = materialize_with_metrics(
            df, "lookup", size=estimate_size_bytes(df)
        )
        return cls(rows, metrics["size"])

    @classmethod
    def of_numbers(cls, materialized_df: DataFrame, row_count: int) -> "Lookup":
        """Create a lookup from a materialized, all-numeric table with a known row count."""
        return cls(materialized_df, row_count * _fixed_row_bytes(materialized_df))

    def where(self, condition: Column) -> "Lookup":
        """Filter the lookup, keeping its original size estimate."""
        return replace(self, rows=self.rows.where(condition))

    def join(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``facts`` to the lookup: inner, left, left_semi or left_anti. Null keys match.

        A small lookup is broadcast to avoid shuffling the facts. A large one uses a salted shuffle
        join that spreads each hot key across tasks. Finding the hot keys takes an extra pass over
        the facts, unless ``sizes`` provides the row count per key.
        """
        if self._is_small():
            return join_null_safe(facts, broadcast(self.rows), keys, how)
        hot_keys_df = hot_keys(facts.groupBy(*keys).count() if sizes is None else sizes)
        return salted_join(facts, self.rows, hot_keys_df, how)

    def _is_small(self) -> bool:
        limit = self.rows.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None)
        return self.size_in_bytes <= int(limit or DEFAULT_BROADCAST_LIMIT)


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the DataFrame's size in a hash table, in bytes."""
    sizes = [_variable_bytes(col(field.name), field.dataType) for field in df.schema]
    return null_to_zero(F.sum(sum(sizes, lit(_fixed_row_bytes(df)))))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def semi_join(facts: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the facts with a match in ``keys_df``, using all of its columns as the join key."""
    return Lookup.of(keys_df.distinct()).join(facts, keys_df.columns, "left_semi")


def hot_keys(sizes: DataFrame, min_piece: int = 1) -> DataFrame:
    """Find hot keys and their salt bucket counts (``_pieces``) from each key's row ``count``.

    The result always has fewer than 10,000 rows, so it is safe to broadcast.
    """
    rows_per_bucket = sizes.agg(F.sum("count")).scalar() / _SHARES
    num_buckets = ceil(col("count") / greatest(rows_per_bucket, lit(min_piece)))
    hot_keys_df = sizes.withColumn("_pieces", num_buckets).where(col("_pieces") > 1)
    return materialize(hot_keys_df.drop("count"), "hot-keys")


def with_salt_bucket_count(df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    """Add the salt bucket count ``_pieces`` from :func:`hot_keys`, or 1 for all other keys."""
    return join_null_safe(
        df, broadcast(hot_keys_df), hot_keys_df.columns[:-1], "left"
    ).fillna({"_pieces": 1})


def salted_join(
    facts: DataFrame, lookup: DataFrame, hot_keys_df: DataFrame, how: str
) -> DataFrame:
    """Shuffle join on the key columns of :func:`hot_keys`, salting hot keys across tasks."""
    # Hash the row's content and input partition ID, so that even duplicate rows are spread out and
    # a retried task assigns each row the same salt.
    hashable_columns = [
        name
        for name, dtype in facts.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = pmod(xxhash64(*hashable_columns, spark_partition_id()), "_pieces")
    is_hot = col("_pieces") > 1
    salted_facts = with_salt_bucket_count(facts, hot_keys_df).withColumn(
        "_salt", when(is_hot, salt).otherwise(0)
    )
    all_salts = explode(sequence(lit(0), col("_pieces") - 1))
    replicated_lookup = with_salt_bucket_count(lookup, hot_keys_df).withColumn(
        "_salt", all_salts
    )
    join_keys = [*hot_keys_df.columns[:-1], "_salt"]
    return join_null_safe(
        salted_facts.drop("_pieces"), replicated_lookup.drop("_pieces"), join_keys, how
    ).drop("_salt")


def _fixed_row_bytes(df: DataFrame) -> int:
    return _ROW_OVERHEAD_BYTES + 8 * len(df.columns)


def _variable_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's variable-length size, excluding the fixed eight bytes per field."""
    size = zero = lit(0).cast("bigint")
    if isinstance(dtype, StringType | BinaryType):
        size = octet_length(value).cast("bigint")
    elif isinstance(dtype, ArrayType):
        size = aggregate(
            value, zero, lambda acc, x: acc + 8 + _variable_bytes(x, dtype.elementType)
        )
    elif isinstance(dtype, StructType):
        size = sum(
            (8 + _variable_bytes(value[f.name], f.dataType) for f in dtype), zero
        )
    return null_to_zero(size)
