"""Lookup joins: broadcast for small tables, salted for large ones."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from buyerlens.operators.joins import Lookup, join_null_safe
from buyerlens.sources.tables import create_small_table
from tests.support import assert_same_rows, get_physical_plan, session_settings


@pytest.fixture
def facts(spark):
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 10 > 0, col("id"))
    return spark.range(30_000).withColumn("key", join_key)


@pytest.fixture
def names(spark):
    rows = [(0, "hot"), (1, "cold"), (None, "unknown"), (-5, "unused")]
    return create_small_table(spark, rows, {"key": "bigint", "name": "string"})


def test_small_lookup_is_broadcast_without_shuffling_facts(facts, names):
    plan = get_physical_plan(Lookup.of(names).join(facts, ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, names, how):
    salted_df = Lookup.of(names).join(facts, ["key"], how)
    assert_same_rows(salted_df, join_null_safe(facts, names, ["key"], how))


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("all_copies", [False, True])
def test_salting_balances_skewed_key_across_partitions(spark, facts, names, all_copies):
    if all_copies:
        facts = facts.repartition(200).drop("id")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = Lookup.of(names).join(facts, ["key"], "left")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 1.2 * sum(partition_sizes) / 8
