"""Compare exact quantiles and correlations with NumPy and pandas on numerical edge cases."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from buyerlens.operators.correlation import compute_correlations
from buyerlens.operators.quantiles import SORTABLE_ROWS, describe, exact_quantiles
from buyerlens.sources.tables import create_small_table
from tests.support import assert_same_rows, index_by_key, session_settings

FRACTIONS = {"least": 0.0, "low": 0.1, "middle": 0.5, "high": 0.995, "most": 1.0}
TYPES = {"group": "string", "value": "double"}


def make_edge_case_groups() -> dict:
    rng = np.random.default_rng(1)
    return {
        "both signs": rng.normal(size=500),
        "long tail": rng.lognormal(0, 9, size=500),
        "far from zero": 1e9 + rng.random(500),
        "nested clumps": 1 + 2.0 ** -rng.integers(8, 50, size=500),
        "mostly zero": np.where(rng.random(500) < 0.7, -0.0, rng.integers(0, 3, 500)),
        "extremes": np.array([-1e300, -5e-324, 0, 5e-324, 1e300]),
        "single": np.array([4.0]),
        None: np.array([1.0, 2.0]),
    }


@pytest.mark.parametrize("sortable_rows", [SORTABLE_ROWS, 3])
def test_quantiles_are_exact_regardless_of_bucket_splits(spark, sortable_rows):
    groups = make_edge_case_groups()
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, np.nan]
    ]
    values_df = create_small_table(
        spark, [*rows, ("nothing", None)], TYPES
    ).repartition(5)
    expected = [
        {"group": name}
        | {label: float(np.quantile(group_values, p)) for label, p in FRACTIONS.items()}
        for name, group_values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(values_df, ["group"], FRACTIONS, sortable_rows), expected, 1e-14
    )


def test_describe_with_few_or_no_values(spark):
    values_df = create_small_table(
        spark, [("none", None), ("one", 3.0), *[("same", 0.1)] * 7], TYPES
    )
    actual = index_by_key(describe(values_df.repartition(3), ["group"]), "group")
    assert list(actual["none"].values()) == ["none", 0, *[None] * 7]
    assert list(actual["one"].values()) == ["one", 1, 3.0, None, *[3.0] * 5]
    assert list(actual["same"].values()) == ["same", 7, 0.1, 0.0, *[0.1] * 5]
    assert describe(values_df.limit(0), ["group"]).count() == 0


def test_correlations_skip_nulls_pairwise_and_are_stable_with_large_offsets(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=400)
    pdf = pd.DataFrame(
        {
            "base": base,
            "offset": 1e9 + base + rng.normal(size=400),
            "holed": np.where(base > 0, rng.normal(size=400) - base, np.nan),
            "constant_where_holed_is_filled": np.where(base > 0, 0.1, base),
            "once": np.where(np.arange(400) == 7, 1.0, np.nan),
            "never": np.nan,
        }
    )
    df = spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(7)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}
    ):
        result_df = compute_correlations(df, {"raw": {name: col(name) for name in pdf}})
        actual = index_by_key(result_df, "feature_1", "feature_2")
    assert len(actual) == 36
    expected_matrix = (pdf - pdf.min()).corr()
    for (feature_1, feature_2), row in actual.items():
        assert row["pair_count"] == (pdf[feature_1] + pdf[feature_2]).count()
        expected_corr = expected_matrix.loc[feature_1, feature_2]
        assert row["correlation"] == (
            None if np.isnan(expected_corr) else pytest.approx(expected_corr, abs=1e-7)
        )
