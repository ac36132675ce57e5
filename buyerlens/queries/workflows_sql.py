"""DuckDB equivalents of the :mod:`buyerlens.queries.workflows` queries expressible in SQL."""

from buyerlens.queries.features_sql import PREPARE_CLUSTERING_INPUT
from buyerlens.queries.shared_sql import (
    BOTH_DELIVERIES,
    LATEST_RUN,
    build_cleaning_ctes,
)
from buyerlens.schema import (
    FEATURE_COLUMNS,
    LINE_COLUMNS,
    MATRIX_COLUMNS,
    PURCHASE_TYPES,
    SEGMENT_COLUMNS,
)

_DATASETS = [
    ("transactions", "1", "invoice_lines", LINE_COLUMNS),
    ("transactions", "2", BOTH_DELIVERIES, LINE_COLUMNS),
    ("paid_purchases", "1", "paid", PURCHASE_TYPES),
    ("returns", "1", "returned", LINE_COLUMNS),
    ("customer_features", "1", "customer_profiles", FEATURE_COLUMNS),
    ("clustering_input", "1", f"({PREPARE_CLUSTERING_INPUT})", MATRIX_COLUMNS),
    ("customer_segments", "1", LATEST_RUN, SEGMENT_COLUMNS),
]

REGISTER_DATASETS = f"WITH {build_cleaning_ctes()}" + " UNION ALL ".join(f"""
    SELECT '{name}' AS dataset_name, '{version}' AS dataset_version, count(*) AS row_count,
        {len(columns)} AS column_count, count(DISTINCT customer_id) AS customers,
        {" + ".join(f"count(*) - count({column})" for column in columns)} AS null_cells
    FROM {table}""" for name, version, table, columns in _DATASETS)
