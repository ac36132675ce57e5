"""Column names, types and feature sets shared by all jobs."""

from collections.abc import Mapping

CUSTOMER_ID = "customer_id"

LINE_TYPES = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_date": "timestamp_ntz",
    "unit_price": "double",
    "customer_id": "bigint",
    "country": "string",
}
LINE_COLUMNS = tuple(LINE_TYPES)

PURCHASE_TYPES = {
    **LINE_TYPES,
    "transaction_category": "string",
    "line_value": "double",
}

# Headers required in every raw extract, mapped to their invoice line columns.
EXTRACT_HEADERS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

# Schema of the customer feature table, in published column order.
FEATURE_TYPES = {
    "customer_id": "bigint",
    "last_purchase_date": "timestamp_ntz",
    "recency": "bigint",
    "frequency": "bigint",
    "monetary_value": "double",
    "average_order_value": "double",
    "unique_products": "bigint",
    "first_purchase_date": "timestamp_ntz",
    "customer_tenure_days": "bigint",
    "total_quantity": "bigint",
    "average_quantity_per_order": "double",
    "average_days_between_purchases": "double",
    "repeat_customer": "int",
    "postage_spend": "double",
    "postage_invoices": "bigint",
    "paid_invoices": "bigint",
    "postage_invoice_share": "double",
    "has_postage": "int",
    "return_invoices": "bigint",
    "return_value": "double",
    "merchandise_return_value": "double",
    "observed_merchandise_return_value_rate": "double",
    "has_merchandise_return": "int",
}
FEATURE_COLUMNS = tuple(FEATURE_TYPES)
NUMERIC_FEATURES = tuple(
    name
    for name, dtype in FEATURE_TYPES.items()
    if name != CUSTOMER_ID and dtype != "timestamp_ntz"
)

# The only nullable feature: the interval is undefined for a customer with a single invoice.
PURCHASE_INTERVAL = "average_days_between_purchases"
RETURN_RATE = "observed_merchandise_return_value_rate"

# Features considered for modelling.
CANDIDATE_FEATURES = (
    "recency",
    "frequency",
    "monetary_value",
    "average_order_value",
    "unique_products",
    "customer_tenure_days",
    "total_quantity",
    "average_quantity_per_order",
    "postage_spend",
    "postage_invoices",
    "postage_invoice_share",
    "return_invoices",
    "merchandise_return_value",
    "observed_merchandise_return_value_rate",
)

# Right-skewed candidates are log1p-transformed; the two bounded features are left as is.
LOG_TRANSFORM_FEATURES = tuple(
    name
    for name in CANDIDATE_FEATURES
    if name not in ("customer_tenure_days", "postage_invoice_share")
)

# Features selected for clustering, in the order used by the feature matrix and the centroids.
MODEL_FEATURES = (
    "recency",
    "frequency",
    "monetary_value",
    "unique_products",
    "customer_tenure_days",
    "average_quantity_per_order",
    "postage_invoice_share",
    "observed_merchandise_return_value_rate",
)
MATRIX_COLUMNS = (CUSTOMER_ID, *MODEL_FEATURES)

SEGMENT_TYPES = {"customer_id": "bigint", "cluster_no": "int", "segment_name": "string"}
SEGMENT_COLUMNS = tuple(SEGMENT_TYPES)

HISTORY_TYPES = {
    "customer_id": "bigint",
    "run_date": "date",
    "cluster_no": "int",
    "segment_name": "string",
}

REQUEST_TYPES = {
    "request_id": "bigint",
    "submitted_at": "timestamp_ntz",
    "customer_id": "bigint",
    **dict.fromkeys(CANDIDATE_FEATURES, "double"),
}

FILE_TYPES = {"file_id": "bigint", "file_name": "string", "file_bytes": "binary"}

PACKAGE_TYPES = {
    "model_version": "string",
    "feature_order": "array<string>",
    "scaler_mean": "array<double>",
    "scaler_scale": "array<double>",
    "centroids": "array<array<double>>",
    "preprocessing_metadata": "string",
    "model_metadata": "string",
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
