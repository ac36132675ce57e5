"""Small synthetic test datasets that consist mostly of edge cases."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from buyerlens import schema
from tests.extract_files import (
    HEADER,
    to_csv_bytes,
    lines_to_records,
    to_workbook_bytes,
)
from tests.support import line

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
    "array<array<double>>": pa.list_(pa.list_(pa.float64())),
}

_CODES = [
    *["10001", "10002", "10003B", "20004", "30005", "A17"] * 5,
    *["POST", "DOT", "M", "BANK CHARGES", "PADS", "D", "CRUK"],
    *[" post ", "\tDOT", "POST ", " m", "BANK  CHARGES", "pads ", "４１７", "", None],
]
_DESCRIPTIONS = ["MUG", "MUG", "mug", "MUG ", 'TRAY 9", OVAL', "two\r\nlines"]
_DESCRIPTIONS += ["見本 😀", "L\\R", "", None]
_COUNTRIES = ["Brelland"] * 6 + [
    "brelland",
    " Brelland",
    "Émor",
    "ｚ",
    "😀",
    "",
    None,
    *"ABCDEF",
]


def make_arrow_table(rows: list[dict], types: dict[str, str]) -> pa.Table:
    """Build an Arrow table from row dictionaries and Spark type names."""
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in types.items()]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_edge_case_lines(
    seed: int, count: int, start_date: datetime = datetime(2024, 1, 20)
) -> list[dict]:
    """Generate invoice lines with nulls, duplicates and skew (one customer has a third of them)."""
    rng = random.Random(seed)
    lines = []
    for _ in range(count):
        customer_id = rng.choice(
            [1, rng.randint(2, 30 + seed), rng.randint(2, 30 + seed)]
        )
        order_no = rng.randint(0, 5)
        prefix = rng.choice([""] * 12 + ["C", "C", "c", " C"])
        quantity = rng.choice([1, 2, 3, 6, 12, 24, 1, 2, 0, -1, 900])
        offset = timedelta(
            days=order_no * (customer_id % 23), hours=rng.choice([0, 0, 0, 23])
        )
        row = line(
            invoice_no=f"{prefix}{customer_id // 2}-{order_no}",
            stock_code=rng.choice(_CODES),
            description=rng.choice(_DESCRIPTIONS),
            quantity=-quantity if prefix == "C" else quantity,
            invoice_date=start_date + offset,
            unit_price=rng.choice(
                [0.1, 0.85, 1.25, 2.95, 12.0, 0.001, 4.5, 7.0, 0.0, -3.0]
            ),
            customer_id=customer_id,
            country=rng.choice(_COUNTRIES),
        )
        row_with_nulls = {
            name: None if rng.random() < 0.04 else value for name, value in row.items()
        }
        lines += [row_with_nulls] * rng.choice([1] * 8 + [2, 5])
    rng.shuffle(lines)
    return lines


def make_special_case_customers() -> list[dict]:
    """Return invoice lines for customers that each exercise one business rule."""
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 500_000)
    return [
        line(customer_id=101, stock_code="POST"),
        line(customer_id=102, invoice_no="C1", quantity=-1),
        line(customer_id=103, invoice_date=None),
        line(customer_id=104, invoice_no=None, invoice_date=datetime(2024, 9, 30, 12)),
        line(customer_id=105, invoice_no=None),
        line(customer_id=105, invoice_date=None),
        line(customer_id=106, stock_code="DOT", invoice_no=None),
        line(customer_id=107, invoice_no="free", unit_price=0.0, quantity=None),
        line(customer_id=108, invoice_no="free", unit_price=-1.0),
        line(customer_id=108, invoice_no="free", unit_price=None),
        line(customer_id=109, quantity=3, unit_price=0.1),
        line(customer_id=109, invoice_no="C2", quantity=-1, unit_price=0.3),
        line(customer_id=110),
        line(customer_id=110, invoice_no="C3", quantity=-5, stock_code="DOT"),
        line(customer_id=110, invoice_no="C3", quantity=None, stock_code=None),
        line(customer_id=111, invoice_no="a", invoice_date=dst_gap_time),
        line(customer_id=111, invoice_no="B", invoice_date=dst_gap_time),
        line(
            customer_id=111, invoice_no="d", invoice_date=datetime(2024, 3, 11, 2, 45)
        ),
        line(customer_id=112, stock_code=None),
    ]


def make_edge_case_profiles(count: int = 150) -> list[dict]:
    """Generate profiles with long-tailed features and constant postage; a third are identical."""
    rng = random.Random(3)

    def generate_features() -> dict:
        scale = rng.lognormvariate(0, 1)
        has_returns = rng.random() < 0.3
        row = dict.fromkeys(
            ["last_purchase_date", "first_purchase_date"], datetime(2024, 6, 1)
        )
        for name in schema.NUMERIC_FEATURES:
            value = (
                scale
                * rng.lognormvariate(1, 0.5)
                * (has_returns or "return" not in name)
            )
            row[name] = (
                value if schema.FEATURE_TYPES[name] == "double" else round(value)
            )
        is_repeat = row["frequency"] > 1
        return row | {
            "recency": rng.randint(1, 300),
            "average_days_between_purchases": rng.uniform(0, 90) if is_repeat else None,
            "repeat_customer": int(is_repeat),
            "postage_spend": 0.0,
            "postage_invoice_share": 0.1,
            "has_postage": 1,
            "has_merchandise_return": int(has_returns),
        }

    shared_features = generate_features()
    return [
        (shared_features if n % 3 == 0 else generate_features()) | {"customer_id": n}
        for n in range(count)
    ]


def make_edge_case_requests(profiles: list[dict]) -> list[dict]:
    """Generate requests with invalid values, timestamp ties, duplicates and a hot customer key."""
    rng = random.Random(4)
    requests = []
    for request_id in range(200):
        request = {
            name: float(rng.choice(profiles)[name])
            for name in schema.CANDIDATE_FEATURES
        }
        for name in rng.sample(schema.CANDIDATE_FEATURES, rng.choice([0, 0, 1, 2])):
            request[name] = rng.choice(
                [None, math.nan, math.inf, -math.inf, -1.0, -7.0, -0.5]
            )
        request["request_id"] = request_id
        request["submitted_at"] = datetime(2025, 3, rng.randint(1, 3))
        request["customer_id"] = rng.choice([7, None, *rng.sample(range(100, 220), 4)])
        requests += [request] * rng.choice([1, 1, 1, 3])
    rng.shuffle(requests)
    return requests


def make_edge_case_history(profiles: list[dict]) -> list[dict]:
    """Generate segment history with degenerate runs.

    Covers a single cluster, only singleton clusters, a single customer, only customers without a
    profile, and gaps in customer IDs and cluster numbers.
    """
    rng = random.Random(5)
    frequency_clusters = {
        row["customer_id"]: min(3, row["frequency"] // 2) for row in profiles
    }
    runs = [
        dict.fromkeys(range(20), 0),
        dict.fromkeys(range(10, 30), 4),
        {1: 0, 2: 1, 4: 2},
        {4: 2},
        {900: 0, 901: 1},
        {0: 0, 3: 0, 6: 1, 9: 1},
        {
            customer_id: rng.choice([-1, 2, 70])
            for customer_id in frequency_clusters
            if rng.random() < 0.9
        },
        {**frequency_clusters, 5: 9, 902: 0},
    ]
    return [
        {
            "customer_id": customer_id,
            "run_date": date(2025, 2, day),
            "cluster_no": cluster,
            "segment_name": (
                f"Segment {cluster}" if day % 2 == 0 else f"segment {cluster} "
            ),
        }
        for day, run in enumerate(runs, start=1)
        for customer_id, cluster in run.items()
    ]


def make_package(
    version: str, features: tuple[str, ...] = schema.MODEL_FEATURES, **overrides
) -> dict:
    """Build a valid six-cluster model package with two identical centroids."""
    rng = random.Random(version)
    centroids = [[rng.gauss(0, 0.6) for _ in features] for _ in range(5)]
    preprocessing = {
        "model_feature_candidates": schema.CANDIDATE_FEATURES,
        "log_transform_features": schema.LOG_TRANSFORM_FEATURES,
        "final_model_features": features,
    }
    segment_names = {
        str(cluster_no): f"Segment {cluster_no}" for cluster_no in range(6)
    }
    return {
        "model_version": version,
        "feature_order": list(features),
        "scaler_mean": [rng.uniform(1, 2) for _ in features],
        "scaler_scale": [
            40.0 if "tenure" in name else rng.uniform(1, 2) for name in features
        ],
        "centroids": [*centroids, centroids[1]],
        "preprocessing_metadata": json.dumps(preprocessing),
        "model_metadata": json.dumps(
            {"model_features": features, "segment_names": segment_names}
        ),
    } | overrides


def make_edge_case_packages() -> list[dict]:
    """Return two valid model packages and several deliberately corrupted ones."""
    metadata = make_package("3")["model_metadata"]
    return [
        make_package("3"),
        make_package("2", schema.MODEL_FEATURES[::-1]),
        make_package("reordered", feature_order=list(schema.MODEL_FEATURES[::-1])),
        make_package("short scaler", scaler_scale=[1.0]),
        make_package("ragged", centroids=[[0.0] * 8, [0.0] * 7]),
        make_package("no centroids", centroids=[]),
        make_package(
            "null name", model_metadata=metadata.replace('"Segment 4"', "null")
        ),
        make_package("cut off", model_metadata=metadata[:-1]),
        make_package("trailing text", model_metadata=metadata + " oops"),
        make_package("single quotes", model_metadata=metadata.replace('"', "'")),
        make_package("no entries", model_metadata="{}", preprocessing_metadata=""),
    ]


def make_accepted_extracts() -> dict[int, list[dict]]:
    """Return the lines in each valid file from :func:`make_edge_case_files`, keyed by file ID."""
    lines = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in make_edge_case_lines(6, 400)
    ]
    return {
        **{file_id: lines[file_id::6] for file_id in range(6)},
        6: lines[0::6],
        7: [],
    }


def make_edge_case_files() -> list[dict]:
    """Return valid extract files in every layout, followed by deliberately corrupted ones."""
    extracts = make_accepted_extracts()
    valid_records = lines_to_records([line(customer_id=999)])
    files = [
        ("plain.csv", to_csv_bytes(lines_to_records(extracts[0]))),
        (
            "marked.CSV",
            to_csv_bytes(
                [[], *lines_to_records(extracts[1], HEADER[::-1]), []], "utf-8-sig"
            ),
        ),
        (
            "quoted.dat",
            to_csv_bytes(lines_to_records(extracts[2], ["Till", *HEADER]), quoting=1),
        ),
        ("book.xlsx", to_workbook_bytes(lines_to_records(extracts[3]))),
        (
            "book.XLS",
            to_workbook_bytes(
                [[], [""], *lines_to_records(extracts[4], HEADER[::-1])], shared=False
            ),
        ),
        ("book", to_workbook_bytes(lines_to_records(extracts[5], [*HEADER, "Till"]))),
        ("plain.csv", to_csv_bytes(lines_to_records(extracts[0]))),
        ("header only.csv", to_csv_bytes([HEADER])),
        ("empty.csv", b""),
        ("wide.csv", to_csv_bytes(valid_records, "utf-16")),
        ("open quote.csv", to_csv_bytes(valid_records) + b'1,2,"cut'),
        ("long record.csv", to_csv_bytes([*valid_records, [1] * 9])),
        ("cut.xlsx", to_workbook_bytes(valid_records)[:-40]),
        ("text.xlsx", to_csv_bytes(valid_records)),
        ("junk", bytes(range(256))),
        ("blank", to_workbook_bytes([])),
        (
            "misspelt.csv",
            to_csv_bytes(
                lines_to_records([line()], ["invoiceno", *HEADER[1:-1], "Country "])
            ),
        ),
        (
            "bad.csv",
            to_csv_bytes(
                lines_to_records([line(), line(quantity=" 1.5", invoice_date=45000)])
            ),
        ),
        (
            "bad.xlsx",
            to_workbook_bytes(
                lines_to_records([line(customer_id="walk-in", unit_price="1,5")])
            ),
        ),
    ]
    return [
        {"file_id": file_id, "file_name": name, "file_bytes": content}
        for file_id, (name, content) in enumerate(files)
    ]


def write_edge_case_folder(output_dir: Path) -> str:
    """Write each edge-case table as a multi-file Parquet dataset."""
    lines = make_edge_case_lines(1, 900) + make_special_case_customers()
    profiles = make_edge_case_profiles()
    late_lines = [
        line(customer_id=n, invoice_date=datetime(2023, 12, 24))
        for n in (101, 102, 103, 110)
    ]
    tables = {
        "invoice_lines": make_arrow_table(lines, schema.LINE_TYPES),
        "invoice_lines_next": make_arrow_table(
            make_edge_case_lines(9, 60, datetime(2024, 8, 1)) + lines[:30] + late_lines,
            schema.LINE_TYPES,
        ),
        "extract_files": make_arrow_table(make_edge_case_files(), schema.FILE_TYPES),
        "customer_profiles": make_arrow_table(profiles, schema.FEATURE_TYPES),
        "scoring_requests": make_arrow_table(
            make_edge_case_requests(profiles), schema.REQUEST_TYPES
        ),
        "segment_history": make_arrow_table(
            make_edge_case_history(profiles), schema.HISTORY_TYPES
        ),
        "model_packages": make_arrow_table(
            make_edge_case_packages(), schema.PACKAGE_TYPES
        ),
    }
    for name, table in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            rows = table.take(list(range(part, table.num_rows, 3)))
            pq.write_table(
                rows, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)
