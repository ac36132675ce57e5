"""End-to-end tests for the CLI commands, invoked as a scheduler would run them."""

import json
import shutil

import pytest

from buyerlens.cli import main
from buyerlens.commands import COMMANDS
from buyerlens.operators.segments import get_latest_run
from buyerlens.queries import (
    all_queries,
    cleaning_sql,
    deliveries_sql,
    streams_sql,
    transactions_sql,
)
from buyerlens.sources.folder import DataFolder
from buyerlens.sources.packages import load_registered_model, save_model
from tests.awkward_data import make_accepted_extracts, make_edge_case_files
from tests.extract_files import write_files
from tests.support import assert_same_rows, collect_rows, run_sql


@pytest.fixture
def run(spark, tmp_path, capsys, awkward_dir):
    """Provide a CLI runner that returns the JSON report, or stderr for an expected failure.

    A leading ``~`` in an argument expands to ``tmp_path`` and a leading ``@`` to ``awkward_dir``.
    """

    def run_command(command: str, status: int = 0):
        path_aliases = {"~": str(tmp_path), "@": awkward_dir}
        argv = [path_aliases.get(arg[0], arg[0]) + arg[1:] for arg in command.split()]
        assert main(argv) == status
        captured = capsys.readouterr()
        return captured.err if status else json.loads(captured.out)

    return run_command


@pytest.fixture
def raw_files(tmp_path):
    write_files(tmp_path / "raw", make_edge_case_files())


@pytest.fixture
def saved_model(spark, tmp_path, awkward_dir):
    model = load_registered_model(DataFolder(spark, awkward_dir).model_packages(), "3")
    save_model(spark, model, str(tmp_path / "model"))


@pytest.mark.parametrize("command", COMMANDS)
def test_command_help_lists_options(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "--" in capsys.readouterr().out


def test_queries_are_listed_and_run_by_name(spark, run, capsys, tmp_path, awkward_dir):
    assert main(["list-queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )

    assert run("query --name top_countries --data @ --output ~/top") == {"rows": 10}
    expected = run_sql(transactions_sql.TOP_COUNTRIES, awkward_dir)
    assert_same_rows(spark.read.parquet(str(tmp_path / "top")), expected)
    assert "no query 'top'" in run(
        "query --name top --data @ --output ~/none", status=1
    )


def test_query_parameters_are_applied_and_validated(run):
    preview_cmd = "preview --name stock_code_audit --data @ --parameters"
    assert {
        row["stock_code"] for row in run(f"{preview_cmd} stock_code=DOT")["rows"]
    } == {"DOT"}
    assert "are ['stock_code']" in run(f"{preview_cmd} code=DOT", status=1)


def test_land_accepts_table_of_files(run):
    output_args = "--output ~/records --unreadable-output ~/unreadable"
    report = run(
        f"land --files @/extract_files.parquet --file-format workbook {output_args}"
    )
    assert report["unreadable_files"] == 2


def test_preview_sorts_nulls_last(run, awkward_dir):
    order_by = "ORDER BY row_count DESC, stock_code NULLS LAST, description DESC NULLS LAST LIMIT 25"
    expected = run_sql(
        f"FROM ({cleaning_sql.ZERO_PRICE_PRODUCTS}) {order_by}", awkward_dir
    )
    preview_cmd = "preview --name zero_price_products --data @ --rows 25 --order-by"
    assert run(f"{preview_cmd} row_count:desc stock_code description:desc")[
        "rows"
    ] == collect_rows(expected)
    assert "`price`" in run(f"{preview_cmd} price", status=1)


@pytest.mark.usefixtures("raw_files")
def test_scoring_uses_model_registered_by_training(run):
    common_args = "--files ~/raw --registry ~/registry --model-version"
    training = run(f"run-training {common_args} 5 --output ~/a --clusters 3")[
        "training"
    ]
    scoring = run(f"run-scoring {common_args} 5 --output ~/b")["scoring"]
    assert len(scoring["customers_by_segment"]) == 3
    assert scoring.items() <= training.items()

    audit = run(
        "preview --name feature_table_audit --data ~/a --order-by customer_count:desc"
    )
    assert audit["rows"][0]["customer_count"] == training["customers"]
    assert run("query --name top_countries --data ~/b --output ~/top") == {"rows": 10}

    assert "has no" in run(f"run-scoring {common_args} 6 --output ~/c", status=1)
    assert "cannot train" in run(
        f"run-training {common_args} 6 --output ~/d --starts 0", status=1
    )


@pytest.mark.usefixtures("raw_files")
def test_pipeline_stages_run_end_to_end(run):
    assert run("ingest --files ~/raw --output ~/lines")["rejected_files"] == 11
    clean_cmd = "clean --lines ~/lines --paid-output ~/p --returns-output ~/r --zero-price-output ~/z"
    assert "disagree" in run(clean_cmd, status=1)
    assert run(f"{clean_cmd} --no-strict")["mismatched_rows"] > 0
    features_report = run(
        "features --paid ~/p --returns ~/r --output ~/features --as-of 2025-01-01"
    )
    run(
        "preprocess --customer-features ~/features --output ~/matrix --artefacts ~/scaler"
    )
    train_report = run(
        "train --matrix ~/matrix --artefacts ~/scaler --model-output ~/model --segments-output ~/s"
    )
    score_report = run(
        "score --customer-features ~/features --model ~/model --output ~/scored"
    )
    assert score_report.items() <= train_report.items()
    assert score_report["customers"] == features_report["customers"]
    profile_cmd = "profile-segments --segments ~/s --customer-features ~/features --output ~/profiles"
    assert run(profile_cmd) == {"rows": 6}

    select_cmd = "select-model --matrix ~/matrix --output ~/study"
    selection_report = run(f"{select_cmd} --algorithms ward --cluster-counts 2 5")
    assert [scores["k"] for scores in selection_report["ward"]["scores"]] == [2, 5]
    parity_report = run(
        "check-parity --customer-features ~/features --output ~/parity --starts 2"
    )
    assert parity_report["parity"]["adjusted_rand_index"] == 1


@pytest.mark.usefixtures("saved_model")
def test_registered_model_version_is_immutable(spark, run, tmp_path, awkward_dir):
    register_cmd = "register-model --registry ~/registry --model-version 1 --model"
    assert run(f"{register_cmd} ~/model") == {"is_new": True}
    assert run(f"{register_cmd} ~/model") == {"is_new": False}
    other_model = load_registered_model(
        DataFolder(spark, awkward_dir).model_packages(), "2"
    )
    save_model(spark, other_model, str(tmp_path / "other"))
    assert "is another model already" in run(f"{register_cmd} ~/other", status=1)

    (entry,) = run("list-models --registry ~/registry")["versions"]
    assert (entry["model_version"], entry["consistent"]) == ("1", True)


def test_publishes_and_profiles_transactions(run, tmp_path):
    dataset_args = "--catalog ~/catalog --name lines --version 1"
    assert run(f"publish --table @/invoice_lines.parquet {dataset_args}")["is_new"]
    assert not run(f"publish --table @/invoice_lines.parquet {dataset_args}")["is_new"]
    (entry,) = run("list-datasets --catalog ~/catalog")["datasets"]
    assert (entry["dataset_name"], entry["dataset_version"]) == ("lines", "1")
    findings = run(f"understand {dataset_args} --output ~/report --detailed")
    assert "name no customer" in findings["Missing CustomerID"]
    assert {"alerts", "histograms"} < {path.name for path in tmp_path.glob("report/*")}


@pytest.mark.parametrize("command", ["merge-delivery", "refresh-features"])
def test_store_requires_initial_table_only_on_first_run(run, awkward_dir, command):
    origins = run_sql(deliveries_sql.MERGE_NEXT_DELIVERY, awkward_dir)[
        "origin"
    ].to_pylist()
    merge_cmd = f"{command} --store ~/store --delivery @/invoice_lines_next.parquet --start-from"
    assert run(f"{merge_cmd} @/invoice_lines.parquet")["inserted"] == origins.count(
        "inserted"
    )
    assert run(f"{merge_cmd} ~/gone")["inserted"] == 0


@pytest.mark.usefixtures("saved_model")
def test_upsert_reports_outcome_counts(spark, run, tmp_path, awkward_dir):
    get_latest_run(DataFolder(spark, awkward_dir).segment_history()).write.parquet(
        str(tmp_path / "s")
    )
    input_args = (
        "--start-from ~/s --requests @/scoring_requests.parquet --model ~/model"
    )
    expected = run_sql(
        deliveries_sql.UPSERT_SEGMENT_ASSIGNMENTS, awkward_dir
    ).to_pandas()
    first_run, second_run = (
        run(f"upsert-segments --store ~/store {input_args}") for _ in range(2)
    )
    assert second_run["superseded"] == [
        *first_run.pop("superseded"),
        first_run.pop("table"),
    ]
    assert first_run == dict(expected.outcome.value_counts())
    current_rows = spark.read.parquet(second_run["table"]).collect()
    assert sorted(row.customer_id for row in current_rows) == sorted(
        expected.customer_id
    )


@pytest.mark.usefixtures("raw_files", "saved_model")
def test_streams_process_available_data_and_report_row_counts(
    run, tmp_path, awkward_dir
):
    expected_count = sum(map(len, make_accepted_extracts().values()))
    assert (
        run("stream-ingest --files ~/raw --store ~/ingested")["rows"] == expected_count
    )

    shutil.copytree(f"{awkward_dir}/invoice_lines.parquet", tmp_path / "inbox")
    scoring_args = "--requests @/scoring_requests.parquet --model ~/model"
    sql_by_command = {
        "stream-clean --lines ~/inbox": streams_sql.STREAM_CLEAN_TRANSACTIONS,
        "stream-totals --lines ~/inbox": streams_sql.STREAM_CUSTOMER_RFM,
        "stream-quality --lines ~/inbox": streams_sql.STREAM_DAILY_QUALITY,
        f"stream-score {scoring_args}": streams_sql.STREAM_SCORE_REQUESTS,
    }
    for index, (command, query) in enumerate(sql_by_command.items()):
        report = run(f"{command} --store ~/store-{index}")
        assert report["rows"] == run_sql(query, awkward_dir).num_rows
