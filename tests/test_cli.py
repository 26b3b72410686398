import csv
import io
from datetime import date
from pathlib import Path

import pytest

from tests import made_up_shop
from tests.support import assert_tables_equal, sql
from tillwise import cli
from tillwise.queries import sql_parts
from tillwise.sources import csv_files
from tillwise.sources.dataset import read_table
from tillwise.sources.warehouse import Warehouse


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        exit_code = cli.main(list(map(str, args)), spark)
        return exit_code, capsys.readouterr().out

    return run_cli


def test_end_to_end_from_csv_files_to_extracts(spark, run, tmp_path):
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    as_of_args = ("--as-of", "2025-07-01")
    for name, df in (
        made_up_shop.generate_shop(spark, 90, date(2025, 7, 1)).tables().items()
    ):
        csv_files.write_csv(df, f"{tmp_path}/inputs/{name}.csv")
    exit_code, report = run("load", tmp_path / "inputs", *warehouse_args)
    assert exit_code == 0 and " 738|" in report

    exit_codes = [
        run(job, *warehouse_args)[0]
        for job in ("assess", "quick-clean", "clean", "assess")
    ]
    assert exit_codes == [1, 0, 0, 0]
    assert "Standard Customers" in run("analyse", *warehouse_args, *as_of_args)[1]
    assert run("export", *warehouse_args, "--extracts", tmp_path / "extracts")[0] == 0
    assert len(list(tmp_path.glob("extracts/*.csv"))) == 5

    assert "270" in run("sql", "SELECT count(*) FROM sales_backup", *warehouse_args)[1]
    patterns = list(map(Path, run("superseded", *warehouse_args)[1].split()))
    superseded = [pattern.parts[-3] for pattern in patterns]
    assert [superseded.count(name) for name in cli.TABLE_SCHEMAS] == [1, 2, 2, 1]
    assert superseded.count("quality_verdict") == 1

    for pattern in patterns:
        for data_file in pattern.parent.glob(pattern.name):
            data_file.unlink()
    assert " 738|" in run("load", tmp_path / "inputs", *warehouse_args)[1]


def test_rerun_overwrites_campaign_lists(run, tmp_path, awkward_dir):
    options = ("--warehouse", tmp_path / "warehouse", "--source", awkward_dir)
    for _ in range(2):
        assert (
            run("campaign", tmp_path / "lists", *options, "--as-of", "2025-07-01")[0]
            == 0
        )
    parts = [
        part.read_text("utf-8") for part in tmp_path.glob("lists/segment=*/part-*")
    ]
    offers = [row for part in parts for row in csv.DictReader(io.StringIO(part))]
    assert (
        len(offers)
        == len({(row["customer_id"], row["offer_rank"]) for row in offers})
        > 0
    )
    assert (
        "version_no"
        in run("customer-history", *options, "--deliveries", awkward_dir)[1]
    )


def test_stream_processes_available_files(spark, run, tmp_path, tiny_dir):
    read_table(spark, tiny_dir, "reviews").write.parquet(str(tmp_path / "inbox"))
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    assert run("stream", "product-ratings", tmp_path / "inbox", *warehouse_args)[0] == 0
    assert (
        "Good" in run("sql", "SELECT * FROM live_product_ratings", *warehouse_args)[1]
    )


def test_saved_models_score_later_date_without_refitting(
    spark, run, tmp_path, awkward_dir
):
    options = ("--warehouse", tmp_path, "--source", awkward_dir)
    assert run("train", *options, "--as-of", "2025-07-01")[0] == 0
    assert run("score", *options, "--as-of", "2025-10-01")[0] == 0
    warehouse = Warehouse(spark, str(tmp_path), awkward_dir)
    scores_df = warehouse.sql(
        """SELECT customer_id, days_since_last_order FROM customer_scores
        WHERE cluster_id BETWEEN 0 AND 4 AND churn_probability BETWEEN 0 AND 1"""
    )
    active_customers = sql(
        awkward_dir, f"FROM {sql_parts.active_customers(date(2025, 10, 1))}"
    )
    assert_tables_equal(scores_df, active_customers.select(scores_df.columns))
    assert len(warehouse.table("cluster_model").history()) == 1


def test_help_describes_every_query(run, capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    help_text = capsys.readouterr().out
    assert "Which RFM segments bring in the revenue." in help_text
    assert all(f"  {name}\n" in help_text for name in cli.discover_queries())


def test_predefined_query_can_be_written_as_csv(run, tmp_path, tiny_dir):
    assert (
        run("query", "revenue_mismatches", tiny_dir, "--to", tmp_path / "result")[0]
        == 0
    )
    [part] = tmp_path.glob("result/part-*")
    assert part.read_text().splitlines()[1:] == ["S3,30.00,25.00,5.00"]


@pytest.mark.parametrize(
    "arguments, advice",
    [
        (["from-database"], "TILLWISE_JDBC_URL"),
        (["stream", "churn-scores", "inbox"], "run train"),
        (["score"], "run train"),
        (["train"], "too few"),
    ],
)
def test_missing_prerequisite_exits_with_error_message(
    run, tmp_path, monkeypatch, arguments, advice
):
    monkeypatch.delenv("TILLWISE_JDBC_URL", raising=False)
    with pytest.raises(SystemExit, match=advice):
        run(*arguments, "--warehouse", tmp_path)
