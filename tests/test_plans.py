"""Tests for report publishing and the end-to-end pipeline from landing files."""

from decimal import ROUND_HALF_UP, Decimal
from unittest.mock import patch

import pytest

from marketloom.catalog import get_all_queries, get_sql_statement
from marketloom.plans import end_to_end
from marketloom.plans.queries import publish_business_reports, run_end_to_end
from marketloom.reports.standard import BUSINESS_REPORTS
from marketloom.sources.schemas import RAW_SCHEMAS
from marketloom.warehouse.build import STAR_SCHEMA
from marketloom.warehouse.queries import build_warehouse
from tests.support.compare import assert_rows, read_exported_records, run_sql
from tests.support.marketplace import landed, write_tables
from tests.support.plain_load import accepted_rows, validate_records


def expected_export(name: str, data_dir: str) -> list[tuple]:
    """Run the report's SQL statement and return the header and rows, formatted for export."""
    report = BUSINESS_REPORTS[name]
    result = run_sql(get_sql_statement(get_all_queries()[name]), data_dir)

    def format_value(column: str, value: object) -> str:
        if value is None:
            return ""
        if column in report.shares:
            return f"{(Decimal(str(value)) * 100).quantize(Decimal('0.01'), ROUND_HALF_UP):,}%"
        return (
            f"${value:,}".replace("$-", "-$") if column in report.money else str(value)
        )

    return [
        tuple(result.columns),
        *(tuple(map(format_value, result.columns, row)) for row in result.fetchall()),
    ]


def assert_complete_run(summary, landing_dir: str, output_dir) -> None:
    records = validate_records(landing_dir)
    raw_dir = str(output_dir / "raw")
    expected = [
        ("raw", name, len(accepted_rows(records, name))) for name in RAW_SCHEMAS
    ]
    for name in STAR_SCHEMA:
        expected.append(
            (
                "warehouse",
                name,
                len(
                    run_sql(
                        get_sql_statement(get_all_queries()[name]), raw_dir
                    ).fetchall()
                ),
            )
        )
    for name in BUSINESS_REPORTS:
        exported_rows = read_exported_records(output_dir / "reports", name)
        assert exported_rows == expected_export(name, raw_dir)
        expected.append(("report", name, len(exported_rows) - 1))
    assert_rows(summary, expected)


def interrupt_before_reports(spark, landing_dir: str, output_dir) -> None:
    with patch.object(
        end_to_end, "publish_reports", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        run_end_to_end(spark, landing_dir, str(output_dir))


def test_exports_are_formatted_sorted_and_overwritten_on_rerun(
    spark, large_sample_dir, awkward_dir, tmp_path
):
    for data_dir in (large_sample_dir, awkward_dir):
        summary = publish_business_reports(spark, data_dir, str(tmp_path))
        expected = {name: expected_export(name, data_dir) for name in BUSINESS_REPORTS}
        assert {
            name: read_exported_records(tmp_path / "reports", name) for name in expected
        } == expected
        assert_rows(
            summary, [(name, len(records) - 1) for name, records in expected.items()]
        )


@pytest.mark.parametrize("option", ["warehouse_dir", "schema"])
def test_publishes_reports_from_existing_warehouse(
    spark, awkward_dir, empty_dir, tmp_path, option
):
    warehouse_options = {"warehouse_dir": f"{tmp_path}/earlier", "schema": "earlier"}
    build_warehouse(spark, awkward_dir, *warehouse_options.values())
    publish_business_reports(
        spark, empty_dir, str(tmp_path), **{option: warehouse_options[option]}
    )
    assert read_exported_records(
        tmp_path / "reports", "seller_matrix"
    ) == expected_export("seller_matrix", awkward_dir)


def test_reloads_file_corrected_after_interrupted_run(spark, tmp_path):
    # The first version of the file is deliberately corrupted.
    data_dir = write_tables(
        tmp_path / "in", landing_files=[landed(1, "raw_orders", "header\no1,too short")]
    )
    with patch.object(
        end_to_end.Warehouse, "rebuild", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        run_end_to_end(spark, data_dir, str(tmp_path))
    write_tables(
        tmp_path / "in",
        landing_files=[landed(1, "raw_orders", "header\no1,,shipped,,,,,")],
    )
    assert ("raw", "raw_orders", 1) in run_end_to_end(
        spark, data_dir, str(tmp_path)
    ).collect()
