"""Tests for reports and views served from the stored warehouse."""

from decimal import Decimal
from unittest.mock import patch

import pytest

from marketloom.catalog import (
    get_all_queries,
    get_sql_statement,
    with_shared_definitions,
)
from marketloom.operators import joins
from marketloom.plans.queries import report_from_warehouse, serve_warehouse_views
from marketloom.plans.views import define_views
from marketloom.reports.standard import BUSINESS_REPORTS, standard_report
from marketloom.sources.schemas import INPUT_SCHEMAS
from marketloom.sources.tables import RawTables
from marketloom.warehouse import build
from marketloom.warehouse.build import STAR_SCHEMA, Warehouse
from marketloom.warehouse.queries import build_warehouse
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    physical_plan,
    collect_rows,
    run_sql,
)
from tests.support.marketplace import read_rows, write_tables
from tests.support.work import measure_rows_read

VIEWS = {
    "vw_order_metrics": ("order_metrics_view", "gmv", "is_late_delivery"),
    "vw_seller_scorecard": ("seller_scorecard", "revenue", "late_rate"),
    "vw_customer_360": ("customer_360", "gmv", "avg_review_score"),
}
KEY_COLUMNS = {"global_late_rate": 0, "category_affinity": 2, "purchase_heatmap": 2}


@pytest.fixture(scope="module")
def stored(spark, sample_dir, tmp_path_factory) -> tuple[str, list[tuple]]:
    """Build the ``served`` warehouse and return its directory and all report values."""
    warehouse_dir = str(tmp_path_factory.mktemp("served"))
    return warehouse_dir, collect_rows(
        report_from_warehouse(spark, sample_dir, warehouse_dir, schema="served")
    )


def expected_report_values(data_dir: str) -> list[tuple]:
    """Run each report's reference SQL and unpivot the results to one row per value."""
    expected = []
    for name in BUSINESS_REPORTS:
        result, num_keys = run_sql(
            get_sql_statement(get_all_queries()[name]), data_dir
        ), KEY_COLUMNS.get(name, 1)
        for row in result.fetchall():
            key = [
                None if value is None else str(value)
                for value in (*row[:num_keys], None, None)
            ][:2]
            for column, value in zip(
                result.columns[num_keys:], row[num_keys:], strict=True
            ):
                value_fields = (
                    (float(value), None)
                    if isinstance(value, int | float | Decimal)
                    else (None, value)
                )
                expected.append((name, *key, column, *value_fields))
    return expected


def test_combined_reports_include_all_values(sample_dir, stored):
    assert_rows(stored[1], expected_report_values(sample_dir))


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_combined_reports_match_sql_on_edge_case_and_empty_tables(
    spark, as_if_large, request, tables
):
    data_dir = request.getfixturevalue(tables)
    assert_rows(
        report_from_warehouse(spark, data_dir), expected_report_values(data_dir)
    )


def test_combined_reports_reuse_order_summary(spark, as_if_large, awkward_dir):
    with patch.object(joins, "hot_keys", wraps=joins.hot_keys) as hot_keys_spy:
        plan = physical_plan(report_from_warehouse(spark, awkward_dir))
    assert [call.args[1] for call in hot_keys_spy.call_args_list].count(
        ["product_id"]
    ) == 1
    # Only the seller matrix reads dim_reviews directly.
    assert plan.count(".dim_reviews[") == 1


@pytest.mark.parametrize("name", BUSINESS_REPORTS)
def test_single_report_requires_no_raw_tables_except_payments(
    spark, sample_dir, stored, name
):
    query = get_all_queries()[name]
    report_df = query(
        spark,
        sample_dir if name == "payment_method_mix" else "nowhere",
        warehouse_dir=stored[0],
    )
    assert_matches_sql(report_df, query, sample_dir, ordered=True)


def test_report_from_catalog_schema_uses_bucketing_and_skips_unused_joins(
    spark, as_if_large, stored
):
    plan = physical_plan(
        get_all_queries()["global_late_rate"](spark, "nowhere", schema="served")
    )
    assert "Bucketed: true" in plan
    assert "fact_order_items" not in plan


def test_rejects_unknown_report_and_invalid_schema_name(spark):
    with pytest.raises(ValueError, match="standard reports"):
        standard_report(
            "no_such_report",
            Warehouse(spark, schema="served"),
            RawTables(spark, "nowhere"),
        )
    with pytest.raises(ValueError, match="schema"):
        Warehouse(spark, schema="two words")


def test_path_based_views_show_new_rows_after_rebuild(
    spark, empty_dir, awkward_dir, tmp_path
):
    build_warehouse(spark, empty_dir, str(tmp_path))
    define_views(Warehouse(spark, str(tmp_path)))
    assert all(spark.table(view).isEmpty() for view in (*VIEWS, "fact_orders"))
    build_warehouse(spark, awkward_dir, str(tmp_path))
    assert not spark.table("fact_orders").isEmpty()
    for view, (name, _, _) in VIEWS.items():
        assert_matches_sql(spark.table(view), get_all_queries()[name], awkward_dir)


def test_catalog_views_reflect_rebuild_with_change_feed(spark, awkward_dir, tmp_path):
    merged_orders = run_sql(
        with_shared_definitions("SELECT * EXCLUDE (update_id) FROM current_orders"),
        awkward_dir,
    )
    tables = {name: read_rows(awkward_dir, name) for name in INPUT_SCHEMAS}
    tables["raw_orders"] = [
        dict(zip(merged_orders.columns, row, strict=True))
        for row in merged_orders.fetchall()
    ]
    expected = []
    for stage, data_dir in {
        "built": awkward_dir,
        "rebuilt": write_tables(tmp_path, **tables),
    }.items():
        for name, sum_col, avg_col in VIEWS.values():
            summary_sql = f"SELECT count(*), sum({sum_col}), avg({avg_col}) FROM ({get_sql_statement(get_all_queries()[name])})"
            expected.append(
                (stage, name, *run_sql(summary_sql, data_dir).fetchall()[0])
            )
    for _ in range(2):
        assert_rows(
            serve_warehouse_views(
                spark, awkward_dir, f"{tmp_path}/warehouse", "followed"
            ),
            expected,
        )


def test_build_and_rebuild_write_all_tables_with_one_geolocation_scan(
    spark, awkward_dir, tmp_path
):
    geolocation_rows = read_rows(awkward_dir, "raw_geolocation") * 5
    data_dir = write_tables(tmp_path / "given", raw_geolocation=geolocation_rows)
    with patch.object(build, "save_table", wraps=build.save_table) as save_table_spy:
        _, rows_read = measure_rows_read(
            spark,
            tmp_path,
            lambda: serve_warehouse_views(spark, data_dir, schema="located"),
        )
    assert rows_read < 2 * len(geolocation_rows)
    assert sorted(call.args[2] for call in save_table_spy.call_args_list) == sorted(
        [*STAR_SCHEMA] * 2
    )
    assert_matches_sql(
        spark.table("located.dim_geolocation"),
        get_all_queries()["dim_geolocation"],
        data_dir,
    )
