import os

import pytest

from marketloom.operators.keys import KeyCheck, KeyViolationError
from marketloom.plans.views import define_views
from marketloom.reports import queries as reports
from marketloom.sources.tables import RawTables
from marketloom.warehouse import queries
from marketloom.warehouse.build import STAR_SCHEMA, Warehouse
from tests.support.compare import assert_matches_sql, assert_rows, physical_plan
from tests.support.marketplace import item, read_rows, write_tables
from tests.support.work import measure_rows_read

ITEM_FACT = "fact_order_items"


@pytest.fixture
def faulty_items(spark, tmp_path):
    items = [item("o1"), item("o1"), item(None), item("o2")]
    return RawTables(spark, write_tables(tmp_path / "faulty", raw_order_items=items))


@pytest.fixture(scope="module")
def cataloged(spark, awkward_dir, tmp_path_factory):
    """Build a catalog-registered warehouse twice at a relative path, then reopen it."""
    warehouse_dir = os.path.relpath(tmp_path_factory.mktemp("warehouse"))
    for _ in range(2):
        queries.build_warehouse(spark, awkward_dir, warehouse_dir, schema="mart")
    return Warehouse(spark, warehouse_dir, schema="mart")


def test_key_violations_are_retained_and_reported_until_fixed(
    spark, tmp_path, faulty_items
):
    warehouse = Warehouse(spark, f"{tmp_path}/not/yet/there")
    assert warehouse.rebuild(faulty_items, [ITEM_FACT]) == {
        ITEM_FACT: KeyCheck(row_count=4, bad_key_rows=3)
    }
    assert {
        row["problem"] for row in read_rows(warehouse.folder, f"{ITEM_FACT}_bad_keys")
    } == {"null", "repeated"}

    warehouse.rebuild(
        RawTables(
            spark, write_tables(tmp_path / "sound", raw_order_items=[item("o3")])
        ),
        [ITEM_FACT],
    )
    assert [row.order_id for row in warehouse.table(ITEM_FACT).collect()] == ["o3"]
    assert read_rows(warehouse.folder, f"{ITEM_FACT}_bad_keys") == []


def test_key_violations_are_counted_and_reported_in_one_scan_of_written_table(
    spark, tmp_path, faulty_items
):
    warehouse = Warehouse(spark, f"{tmp_path}/stored")
    _, rows_read = measure_rows_read(
        spark, tmp_path, lambda: warehouse.rebuild(faulty_items, [ITEM_FACT])
    )
    violations = [
        tuple(row.values())
        for row in read_rows(warehouse.folder, f"{ITEM_FACT}_bad_keys")
    ]
    assert_rows(violations, [("o1", 1, 2, "repeated"), (None, 1, 1, "null")])
    assert rows_read <= 2 * faulty_items.items.count() + len(violations)


@pytest.mark.parametrize("schema", [None, "sound"])
def test_valid_and_empty_tables_are_counted_without_writing_bad_keys_table(
    spark, tmp_path, schema
):
    raw = RawTables(
        spark, write_tables(tmp_path / "sound", raw_order_items=[item("o1")])
    )
    checks = Warehouse(spark, f"{tmp_path}/stored", schema).rebuild(raw)
    assert checks == dict.fromkeys(STAR_SCHEMA, KeyCheck(0, 0)) | {
        ITEM_FACT: KeyCheck(1, 0)
    }
    assert sorted(os.listdir(tmp_path / "stored")) == sorted(
        f"{name}.parquet" for name in STAR_SCHEMA
    )


def test_strict_build_fails_on_key_violations(spark, tmp_path, faulty_items):
    with pytest.raises(KeyViolationError, match=ITEM_FACT):
        Warehouse(spark, str(tmp_path)).rebuild(faulty_items, [ITEM_FACT], strict=True)


def test_bucketed_fact_orders_avoids_shuffle(spark, as_if_large, cataloged):
    def count_shuffles(warehouse):
        return physical_plan(warehouse.order_summary()).count(
            "Exchange hashpartitioning(order_id"
        )

    assert (
        count_shuffles(cataloged)
        == count_shuffles(Warehouse(spark, cataloged.folder)) - 1
    )


@pytest.mark.parametrize(
    ("view", "query"),
    [
        ("vw_order_metrics", queries.order_metrics_view),
        ("vw_seller_scorecard", reports.seller_scorecard),
        ("vw_customer_360", reports.customer_360),
    ],
)
def test_views_over_stored_and_raw_tables_match(
    spark, awkward_dir, cataloged, view, query
):
    for register_view in (
        lambda: define_views(cataloged),
        lambda: query(spark, awkward_dir),
    ):
        spark.catalog.dropTempView(view)
        register_view()
        assert_matches_sql(spark.sql(f"SELECT * FROM {view}"), query, awkward_dir)
