"""Appending landing files to an existing warehouse matches a full rebuild. All file contents are synthetic."""

from decimal import Decimal

import pytest

from marketloom.catalog import get_all_queries
from marketloom.plans.append import IncrementalWarehouse
from marketloom.plans.queries import append_landed_export
from marketloom.sources.tables import RawTables
from tests.support.compare import assert_rows
from tests.support.marketplace import item, landed, order, write_part, write_tables
from tests.support.work import measure_rows_read


def test_late_arriving_data_updates_orders_without_double_counting_files(
    spark, tmp_path
):
    initial = {
        "raw_orders": "new,c1,,,,,,\nold,,,,,,,",
        "raw_order_items": "new,1,p1,s1,,5.00,\nold,2,,,,1.00,",
    }
    late = {
        "raw_customers": "c1,,01234,,AA",
        "raw_sellers": "s1,,,",
        "raw_category_translation": "casa,home",
        "raw_geolocation": "01234,,,Vila,",
        "raw_order_reviews": "r1,new,5,,,,",
    }
    files = [
        landed(file_id, name, f"header\n{text}")
        for file_id, (name, text) in enumerate((late | initial).items())
    ]
    products = [{"product_id": "p1", "product_category_name": "casa"}]
    tables = {
        "raw_orders": [order("old")],
        "raw_order_items": [item("old")],
        "raw_products": products,
    }
    raw = RawTables(
        spark, write_tables(tmp_path / "given", **tables, landing_files=files[5:])
    )
    IncrementalWarehouse(raw, f"{tmp_path}/stored").add_files(
        raw.landing_files, batches=1
    )
    write_part(raw.folder, "landing_files", 1, files[:5])

    expected = [
        ("new", "landed", Decimal("5.00"), 1, "AA", "home", 1, 1, "Vila"),
        ("old", "stored", Decimal("11.00"), 2, None, None, 0, 0, None),
    ]
    assert_rows(append_landed_export(spark, raw.folder, f"{tmp_path}/stored"), expected)


def test_batches_in_one_run_share_a_single_scan_of_stored_tables(spark, tmp_path):
    row_count = 2000
    tables = {
        "raw_orders": [order(f"o{n}", customer=f"c{n}") for n in range(row_count)],
        "raw_order_items": [item(f"o{n}") for n in range(row_count)],
        "raw_customers": [{"customer_id": f"c{n}"} for n in range(row_count)],
        "raw_geolocation": [{"geolocation_zip_code_prefix": "01234"}] * row_count,
    }
    templates = {
        "raw_orders": "new{0},c{0},,,,,,",
        "raw_order_items": "o{0},2,,,,1.00,",
        "raw_customers": "new{0},,,,",
        "raw_geolocation": "01234,{0},{0},Vila,AA",
    }
    files = [
        landed(n, name, f"header\n{text.format(n)}")
        for n, (name, text) in enumerate([*templates.items()] * 3)
    ]
    raw = RawTables(
        spark, write_tables(tmp_path / "given", **tables, landing_files=files)
    )
    warehouse = IncrementalWarehouse(raw, f"{tmp_path}/stored")
    warehouse.add_files(raw.landing_files.limit(0))

    _, rows_read = measure_rows_read(
        spark, tmp_path, lambda: warehouse.add_files(raw.landing_files, batches=3)
    )
    # Expect one scan of each of the four tables, plus one extra scan of the order and customer keys.
    assert rows_read < 7 * row_count
    assert [
        warehouse.tables["fact_orders"].read_batch(batch_id).count()
        for batch_id in (1, 2, 3)
    ] == [2, 2, 2]


def test_nulls_and_duplicates_are_handled_consistently_across_stored_and_appended_rows(
    spark, as_if_large, tmp_path
):
    point = {
        "geolocation_zip_code_prefix": "01234",
        "geolocation_lat": Decimal(1),
        "geolocation_city": "Vila",
    }
    tables = {
        "raw_orders": [
            order("old", customer="late"),
            order("alone"),
            order("untouched", customer="c1"),
        ],
        "raw_order_items": [item("new", number=n) for n in range(50)]
        + [item("old"), item("old"), item(None)],
        "raw_customers": [{"customer_id": "c1", "customer_state": "AA"}],
        "raw_geolocation": [
            point,
            point,
            point | {"geolocation_city": None},
            {"geolocation_city": "Nowhere"},
        ],
    }
    file_contents = [
        ("raw_orders", "new,c1,,,,,,\n,c1,,,,,,\nold,,,,,,,"),
        ("raw_geolocation", "01234,5,,,\n,9,9,Nowhere,"),
        ("raw_customers", "late,too few"),
        ("raw_order_items", ""),
        ("raw_orders", "new,late,,,,,,"),
        ("raw_geolocation", "01234,,,,"),
        ("raw_customers", "late,,,,BB"),
        ("raw_order_items", "alone,1,,,,,\nalone,1,,,,,\n,1,,,,1.00,\nnew,1,,,,1.00,"),
    ]
    files = [
        landed(file_id, name, f"header\n{text}")
        for file_id, (name, text) in enumerate(file_contents)
    ]
    raw = RawTables(
        spark, write_tables(tmp_path / "given", **tables, landing_files=files)
    )
    warehouse = IncrementalWarehouse(raw, f"{tmp_path}/stored")
    warehouse.add_files(raw.landing_files, batches=2)

    fact_orders = warehouse.tables["fact_orders"]
    dim_geolocation = warehouse.tables["dim_geolocation"]
    columns = ("order_id", "total_order_value", "items_count", "customer_state")
    after_batch_1 = [
        ("new", Decimal(500), 50, "AA"),
        ("old", Decimal(20), 2, None),
        ("alone", Decimal(0), 0, None),
    ]
    after_batch_2 = [
        ("new", Decimal(501), 51, "AA"),
        ("old", Decimal(20), 2, "BB"),
        ("alone", Decimal(0), 2, None),
    ]
    unchanged_row = ("untouched", Decimal(0), 0, "AA")
    assert_rows(
        fact_orders.read(before=2).select(*columns), [*after_batch_1, unchanged_row]
    )
    assert_rows(fact_orders.read().select(*columns), [*after_batch_2, unchanged_row])
    assert_rows(dim_geolocation.read(before=2), [("01234", 2.0, None, "Vila", None)])
    assert_rows(dim_geolocation.read(), [("01234", 2.0, None, None, None)])
    rejections = [
        (0, 2, "null_key"),
        (0, 3, "repeated_key"),
        (2, 1, "field_count"),
        (4, 1, "repeated_key"),
    ]
    assert_rows(
        warehouse.quarantine.read().select("file_id", "record_no", "reason"), rejections
    )
