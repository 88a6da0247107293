import re
from decimal import Decimal
from unittest.mock import patch

import pytest

from marketloom.session import session_settings
from marketloom.warehouse.mart import Mart
from marketloom.warehouse.monthly_metrics import purchased_in, refresh_month
from marketloom.warehouse.queries import materialize_order_metrics
from tests.support.compare import assert_rows, physical_plan, collect_rows
from tests.support.marketplace import item, order, write_tables

PURCHASES = {
    "jan": "2018-01-31 23:59:59.999999",
    "feb": "2018-02-01",
    "mar": "2018-03-05",
    "undated": None,
}


@pytest.fixture
def marketplace(tmp_path_factory):
    def write_raw_tables(price, order_ids=PURCHASES):
        orders = [
            order(order_id, purchase=PURCHASES[order_id]) for order_id in order_ids
        ]
        items = [item(order_id, price) for order_id in order_ids]
        return write_tables(
            tmp_path_factory.mktemp("raw"), raw_orders=orders, raw_order_items=items
        )

    return write_raw_tables


@pytest.fixture
def stored(spark, marketplace, tmp_path):
    materialize_order_metrics(spark, marketplace("1"), str(tmp_path))
    return str(tmp_path)


def test_rerun_loads_new_and_changed_months_in_one_pass(spark, marketplace, tmp_path):
    materialize_order_metrics(
        spark, marketplace("1", ["jan", "undated"]), str(tmp_path)
    )
    with patch.object(
        Mart, "order_metrics", autospec=True, side_effect=Mart.order_metrics
    ) as order_metrics_spy:
        summary_df = materialize_order_metrics(
            spark, marketplace("2", ["jan", "feb", "mar"]), str(tmp_path)
        )
    assert_rows(
        summary_df,
        [(month, 1, 1, Decimal(2)) for month in ("2018-01", "2018-02", "2018-03")],
    )
    assert order_metrics_spy.call_count == 1


def test_single_month_metrics_match_filtered_full_view(spark, awkward_dir):
    mart = Mart(spark, awkward_dir)
    expected = collect_rows(
        mart.order_metrics().filter(
            "purchase_date BETWEEN '2017-10-01' AND '2017-10-31'"
        )
    )
    assert_rows(mart.for_orders(purchased_in("2017-10")).order_metrics(), expected)


def test_single_month_filters_detail_tables_before_shuffle(spark, large_sample_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        plan = physical_plan(
            Mart(spark, large_sample_dir)
            .for_orders(purchased_in("2017-10"))
            .order_metrics()
        )
    semi_join_keys = re.findall(
        r"BroadcastHashJoin \[(\w+).*LeftSemi.*\n(?:.*(?:Filter|Project) .*\n)*.*FileScan",
        plan,
    )
    assert set(semi_join_keys) == {"customer_id", "order_id", "review_id"}


@pytest.mark.parametrize("refreshed", ["2018-01", "2018-03"])
def test_month_refresh_overwrites_only_that_partition(
    spark, marketplace, stored, tmp_path, refreshed
):
    def get_other_partition_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in tmp_path.rglob("part-*")
            if refreshed not in file.parent.name
        }

    mtimes_before = get_other_partition_mtimes()
    summary_df = materialize_order_metrics(spark, marketplace("2"), stored, refreshed)
    months = ("2018-01", "2018-02", "2018-03", None)
    assert_rows(
        summary_df,
        [(month, 1, 1, Decimal(2 if month == refreshed else 1)) for month in months],
    )
    assert get_other_partition_mtimes() == mtimes_before


def test_month_refresh_clears_partition_with_no_remaining_orders(
    spark, marketplace, stored
):
    summary_df = materialize_order_metrics(
        spark, marketplace("1", ["jan"]), stored, "2018-02"
    )
    assert {row.purchase_month for row in summary_df.collect()} == {
        "2018-01",
        "2018-03",
        None,
    }


def test_null_month_supports_refresh_and_partition_pruning(spark, marketplace, stored):
    undated_df = refresh_month(Mart(spark, marketplace("2")), stored, None).filter(
        "purchase_month IS NULL"
    )
    assert_rows(undated_df.select("order_id", "gmv"), [("undated", Decimal(2))])
    assert "PartitionFilters: [isnull(purchase_month" in physical_plan(
        undated_df, "formatted"
    )


@pytest.mark.parametrize("month", ["2018-13", "2018", "../2018-01", ""])
def test_rejects_malformed_month(spark, empty_dir, tmp_path, month):
    with pytest.raises(ValueError, match="month"):
        refresh_month(Mart(spark, empty_dir), str(tmp_path), month)
