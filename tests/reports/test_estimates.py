"""Test the approximate reports and fulfillment hub sites against exact results."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from marketloom.reports import estimates, queries
from tests.support.compare import assert_rows, sql_rows


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(value, values, quantile):
    """Assert that ``value`` is in ``values`` and its rank is within 1% (plus one row) of ``quantile``."""
    values = sorted(values)
    assert value in values
    assert bisect_left(values, value) <= (quantile + 0.01) * len(values) + 1
    assert bisect_right(values, value) >= (quantile - 0.01) * len(values) - 1


def test_distinct_buyers(spark, data_dir):
    expected = sql_rows(
        """SELECT customer_state, period, count(*), count(DISTINCT customer_unique_id)
        FROM (SELECT *, unnest([purchase_month, purchase_month[:4], 'all']) AS period FROM purchases) GROUP BY ALL""",
        data_dir,
    )
    actual = {
        row[:3]: row.buyers
        for row in queries.approx_buyers_by_state(spark, data_dir).collect()
    }
    assert actual.keys() == {row[:3] for row in expected}
    assert all(
        actual[row[:3]] == pytest.approx(row[3], rel=0.03, abs=2) for row in expected
    )


def test_stage_percentiles(spark, data_dir):
    expected = sql_rows(
        """SELECT customer_state, stage, list(trunc(epoch(took))::BIGINT)
        FROM (
            SELECT customer_state, approved_ts - purchase_ts AS approve, carrier_ts - approved_ts AS pack,
                delivered_ts - carrier_ts AS transit
            FROM delivered_orders
        ) UNPIVOT (took FOR stage IN (approve, pack, transit))
        GROUP BY ALL""",
        data_dir,
    )
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_stage_percentiles(spark, data_dir).collect()
    }
    assert len(actual) == len(expected)
    for state, stage, durations in expected:
        order_count, *percentiles = actual[state, stage]
        assert order_count == len(durations)
        assert percentiles == sorted(percentiles)
        for value, quantile in zip(percentiles, (0.5, 0.9, 0.99), strict=True):
            assert_near_rank(value, durations, quantile)


def test_seller_tier_bounds(spark, data_dir):
    revenues = [
        row[0]
        for row in sql_rows(
            "SELECT revenue FROM seller_revenues WHERE revenue IS NOT NULL", data_dir
        )
    ]
    actual = sorted(queries.approx_seller_tier_bounds(spark, data_dir).collect())
    assert [row.decile for row in actual] == (list(range(1, 10)) if revenues else [])
    for decile, bound, seller_count in actual:
        assert seller_count == len(revenues)
        assert_near_rank(bound, revenues, 1 - decile / 10)


def test_best_selling_products(spark, data_dir):
    expected = sql_rows(
        """SELECT product_id, count(*) AS units, sum(count(*)) OVER () AS total
        FROM raw_order_items WHERE product_id IS NOT NULL GROUP BY 1 QUALIFY units * 500 >= total""",
        data_dir,
    )
    assert_rows(queries.approx_best_selling_products(spark, data_dir), expected)


def test_sketch_retains_product_at_frequency_threshold(spark):
    product_id = when(col("id") % 500 == 0, "steady").otherwise(
        col("id").cast("string")
    )
    items_df = spark.range(0, 100_000, numPartitions=20).select(
        product_id.alias("product_id")
    )
    assert_rows(estimates.best_selling_products(items_df), [("steady", 200, 100_000)])


def test_assigned_hubs_are_nearest_centroids_and_cost_less_than_single_hub(
    spark, data_dir
):
    demand = sql_rows(
        """SELECT zip_code, lat, lng, count(*) FROM order_details JOIN zip_places ON customer_zip_code_prefix = zip_code
        WHERE lat + lng IS NOT NULL GROUP BY ALL ORDER BY 1""",
        data_dir,
    )
    actual = sorted(queries.fulfillment_hub_sites(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [
        (zip_code, order_count) for zip_code, *_, order_count in demand
    ]
    if not demand:
        return
    hubs = {row.hub_no: (row.hub_lat, row.hub_lng) for row in actual}
    assert hubs.keys() == set(range(1, 9))

    positions = np.array([row[1:3] for row in demand])
    weights = np.array([row[3] for row in demand])
    assignments = np.array([row.hub_no for row in actual])
    for hub_no, hub in hubs.items():
        hub_mask = assignments == hub_no
        assert (
            math.dist(
                hub, np.average(positions[hub_mask], axis=0, weights=weights[hub_mask])
            )
            <= 0.01
        )

    def squared_distances(sites):
        return ((positions - sites) ** 2).sum(axis=1)

    assigned_costs = squared_distances([hubs[hub_no] for hub_no in assignments])
    assert all(
        (assigned_costs <= squared_distances(hub) + 1e-9).all() for hub in hubs.values()
    )
    assert (
        assigned_costs @ weights
        <= squared_distances(np.average(positions, axis=0, weights=weights))
        @ weights
        / 4
    )
