import pytest

from marketloom.sources.tables import RawTables
from marketloom.warehouse import queries
from marketloom.warehouse.incremental import merge_orders
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.marketplace import order, update, write_part, write_tables
from tests.support.stops import interrupt_before_commit

UPDATES = [
    update(5, "2018-01-05", "2018-01-05", order("o1", "delivered")),
    update(4, "2018-01-05", "2018-01-20", order("o1", "tied and lower id")),
    update(6, "2018-01-02", "2018-02-15", order("o1", "older and late")),
    update(7, "2018-01-06", "2018-01-06", order("new", None)),
    update(7, "2018-01-06", "2018-01-06", order("new", None)),
]
MERGED = [("o1", "delivered", 5), ("o2", "created", None), ("new", None, 7)]


@pytest.fixture
def feed_dir(tmp_path):
    orders = [order("o1", "created"), order("o2", "created")]
    return write_tables(tmp_path / "raw", raw_orders=orders, order_updates=UPDATES)


@pytest.mark.parametrize("batches", [1, 7])
def test_merge_result_is_independent_of_batch_boundaries(
    spark, feed_dir, tmp_path, batches
):
    raw = RawTables(spark, feed_dir)
    table = merge_orders(raw.orders, raw.order_updates, f"{tmp_path}/orders", batches)
    assert table.last_batch() == batches
    assert_rows(table.read().select("order_id", "order_status", "update_id"), MERGED)
    assert table.stored_versions().filter("order_id = 'o2'").count() == 1


def test_incremental_run_upserts_new_updates(spark, feed_dir, tmp_path):
    queries.refresh_fact_orders(spark, feed_dir, str(tmp_path))
    new_updates = [
        update(8, "2018-02-15", "2018-02-15", order("o2", "canceled")),
        update(9, "2018-03-01", "2018-03-01", order("new", "shipped")),
        update(1, "2018-01-01", "2018-03-02", order("o1", "older and later still")),
    ]
    write_part(feed_dir, "order_updates", 1, new_updates)
    fact_df = queries.refresh_fact_orders(spark, feed_dir, str(tmp_path)).select(
        "order_id", "order_status", "origin"
    )
    assert_rows(
        fact_df,
        [
            ("o1", "delivered", "updated"),
            ("o2", "canceled", "updated"),
            ("new", "shipped", "inserted"),
        ],
    )


@pytest.mark.parametrize(
    "query", [queries.merge_order_updates, queries.refresh_fact_orders]
)
def test_interrupted_runs_resume_without_data_loss(spark, awkward_dir, tmp_path, query):
    for batch_id in (0, 2):
        with interrupt_before_commit("current_", batch_id), pytest.raises(
            InterruptedError
        ):
            query(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(query(spark, awkward_dir, str(tmp_path)), query, awkward_dir)


@pytest.mark.parametrize(
    "query", [queries.merge_order_updates, queries.refresh_fact_orders]
)
def test_late_arriving_files_and_future_timestamps_do_not_drop_updates(
    spark, feed_dir, tmp_path, query
):
    write_part(
        feed_dir,
        "order_updates",
        1,
        [update(8, "2018-01-07", "2099-01-01", order("early", "created"))],
    )
    query(spark, feed_dir, str(tmp_path))
    late_updates = [
        update(9, "2018-01-03", "2018-01-03", order("o2")),
        update(1, "2018-01-04", "2018-01-04", order("late")),
    ]
    write_part(feed_dir, "order_updates", 2, late_updates)
    assert_matches_sql(query(spark, feed_dir, str(tmp_path)), query, feed_dir)


def test_run_without_new_updates_writes_no_batch(spark, feed_dir, tmp_path):
    raw = RawTables(spark, feed_dir)
    assert [
        merge_orders(raw.orders, raw.order_updates, str(tmp_path), 1).last_batch()
        for _ in range(2)
    ] == [1, 1]
