"""Streams that stop, restart and see rows again end with the batch results.

The orders and payments in these rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.compare import spark_rows
from tidewater import jobs
from tidewater.operators import generations as gen
from tidewater.session import new_work_dir
from tidewater.sources import extracts as src
from tidewater.sources.bronze import to_bronze
from tidewater.streaming import append, latest, orders

JAN, FEB, MAR = [dt.datetime(2024, m, 1, 2, tzinfo=dt.timezone.utc) for m in (1, 2, 3)]
DAY = dt.date(2024, 1, 5)


def land(spark, work, name, table, rows):
    spark.createDataFrame(rows, table.schema).coalesce(1).write.parquet(f"{work}/landing/{name}")


def order(number, status, at, comment=None):
    return number, DAY, DAY, None, status, comment, 7, at


def test_orders_move_between_statuses_and_old_news_is_ignored(spark):
    work = new_work_dir(spark, "test-stream")

    def arrive(name, *rows):
        land(spark, work, name, src.ORDERS, rows)
        orders.start_order_status_counts(spark, f"{work}/landing/*", work).awaitTermination()
        return dict(map(tuple, latest.read_summary(spark, f"{work}/orders").collect()))

    assert arrive("a", order(1, "In Process", FEB), order(2, " on hold", FEB),
                  order(3, None, FEB)) == {"IN PROCESS": 1, "ON HOLD": 1, None: 1}
    assert arrive("b", order(1, "Shipped", MAR), order(2, "Shipped", JAN)) == {
        "SHIPPED": 1, "ON HOLD": 1, None: 1}
    # The same rows again change nothing, and the stored rows stay one per order.
    assert arrive("c", order(1, "Shipped", MAR), order(1, "In Process", FEB)) == {
        "SHIPPED": 1, "ON HOLD": 1, None: 1}
    assert gen.read_current(spark, f"{work}/orders/rows").count() == 3


def test_a_batch_that_was_not_finished_is_merged_again(spark, monkeypatch):
    work = new_work_dir(spark, "test-stream")
    pay = [(1, "a", DAY, Decimal(5), JAN), (1, "b", DAY, Decimal(-2), JAN)]
    land(spark, work, "a", src.PAYMENTS, pay)
    write = gen.write_generation

    def stop_before_the_summary(df, store, label):
        if store.endswith("summary"):
            raise RuntimeError("stopped")
        return write(df, store, label)

    monkeypatch.setattr(latest.gen, "write_generation", stop_before_the_summary)
    with pytest.raises(Exception, match="stopped"):
        orders.start_payments_daily(spark, f"{work}/landing/*", work).awaitTermination()
    monkeypatch.undo()
    land(spark, work, "b", src.PAYMENTS, [(1, "a", DAY, Decimal(6), FEB)])
    orders.start_payments_daily(spark, f"{work}/landing/*", work).awaitTermination()
    assert list(map(tuple, latest.read_summary(spark, f"{work}/payments").collect())) == [
        (DAY, 1, 1, Decimal(4))]


def test_lines_are_appended_once_over_restarts(spark, odd_dir):
    work = new_work_dir(spark, "test-stream")
    lines = src.read_extracts(spark, odd_dir, src.ORDER_DETAILS)
    for half in (0, 1):
        lines.where(f"pmod(hash(orderNumber), 2) = {half}").write.parquet(f"{work}/landing/{half}")
        for _ in range(2):
            append.start_bronze_append(spark, f"{work}/landing/*", src.ORDER_DETAILS,
                                       f"{work}/bronze", f"{work}/checkpoint",
                                       files_per_batch=1).awaitTermination()
    assert spark_rows(append.read_bronze_append(spark, f"{work}/bronze")) == spark_rows(
        to_bronze(lines, src.ORDER_DETAILS))


def test_statuses_of_all_extracts_one_file_at_a_time(spark, odd_dir):
    work = new_work_dir(spark, "test-stream")
    src.read_extracts(spark, odd_dir, src.ORDERS).repartition(5).write.parquet(f"{work}/landing/all")
    orders.start_order_status_counts(spark, f"{work}/landing/*", work,
                                     files_per_batch=1).awaitTermination()
    batch = jobs.silver_orders(spark, odd_dir).groupBy("STATUS").count().withColumnRenamed(
        "count", "ORDERS")
    assert spark_rows(latest.read_summary(spark, f"{work}/orders")) == spark_rows(batch)
