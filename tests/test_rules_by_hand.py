"""Business rules on rows whose verdict is plain to see.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tidewater.functions.rules import safe_divide
from tidewater.plans import quality

JAN, FEB = [dt.datetime(2024, m, 1, 2, tzinfo=dt.timezone.utc) for m in (1, 2)]
DAY = dt.date(2024, 1, 5)


def ids(df):
    return sorted(r[0] for r in df.collect())


def test_safe_divide(spark):
    rows = spark.createDataFrame([(6, 3), (6, 0), (6, None), (None, 3)], "a int, b int")
    for default in (0, None, -1.5):
        got = [r[0] for r in rows.select(safe_divide("a", "b", default)).collect()]
        assert got == [2, default, default, None]


def test_credit_limits(spark):
    rows = [(1, "a", None), (2, "b", Decimal(-1)), (3, "c", Decimal(0)), (4, "d", Decimal(500000)),
            (5, "e", Decimal("500000.01"))]
    df = spark.createDataFrame(rows, "CUSTOMER_NUMBER int, CUSTOMER_NAME string, "
                                     "CREDIT_LIMIT decimal(12,2)")
    assert ids(quality.check_credit_limit(df)) == [2, 5]


def test_revenue(spark):
    rows = [(1, "p", 2, Decimal(3), Decimal(6)), (2, "p", 0, Decimal(3), Decimal(0)),
            (3, "p", -2, Decimal(-3), Decimal(6)), (4, "p", 2, Decimal(0), Decimal(0)),
            (5, "p", None, Decimal(1), None)]
    df = spark.createDataFrame(rows, "ORDER_NUMBER int, PRODUCT_CODE string, QUANTITY_ORDERED int, "
                                     "PRICE_EACH decimal(12,2), LINE_REVENUE decimal(18,2)")
    assert ids(quality.check_positive_revenue(df)) == [2, 3, 4]


def test_orders_without_lines(spark):
    orders = spark.createDataFrame([(1, DAY, 7), (2, DAY, 7), (None, DAY, 7)],
                                   "ORDER_NUMBER int, ORDER_DATE date, CUSTOMER_NUMBER int")
    lines = spark.createDataFrame([(1,), (1,), (None,)], "ORDER_NUMBER int")
    assert {r[0] for r in quality.check_orders_have_lines(orders, lines).collect()} == {2, None}


def test_payment_amounts(spark):
    rows = [(i, "c", DAY, a and Decimal(a), "PAYMENT") for i, a in enumerate(
        ["1", "0", "150000", "150000.01", "-150000", "-150000.01", None])]
    df = spark.createDataFrame(rows, "CUSTOMER_NUMBER int, CHECK_NUMBER string, PAYMENT_DATE date, "
                                     "AMOUNT decimal(12,2), PAYMENT_TYPE string")
    assert ids(quality.check_payment_amount(df)) == [1, 3, 5]


def test_row_counts(spark):
    assert quality.check_customer_rowcount(spark.range(3), spark.range(3)).count() == 0
    got = quality.check_customer_rowcount(spark.range(5), spark.range(3)).first()
    assert (got.BRONZE_ROWS, got.SILVER_ROWS, got.DIFFERENCE) == (5, 3, 2)


def test_statuses(spark):
    rows = [(1, "SHIPPED", DAY), (2, "LOST", DAY), (3, None, DAY), (4, "shipped", DAY)]
    df = spark.createDataFrame(rows, "ORDER_NUMBER int, STATUS string, ORDER_DATE date")
    assert ids(quality.check_order_status(df)) == [2, 4]


def test_current_products(spark):
    rows = [("a", True), ("a", False), ("b", True), ("b", True), ("c", False)]
    df = spark.createDataFrame(rows, "PRODUCT_CODE string, IS_CURRENT boolean")
    assert ids(quality.check_one_current_product(df)) == ["b"]
