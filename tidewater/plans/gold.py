"""Gold star schema: versioned dimensions, the calendar and two facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import rules
from tidewater.functions.keys import date_key, surrogate_key
from tidewater.functions.text import full_name
from tidewater.operators.joins import lookup
from tidewater.operators.scd2 import UPDATED_AT, dimension_key, validity
from tidewater.plans.history import CUSTOMER_HISTORY, EMPLOYEE_HISTORY, PRODUCT_HISTORY
from tidewater.plans.settings import OPEN_END

_VALIDITY = ["VALID_FROM", "VALID_TO", "IS_CURRENT", "VERSION_NUMBER"]


def _audit(run_ts) -> list:
    return [F.col("_LOADED_AT").alias("SOURCE_LOADED_AT"),
            F.col("_SOURCE_TABLE").alias("SOURCE_TABLE"),
            F.col(UPDATED_AT).alias("SNAPSHOT_UPDATED_AT"),
            F.lit(run_ts).cast("timestamp").alias("PROCESSED_AT")]


def dim_customer_scd2(history: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Customer versions with surrogate key, full contact name and credit tier."""
    spec = CUSTOMER_HISTORY
    v = validity(history, spec.keys, OPEN_END)
    return v.select(
        dimension_key(spec.keys).alias("CUSTOMER_KEY"), *spec.keys, *spec.tracked,
        full_name("CONTACT_FIRST_NAME", "CONTACT_LAST_NAME").alias("CONTACT_FULL_NAME"),
        rules.credit_tier("CREDIT_LIMIT").alias("CREDIT_TIER"),
        *_VALIDITY, *_audit(run_ts))


def dim_product_scd2(history: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Product versions with margin on list price, price category and stock
    status (dimension meanings)."""
    spec = PRODUCT_HISTORY
    v = validity(history, spec.keys, OPEN_END)
    return v.select(
        dimension_key(spec.keys).alias("PRODUCT_KEY"), *spec.keys, *spec.tracked,
        rules.pct_of(F.col("MSRP") - F.col("BUY_PRICE"), "MSRP").alias("PROFIT_MARGIN_PCT"),
        rules.price_category("MSRP").alias("PRICE_CATEGORY"),
        rules.gold_stock_status("QUANTITY_IN_STOCK").alias("STOCK_STATUS"),
        *_VALIDITY, *_audit(run_ts))


def dim_employee_scd2(history: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Employee versions with full name, job level and manager flag."""
    spec = EMPLOYEE_HISTORY
    v = validity(history, spec.keys, OPEN_END)
    level = rules.job_level("JOB_TITLE")
    return v.select(
        dimension_key(spec.keys).alias("EMPLOYEE_KEY"), *spec.keys, *spec.tracked,
        full_name("FIRST_NAME", "LAST_NAME").alias("FULL_NAME"),
        level.alias("JOB_LEVEL"), (level != F.lit("Staff")).alias("IS_MANAGER"),
        *_VALIDITY, *_audit(run_ts))


def current_rows(dim: DataFrame) -> DataFrame:
    """Each entity's open version."""
    return dim.where(F.col("IS_CURRENT"))


def date_bounds(orders: DataFrame, as_of: dt.date, pad_before: int = 1095,
                pad_after: int = 365) -> DataFrame:
    """One row: earliest order date and latest activity (shipped date, or
    order date while unshipped); defaults around ``as_of`` without orders."""
    d = F.lit(as_of).cast("date")
    return orders.agg(
        F.coalesce(F.min("ORDER_DATE"), F.date_sub(d, pad_before)).alias("lo"),
        F.coalesce(F.max(F.coalesce("SHIPPED_DATE", "ORDER_DATE")),
                   F.date_add(d, pad_after)).alias("hi"))


def dim_date(orders: DataFrame, as_of: dt.date, run_ts: dt.datetime,
             pad_days: int = 365) -> DataFrame:
    """The calendar: every day from the first order to a year past the last
    activity, with keys, English names, ISO weeks and weekend flags.

    The day list is generated from two dates, so its size depends on the
    span of business dates rather than on the number of orders.
    """
    bounds = date_bounds(orders, as_of)
    days = bounds.select(F.explode(F.sequence("lo", F.date_add("hi", pad_days))).alias("DATE_DAY"))
    d = F.col("DATE_DAY")
    return days.select(
        date_key(d).alias("DATE_KEY"), d,
        F.year(d).alias("YEAR_NUMBER"), F.month(d).alias("MONTH_NUMBER"),
        F.dayofmonth(d).alias("DAY_NUMBER"),
        F.date_format(d, "yyyy-MM-dd").alias("DATE_ISO"),
        F.date_format(d, "MMM").alias("MONTH_NAME_SHORT"),
        F.date_format(d, "MMMM").alias("MONTH_NAME"),
        F.date_format(d, "EEE").alias("WEEKDAY_SHORT"),
        F.date_format(d, "EEEE").alias("WEEKDAY_NAME"),
        F.quarter(d).alias("QUARTER_NUMBER"),
        F.weekofyear(d).alias("WEEK_OF_YEAR"),
        F.dayofweek(d).isin(1, 7).alias("IS_WEEKEND"),
        F.lit(run_ts).cast("timestamp").alias("PROCESSED_AT"))


def _money(c) -> F.Column:
    return c.cast("decimal(18,2)")


def fact_order_items(items: DataFrame, orders: DataFrame, dim_customer: DataFrame,
                     dim_product: DataFrame, as_of: dt.date,
                     run_ts: dt.datetime) -> DataFrame:
    """Order-line fact: lines of uncancelled orders keyed to the current
    customer and product versions, with revenue, cost, profit and margin.

    Orders meet their customer first (orders are a ninth of the lines), so
    the large line table is shuffled once by order and once by product.  One
    customer or product may hold a large share of the rows; ``lookup`` lets
    Spark split it.
    """
    customers = current_rows(dim_customer).select("CUSTOMER_NUMBER", "CUSTOMER_KEY")
    products = current_rows(dim_product).select("PRODUCT_CODE", "PRODUCT_KEY", "BUY_PRICE")
    headers = (orders.where(~F.col("IS_CANCELLED"))
               .select("ORDER_NUMBER", "CUSTOMER_NUMBER", "ORDER_DATE", "REQUIRED_DATE",
                       "SHIPPED_DATE", "STATUS", "IS_LATE", "IS_OPEN_ORDER"))
    headers = lookup(headers, customers, "CUSTOMER_NUMBER")
    lines = (items.select("ORDER_NUMBER", "PRODUCT_CODE", "ORDER_LINE_NUMBER",
                          "QUANTITY_ORDERED", "PRICE_EACH", "LINE_REVENUE")
             .join(headers, "ORDER_NUMBER"))
    lines = lookup(lines, products, "PRODUCT_CODE")
    qty = F.col("QUANTITY_ORDERED").cast("decimal(10,0)")
    revenue = F.col("LINE_REVENUE")
    profit = _money(qty * (F.col("PRICE_EACH") - F.col("BUY_PRICE")))
    return lines.select(
        surrogate_key(["ORDER_NUMBER", "ORDER_LINE_NUMBER"]).alias("ORDER_ITEM_KEY"),
        "ORDER_NUMBER", "ORDER_LINE_NUMBER", "CUSTOMER_KEY", "PRODUCT_KEY",
        date_key("ORDER_DATE").alias("ORDER_DATE_KEY"),
        date_key("REQUIRED_DATE").alias("REQUIRED_DATE_KEY"),
        date_key("SHIPPED_DATE").alias("SHIPPED_DATE_KEY"),
        "QUANTITY_ORDERED", "PRICE_EACH", "LINE_REVENUE", "BUY_PRICE",
        _money(qty * F.col("BUY_PRICE")).alias("LINE_COST"),
        profit.alias("LINE_PROFIT"),
        rules.pct_of(profit, revenue).alias("LINE_MARGIN_PCT"),
        F.datediff(F.coalesce("SHIPPED_DATE", F.lit(as_of).cast("date")),
                   "ORDER_DATE").alias("DAYS_TO_SHIP"),
        F.col("STATUS").alias("ORDER_STATUS"), "IS_LATE", "IS_OPEN_ORDER",
        "ORDER_DATE", "REQUIRED_DATE", "SHIPPED_DATE",
        F.lit(run_ts).cast("timestamp").alias("PROCESSED_AT"))


def fact_customer_payments(payments: DataFrame, dim_customer: DataFrame,
                           run_ts: dt.datetime) -> DataFrame:
    """Payment fact: payments of customers with a current version; refunds
    and zero amounts stay."""
    customers = current_rows(dim_customer).select("CUSTOMER_NUMBER", "CUSTOMER_KEY")
    return lookup(payments, customers, "CUSTOMER_NUMBER").select(
        surrogate_key(["CUSTOMER_NUMBER", "CHECK_NUMBER"]).alias("PAYMENT_KEY"),
        "CHECK_NUMBER", "CUSTOMER_KEY",
        date_key("PAYMENT_DATE").alias("PAYMENT_DATE_KEY"),
        "AMOUNT", "PAYMENT_TYPE", "PAYMENT_DATE",
        F.lit(run_ts).cast("timestamp").alias("PROCESSED_AT"))
