"""Silver models: one cleaned row per business key.

Each model takes bronze-shaped rows (upper snake case, ``_LOADED_AT``,
``_SOURCE_TABLE``), keeps the newest row per key and applies its cleaning
rules.  With ``by_load=True`` the newest row is kept per key *and* load, which
cleans every extract separately (the batches of the history snapshots).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import rules
from tidewater.functions.text import clean_text, clean_upper, region_of, title_case
from tidewater.operators.dedupe import latest_per_key

LOADED = "_LOADED_AT"
SOURCE = "_SOURCE_TABLE"
AUDIT = [LOADED, SOURCE]


def _newest(bronze: DataFrame, keys: Sequence[str], by_load: bool) -> DataFrame:
    tie_break = [c for c in bronze.columns if c not in keys and c not in AUDIT]
    part = list(keys) + ([LOADED] if by_load else [])
    return latest_per_key(bronze, part, order_by=LOADED, tie_break=tie_break)


def _finish(df: DataFrame, cols: list[Column | str], run_ts) -> DataFrame:
    out = cols + [F.col(LOADED), F.col(SOURCE)]
    if run_ts is not None:
        out.append(F.lit(run_ts).cast("timestamp").alias("PROCESSED_AT"))
    return df.select(*out)


def silver_customers(bronze: DataFrame, run_ts: dt.datetime | None,
                     by_load: bool = False) -> DataFrame:
    """Customers: names title-cased, state and country upper-cased, contact
    fields trimmed, non-positive limits nulled, region from the cleaned
    country, and flags for raw values that were missing."""
    df = _newest(bronze, ["CUSTOMER_NUMBER"], by_load)
    country = clean_upper("COUNTRY")
    return _finish(df, [
        "CUSTOMER_NUMBER",
        title_case("CUSTOMER_NAME").alias("CUSTOMER_NAME"),
        title_case("CONTACT_LAST_NAME").alias("CONTACT_LAST_NAME"),
        title_case("CONTACT_FIRST_NAME").alias("CONTACT_FIRST_NAME"),
        clean_text("PHONE").alias("PHONE"),
        clean_text("ADDRESS_LINE_1").alias("ADDRESS_LINE_1"),
        clean_text("ADDRESS_LINE_2").alias("ADDRESS_LINE_2"),
        title_case("CITY").alias("CITY"),
        clean_upper("STATE").alias("STATE"),
        clean_text("POSTAL_CODE").alias("POSTAL_CODE"),
        country.alias("COUNTRY"),
        "SALES_REP_EMPLOYEE_NUMBER",
        rules.positive_or_null("CREDIT_LIMIT").alias("CREDIT_LIMIT"),
        region_of(country).alias("REGION"),
        F.col("PHONE").isNull().alias("IS_MISSING_PHONE"),
        F.col("CREDIT_LIMIT").isNull().alias("IS_MISSING_CREDIT_LIMIT"),
    ], run_ts)


def silver_employees(bronze: DataFrame, run_ts: dt.datetime | None,
                     by_load: bool = False) -> DataFrame:
    """Employees: names title-cased, title upper-cased, contact fields
    trimmed, manager renamed, and a sales-role flag from the title."""
    df = _newest(bronze, ["EMPLOYEE_NUMBER"], by_load)
    title = clean_upper("JOB_TITLE")
    return _finish(df, [
        "EMPLOYEE_NUMBER",
        title_case("LAST_NAME").alias("LAST_NAME"),
        title_case("FIRST_NAME").alias("FIRST_NAME"),
        clean_text("EXTENSION").alias("PHONE_EXTENSION"),
        clean_text("EMAIL").alias("EMAIL"),
        "OFFICE_CODE",
        F.col("REPORTS_TO").alias("MANAGER_EMPLOYEE_NUMBER"),
        title.alias("JOB_TITLE"),
        F.coalesce(title.contains("SALES"), F.lit(False)).alias("IS_SALES_ROLE"),
    ], run_ts)


def silver_offices(bronze: DataFrame, run_ts: dt.datetime | None,
                   by_load: bool = False) -> DataFrame:
    """Offices: city and territory title-cased, state and country
    upper-cased, contact fields trimmed, region from the cleaned country."""
    df = _newest(bronze, ["OFFICE_CODE"], by_load)
    country = clean_upper("COUNTRY")
    return _finish(df, [
        "OFFICE_CODE",
        title_case("CITY").alias("CITY"),
        clean_text("PHONE").alias("PHONE"),
        clean_text("ADDRESS_LINE_1").alias("ADDRESS_LINE_1"),
        clean_text("ADDRESS_LINE_2").alias("ADDRESS_LINE_2"),
        clean_upper("STATE").alias("STATE"),
        country.alias("COUNTRY"),
        clean_text("POSTAL_CODE").alias("POSTAL_CODE"),
        title_case("TERRITORY").alias("TERRITORY"),
        region_of(country).alias("REGION"),
    ], run_ts)


def silver_orders(bronze: DataFrame, as_of: dt.date, run_ts: dt.datetime | None,
                  by_load: bool = False) -> DataFrame:
    """Orders at their latest state: status normalized, shipping and
    required lead times, and late, cancelled and open flags."""
    df = _newest(bronze, ["ORDER_NUMBER"], by_load)
    status = clean_upper("STATUS")
    return _finish(df, [
        "ORDER_NUMBER", "ORDER_DATE", "REQUIRED_DATE", "SHIPPED_DATE",
        status.alias("STATUS"),
        clean_text("COMMENTS").alias("COMMENTS"),
        "CUSTOMER_NUMBER",
        F.datediff("SHIPPED_DATE", "ORDER_DATE").alias("DAYS_TO_SHIP"),
        F.datediff("REQUIRED_DATE", "ORDER_DATE").alias("DAYS_TO_REQUIRED"),
        rules.is_late("SHIPPED_DATE", "REQUIRED_DATE", as_of).alias("IS_LATE"),
        rules.is_flag(status, ["CANCELLED"]).alias("IS_CANCELLED"),
        rules.is_flag(status, rules.OPEN_STATUSES).alias("IS_OPEN_ORDER"),
    ], run_ts)


def line_revenue(qty: Column | str = "QUANTITY_ORDERED",
                 price: Column | str = "PRICE_EACH") -> Column:
    """Quantity times unit price, exact, as decimal(18,2)."""
    q = F.col(qty) if isinstance(qty, str) else qty
    p = F.col(price) if isinstance(price, str) else price
    return (q.cast("decimal(10,0)") * p).cast("decimal(18,2)")


def silver_order_items(bronze: DataFrame, run_ts: dt.datetime | None,
                       by_load: bool = False) -> DataFrame:
    """Order lines, one per order and product, with exact line revenue."""
    df = _newest(bronze, ["ORDER_NUMBER", "PRODUCT_CODE"], by_load)
    return _finish(df, [
        "ORDER_NUMBER", "PRODUCT_CODE", "QUANTITY_ORDERED", "PRICE_EACH",
        "ORDER_LINE_NUMBER", line_revenue().alias("LINE_REVENUE"),
    ], run_ts)


def silver_payments(bronze: DataFrame, run_ts: dt.datetime | None,
                    by_load: bool = False) -> DataFrame:
    """Payments, one per customer and check, labelled payment or refund."""
    df = _newest(bronze, ["CUSTOMER_NUMBER", "CHECK_NUMBER"], by_load)
    return _finish(df, [
        "CUSTOMER_NUMBER", "CHECK_NUMBER", "PAYMENT_DATE", "AMOUNT",
        rules.payment_type("AMOUNT").alias("PAYMENT_TYPE"),
    ], run_ts)


def silver_products(bronze: DataFrame, run_ts: dt.datetime | None,
                    by_load: bool = False) -> DataFrame:
    """Products: name and vendor title-cased, descriptive fields trimmed,
    markup on cost and a stock status."""
    df = _newest(bronze, ["PRODUCT_CODE"], by_load)
    return _finish(df, [
        "PRODUCT_CODE",
        title_case("PRODUCT_NAME").alias("PRODUCT_NAME"),
        clean_text("PRODUCT_LINE").alias("PRODUCT_LINE"),
        clean_text("PRODUCT_SCALE").alias("PRODUCT_SCALE"),
        title_case("PRODUCT_VENDOR").alias("PRODUCT_VENDOR"),
        clean_text("PRODUCT_DESCRIPTION").alias("PRODUCT_DESCRIPTION"),
        "QUANTITY_IN_STOCK", "BUY_PRICE", "MSRP",
        rules.pct_of(F.col("MSRP") - F.col("BUY_PRICE"), "BUY_PRICE").alias("PROFIT_MARGIN_PCT"),
        rules.silver_stock_status("QUANTITY_IN_STOCK").alias("STOCK_STATUS"),
    ], run_ts)


def silver_product_lines(bronze: DataFrame, run_ts: dt.datetime | None,
                         by_load: bool = False) -> DataFrame:
    """Product lines: descriptions trimmed; the key and image untouched."""
    df = _newest(bronze, ["PRODUCT_LINE"], by_load)
    return _finish(df, [
        "PRODUCT_LINE",
        clean_text("TEXT_DESCRIPTION").alias("TEXT_DESCRIPTION"),
        clean_text("HTML_DESCRIPTION").alias("HTML_DESCRIPTION"),
        "IMAGE",
    ], run_ts)
