"""Streaming summaries of landed order and payment extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.text import clean_upper
from tidewater.sources import extracts as src
from tidewater.streaming.append import read_landed
from tidewater.streaming.latest import maintain_latest


def _newest_first(table: src.SourceTable) -> list[str]:
    """Load time, then the remaining columns in source order."""
    return [src.LOAD_TIME, *[c for c in table.columns if c not in (*table.keys, src.LOAD_TIME)]]


def status_counts(orders: DataFrame) -> DataFrame:
    return orders.groupBy(clean_upper("status").alias("STATUS")).agg(
        F.count(F.lit(1)).alias("ORDERS"))


def daily_payments(payments: DataFrame) -> DataFrame:
    amount = F.col("amount")
    return payments.groupBy(F.col("paymentDate").alias("PAYMENT_DATE")).agg(
        F.count_if(amount >= 0).alias("PAYMENTS"), F.count_if(amount < 0).alias("REFUNDS"),
        F.sum(amount).cast("decimal(18,2)").alias("NET_AMOUNT"))


def start_order_status_counts(spark: SparkSession, landing_dir: str, work_dir: str,
                              files_per_batch: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Keep the number of orders in each status, by each order's newest row."""
    return maintain_latest(read_landed(spark, landing_dir, src.ORDERS, files_per_batch),
                           src.ORDERS.keys, _newest_first(src.ORDERS), status_counts,
                           f"{work_dir}/orders", f"{work_dir}/checkpoint", available_now)


def start_payments_daily(spark: SparkSession, landing_dir: str, work_dir: str,
                         files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Keep daily payment and refund counts and net amounts, each check counted
    once (its newest delivery), late deliveries included."""
    return maintain_latest(read_landed(spark, landing_dir, src.PAYMENTS, files_per_batch),
                           src.PAYMENTS.keys, _newest_first(src.PAYMENTS), daily_payments,
                           f"{work_dir}/payments", f"{work_dir}/checkpoint", available_now)
