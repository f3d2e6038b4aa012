"""Reporting lines: manager chains and sales rolled up the hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.hierarchy import resolve_chains

MONEY = "decimal(18,2)"


def employee_hierarchy(employees: DataFrame) -> DataFrame:
    """Every employee's chain of managers with top, depth and status (OK,
    BROKEN for a manager not on file, CYCLE for a loop)."""
    chains = resolve_chains(employees, "EMPLOYEE_NUMBER", "MANAGER_EMPLOYEE_NUMBER")
    return chains.select("EMPLOYEE_NUMBER", F.col("TOP").alias("TOP_EMPLOYEE_NUMBER"),
                         "DEPTH", "PATH", "CHAIN_STATUS")


def manager_sales_rollup(fact: DataFrame, dim_customer: DataFrame, employees: DataFrame,
                         hierarchy: DataFrame) -> DataFrame:
    """Each employee's own customers' revenue, the revenue of everyone below
    them (each rep's revenue counted once for every employee on its path),
    and how many employees report to them directly or not."""
    direct = (fact.select("CUSTOMER_KEY", "LINE_REVENUE")
              .join(dim_customer.select("CUSTOMER_KEY", "SALES_REP_EMPLOYEE_NUMBER"), "CUSTOMER_KEY")
              .groupBy(F.col("SALES_REP_EMPLOYEE_NUMBER").alias("EMPLOYEE_NUMBER"))
              .agg(F.sum("LINE_REVENUE").alias("DIRECT")))
    paths = hierarchy.select("EMPLOYEE_NUMBER", F.posexplode(F.array_distinct("PATH"))
                             .alias("pos", "ANCESTOR"))
    total = (paths.join(direct, "EMPLOYEE_NUMBER")
             .groupBy("ANCESTOR").agg(F.sum("DIRECT").alias("TOTAL")))
    below = (paths.where(F.col("ANCESTOR") != F.col("EMPLOYEE_NUMBER"))
             .groupBy("ANCESTOR").agg(F.count_distinct("EMPLOYEE_NUMBER").alias("BELOW")))
    zero = F.lit(0).cast(MONEY)
    return (employees.select("EMPLOYEE_NUMBER")
            .join(direct, "EMPLOYEE_NUMBER", "left")
            .join(total.withColumnRenamed("ANCESTOR", "EMPLOYEE_NUMBER"), "EMPLOYEE_NUMBER", "left")
            .join(below.withColumnRenamed("ANCESTOR", "EMPLOYEE_NUMBER"), "EMPLOYEE_NUMBER", "left")
            .select("EMPLOYEE_NUMBER",
                    F.coalesce(F.col("DIRECT").cast(MONEY), zero).alias("DIRECT_REVENUE"),
                    F.coalesce(F.col("TOTAL").cast(MONEY), zero).alias("TOTAL_REVENUE"),
                    F.coalesce("BELOW", F.lit(0)).cast("bigint").alias("REPORTS_BELOW")))
