"""Cleaning rules, bands, keys and names, pinned on hand-made values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewater.functions import rules
from tidewater.functions.keys import date_key, surrogate_key
from tidewater.functions.text import clean_text, clean_upper, full_name, region_of, title_case
from tidewater.sources.bronze import bronze_columns
from tidewater.sources.extracts import BRONZE_COLUMNS, SOURCES


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_every_source_column_has_a_bronze_name():
    for table in SOURCES.values():
        names = [BRONZE_COLUMNS[c] for c in table.columns]
        assert len(set(names)) == len(names)


def test_bronze_columns_reject_unknown_and_repeated_names(spark):
    with pytest.raises(KeyError):
        bronze_columns(spark.createDataFrame([(1,)], "unitPrice int"))
    with pytest.raises(ValueError):
        bronze_columns(spark.createDataFrame([(1, 2)], "city int, city int"))


@pytest.mark.parametrize("raw,expected", [
    (" a ", "a"), ("  ", None), (None, None), ("\ta\t", "\ta\t"),
])
def test_clean_text(spark, raw, expected):
    assert one(spark, clean_text("v"), raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("JEAN-LUC o'hara", "Jean-Luc O'hara"),
    ("  falcon miniatures co.  ", "Falcon Miniatures Co."),
    ("o'hara jean-luc a.b. (co) 1st", "O'hara Jean-Luc A.B. (Co) 1st"),
    ("ÉCOLE straße", "École Straße"),
    ("a/b|c_d", "A/B|C_D"),
    ("", None), (None, None),
])
def test_title_case(spark, raw, expected):
    assert one(spark, title_case("v"), raw) == expected


def test_upper_uses_unicode_rules(spark):
    assert one(spark, clean_upper("v"), " straße ") == "STRASSE"


@pytest.mark.parametrize("country,region", [
    ("FRANCE", "EMEA"), ("NORWAY", "EMEA"), ("ITALY", "OTHER"), (None, "OTHER"),
    ("USA", "NA"), ("HONG KONG", "APAC"), ("HONG  KONG", "OTHER"),
])
def test_region(spark, country, region):
    assert one(spark, region_of("v"), country) == region


@pytest.mark.parametrize("limit,tier", [
    (Decimal("24999.99"), "Bronze"), (Decimal("25000"), "Silver"), (Decimal("50000"), "Gold"),
    (Decimal("100000"), "Platinum"), (None, "Bronze"),
])
def test_credit_tier(spark, limit, tier):
    assert one(spark, rules.credit_tier("v"), limit, "v decimal(12,2)") == tier


@pytest.mark.parametrize("qty,silver,gold", [
    (-1, "LOW_STOCK", "Low Stock"), (0, "OUT_OF_STOCK", "Out of Stock"),
    (99, "LOW_STOCK", "Low Stock"), (100, "MEDIUM_STOCK", "Normal Stock"),
    (500, "HIGH_STOCK", "High Stock"), (None, "UNKNOWN", "High Stock"),
])
def test_stock_status(spark, qty, silver, gold):
    assert one(spark, rules.silver_stock_status("v"), qty, "v int") == silver
    assert one(spark, rules.gold_stock_status("v"), qty, "v int") == gold


@pytest.mark.parametrize("title,level", [
    ("PRESIDENT", "Executive"), ("VP SALES", "Management"), ("Sales Manager (NA)", "Management"),
    ("SALES REP", "Staff"), (None, "Staff"),
])
def test_job_level(spark, title, level):
    assert one(spark, rules.job_level("v"), title) == level


def test_margin_rounds_half_up_and_skips_zero_basis(spark):
    df = spark.createDataFrame(
        [(Decimal("100.00"), Decimal("50.00")), (Decimal("100.00"), Decimal("0.00")),
         (Decimal("1.00"), Decimal("3.00")), (Decimal("2.00"), Decimal("3.00"))],
        "msrp decimal(12,2), buy decimal(12,2)")
    out = df.select(rules.pct_of(F.col("msrp") - F.col("buy"), "buy").alias("on_cost"),
                    rules.pct_of(F.col("msrp") - F.col("buy"), "msrp").alias("on_price")).collect()
    assert [(r.on_cost, r.on_price) for r in out] == [
        (Decimal("100.00"), Decimal("50.00")), (None, Decimal("100.00")),
        (Decimal("-66.67"), Decimal("-200.00")), (Decimal("-33.33"), Decimal("-50.00"))]


def test_late_flag(spark):
    as_of = dt.date(2024, 6, 30)
    df = spark.createDataFrame([
        (dt.date(2024, 6, 10), dt.date(2024, 6, 10)),
        (dt.date(2024, 6, 11), dt.date(2024, 6, 10)),
        (None, dt.date(2024, 6, 30)),
        (None, dt.date(2024, 6, 29)),
        (None, None),
    ], "shipped date, required date")
    got = [r[0] for r in df.select(rules.is_late("shipped", "required", as_of)).collect()]
    assert got == [False, True, False, True, False]


def test_surrogate_key_hashes_null_as_empty(spark):
    df = spark.createDataFrame([(7, 1), (7, None)], "a long, b int")
    got = [r[0] for r in df.select(surrogate_key(["a", "b"])).collect()]
    assert got == ["b59af34038793fcbce335799b13e1737", "cfb1bbd7df7017d72fb81178bfb25133"]


def test_date_key_and_full_name(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3), "Ana", None)], "d date, f string, l string")
    r = df.select(date_key("d").alias("k"), full_name("f", "l").alias("n")).first()
    assert r.k == 20210103 and r.n is None
