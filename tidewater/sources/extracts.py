"""Declared schemas and readers for the operational extracts.

Each source table arrives as a series of extracts stamped with ``loadTime``.
Full-extract tables (customers, employees, offices, products, product lines)
deliver a complete copy each time; incremental tables (orders, order lines,
payments) deliver only new or changed rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.generations import file_system

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_TS = T.TimestampType()
_MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class SourceTable:
    """One operational table: its schema, business key and load pattern."""

    name: str
    entity: str
    bronze_name: str
    keys: tuple[str, ...]
    full_extract: bool
    schema: T.StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


LOAD_TIME = "loadTime"
SOURCE_PREFIX = "src_"

#: Name in bronze tables of every source column.
BRONZE_COLUMNS = {
    "customerNumber": "CUSTOMER_NUMBER", "customerName": "CUSTOMER_NAME",
    "contactLastName": "CONTACT_LAST_NAME", "contactFirstName": "CONTACT_FIRST_NAME",
    "phone": "PHONE", "addressLine1": "ADDRESS_LINE_1", "addressLine2": "ADDRESS_LINE_2",
    "city": "CITY", "state": "STATE", "postalCode": "POSTAL_CODE", "country": "COUNTRY",
    "salesRepEmployeeNumber": "SALES_REP_EMPLOYEE_NUMBER", "creditLimit": "CREDIT_LIMIT",
    "loadTime": "_LOADED_AT", "employeeNumber": "EMPLOYEE_NUMBER", "lastName": "LAST_NAME",
    "firstName": "FIRST_NAME", "extension": "EXTENSION", "email": "EMAIL",
    "officeCode": "OFFICE_CODE", "reportsTo": "REPORTS_TO", "jobTitle": "JOB_TITLE",
    "territory": "TERRITORY", "orderNumber": "ORDER_NUMBER", "orderDate": "ORDER_DATE",
    "requiredDate": "REQUIRED_DATE", "shippedDate": "SHIPPED_DATE", "status": "STATUS",
    "comments": "COMMENTS", "productCode": "PRODUCT_CODE", "quantityOrdered": "QUANTITY_ORDERED",
    "priceEach": "PRICE_EACH", "orderLineNumber": "ORDER_LINE_NUMBER",
    "checkNumber": "CHECK_NUMBER", "paymentDate": "PAYMENT_DATE", "amount": "AMOUNT",
    "productName": "PRODUCT_NAME", "productLine": "PRODUCT_LINE", "productScale": "PRODUCT_SCALE",
    "productVendor": "PRODUCT_VENDOR", "productDescription": "PRODUCT_DESCRIPTION",
    "quantityInStock": "QUANTITY_IN_STOCK", "buyPrice": "BUY_PRICE", "MSRP": "MSRP",
    "textDescription": "TEXT_DESCRIPTION", "htmlDescription": "HTML_DESCRIPTION",
    "image": "IMAGE",
}

CUSTOMERS = SourceTable(
    "src_customers", "customers", "CUSTOMERS", ("customerNumber",), True,
    _schema(("customerNumber", _L), ("customerName", _S), ("contactLastName", _S),
            ("contactFirstName", _S), ("phone", _S), ("addressLine1", _S),
            ("addressLine2", _S), ("city", _S), ("state", _S), ("postalCode", _S),
            ("country", _S), ("salesRepEmployeeNumber", _L), ("creditLimit", _MONEY),
            (LOAD_TIME, _TS)))
EMPLOYEES = SourceTable(
    "src_employees", "employees", "EMPLOYEES", ("employeeNumber",), True,
    _schema(("employeeNumber", _L), ("lastName", _S), ("firstName", _S),
            ("extension", _S), ("email", _S), ("officeCode", _S), ("reportsTo", _L),
            ("jobTitle", _S), (LOAD_TIME, _TS)))
OFFICES = SourceTable(
    "src_offices", "offices", "OFFICES", ("officeCode",), True,
    _schema(("officeCode", _S), ("city", _S), ("phone", _S), ("addressLine1", _S),
            ("addressLine2", _S), ("state", _S), ("country", _S), ("postalCode", _S),
            ("territory", _S), (LOAD_TIME, _TS)))
ORDERS = SourceTable(
    "src_orders", "orders", "ORDERS", ("orderNumber",), False,
    _schema(("orderNumber", _L), ("orderDate", _D), ("requiredDate", _D),
            ("shippedDate", _D), ("status", _S), ("comments", _S),
            ("customerNumber", _L), (LOAD_TIME, _TS)))
ORDER_DETAILS = SourceTable(
    "src_orderdetails", "orderdetails", "ORDER_DETAILS", ("orderNumber", "productCode"),
    False,
    _schema(("orderNumber", _L), ("productCode", _S), ("quantityOrdered", _I),
            ("priceEach", _MONEY), ("orderLineNumber", _I), (LOAD_TIME, _TS)))
PAYMENTS = SourceTable(
    "src_payments", "payments", "PAYMENTS", ("customerNumber", "checkNumber"), False,
    _schema(("customerNumber", _L), ("checkNumber", _S), ("paymentDate", _D),
            ("amount", _MONEY), (LOAD_TIME, _TS)))
PRODUCTS = SourceTable(
    "src_products", "products", "PRODUCTS", ("productCode",), True,
    _schema(("productCode", _S), ("productName", _S), ("productLine", _S),
            ("productScale", _S), ("productVendor", _S), ("productDescription", _S),
            ("quantityInStock", _I), ("buyPrice", _MONEY), ("MSRP", _MONEY),
            (LOAD_TIME, _TS)))
PRODUCT_LINES = SourceTable(
    "src_productlines", "productlines", "PRODUCT_LINES", ("productLine",), True,
    _schema(("productLine", _S), ("textDescription", _S), ("htmlDescription", _S),
            ("image", T.BinaryType()), (LOAD_TIME, _TS)))

SOURCES: dict[str, SourceTable] = {
    t.name: t for t in (CUSTOMERS, EMPLOYEES, OFFICES, ORDERS, ORDER_DETAILS,
                        PAYMENTS, PRODUCTS, PRODUCT_LINES)
}


def source_path(root: str, table: SourceTable | str) -> str:
    name = table.name if isinstance(table, SourceTable) else table
    return f"{root.rstrip('/')}/{name}.parquet"


def read_extracts(spark: SparkSession, root: str, table: SourceTable) -> DataFrame:
    """Every delivered row of a source table, read with its declared schema."""
    return spark.read.schema(table.schema).parquet(source_path(root, table))


def read_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The extracts found in a folder, by source name.

    Every ``src_`` table of the folder must be declared here; one that isn't
    raises, so that a new source is not ignored.  A declared table that isn't
    there (yet) is empty.  Other files are no extracts and don't count.
    """
    fs, folder, _ = file_system(spark, root)
    found = {s.getPath().getName().removesuffix(".parquet") for s in fs.listStatus(folder)}
    unknown = {name for name in found if name.startswith(SOURCE_PREFIX)} - set(SOURCES)
    if unknown:
        raise ValueError(f"no schema is declared for {sorted(unknown)} in {root}")
    return {name: read_extracts(spark, root, table) if name in found
            else spark.createDataFrame([], table.schema) for name, table in SOURCES.items()}


def latest_load_time(extracts: DataFrame, load_col: str = LOAD_TIME) -> Column:
    """The greatest load time as a scalar subquery (evaluated once per query)."""
    return extracts.select(F.max(load_col)).scalar()


def latest_extract(extracts: DataFrame, load_col: str = LOAD_TIME) -> DataFrame:
    """Rows of the most recent extract only."""
    return extracts.where(F.col(load_col) == latest_load_time(extracts, load_col))


def bronze_rows(extracts: DataFrame, table: SourceTable,
                load_col: str = LOAD_TIME) -> DataFrame:
    """The rows a bronze load keeps: the latest copy of a full-extract table,
    or every delivered row of an incremental table.  Repeated rows stay."""
    return latest_extract(extracts, load_col) if table.full_extract else extracts
