"""Reference SQL (DuckDB dialect) stating what the jobs compute.

Each constant is a complete query over the source tables registered as
views under their own names (``src_customers`` and so on).  The SQL is
written independently of the Spark code, from the definitions of the tables,
and tests compare the Spark jobs with it.  Percentages are rounded half up
in integer arithmetic, because DuckDB divides decimals as doubles.
"""

from __future__ import annotations

# Characters after which title case starts a new word (besides whitespace).
_DELIMS = r"""\s!?@"^#$&~_,.:;+\-*%/|\\\[\](){}<>"""
_RUN_TS = "TIMESTAMP '2024-07-01 00:00:00'"
_AS_OF = "DATE '2024-06-30'"
_OPEN_END = "TIMESTAMP '9999-12-31 00:00:00'"


def _trim(x: str) -> str:
    return f"nullif(trim({x}, ' '), '')"


def _upper(x: str) -> str:
    return f"upper({_trim(x)})"


def _title(x: str) -> str:
    pattern = f"[^{_DELIMS}]*[{_DELIMS}]?"
    return (f"array_to_string(list_transform(regexp_extract_all(lower({_trim(x)}), "
            f"'{pattern}'), lambda w: upper(w[1]) || w[2:]), '')")


def _region(country: str) -> str:
    return (f"CASE WHEN {country} IN ('USA', 'CANADA') THEN 'NA' "
            f"WHEN {country} IN ('DENMARK', 'FINLAND', 'FRANCE', 'GERMANY', 'NORWAY', 'SPAIN', "
            f"'SWEDEN', 'UK') THEN 'EMEA' "
            f"WHEN {country} IN ('AUSTRALIA', 'HONG KONG', 'JAPAN', 'SINGAPORE') THEN 'APAC' "
            f"ELSE 'OTHER' END")


def _pct(num: str, den: str) -> str:
    """num / den * 100 rounded half up to 2 places; NULL when den is 0."""
    n = f"CAST(round(({num}) * 100) AS HUGEINT)"
    d = f"CAST(round(({den}) * 100) AS HUGEINT)"
    return (f"CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) * "
            f"((20000 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DECIMAL(18,0)) / 100 END")


def _src(table: str, cols: list[str]) -> str:
    sel = ", ".join(cols)
    return f"SELECT {sel}, timezone('UTC', loadTime) AS loadTime FROM {table}"


_COLS = {
    "src_customers": ["customerNumber", "customerName", "contactLastName", "contactFirstName",
                      "phone", "addressLine1", "addressLine2", "city", "state", "postalCode",
                      "country", "salesRepEmployeeNumber", "creditLimit"],
    "src_employees": ["employeeNumber", "lastName", "firstName", "extension", "email",
                      "officeCode", "reportsTo", "jobTitle"],
    "src_offices": ["officeCode", "city", "phone", "addressLine1", "addressLine2", "state",
                    "country", "postalCode", "territory"],
    "src_orders": ["orderNumber", "orderDate", "requiredDate", "shippedDate", "status",
                   "comments", "customerNumber"],
    "src_orderdetails": ["orderNumber", "productCode", "quantityOrdered", "priceEach",
                         "orderLineNumber"],
    "src_payments": ["customerNumber", "checkNumber", "paymentDate", "amount"],
    "src_products": ["productCode", "productName", "productLine", "productScale",
                     "productVendor", "productDescription", "quantityInStock", "buyPrice", "MSRP"],
    "src_productlines": ["productLine", "textDescription", "htmlDescription", "image"],
}
_KEYS = {
    "src_customers": ["customerNumber"], "src_employees": ["employeeNumber"],
    "src_offices": ["officeCode"], "src_orders": ["orderNumber"],
    "src_orderdetails": ["orderNumber", "productCode"],
    "src_payments": ["customerNumber", "checkNumber"], "src_products": ["productCode"],
    "src_productlines": ["productLine"],
}
_FULL = {"src_customers", "src_employees", "src_offices", "src_products", "src_productlines"}


def _winners(table: str, per_load: bool = False, latest_only: bool | None = None) -> str:
    """Rows kept per key (and load): greatest loadTime, then greatest
    remaining columns in source order, NULLs last."""
    cols, keys = _COLS[table], _KEYS[table]
    latest = table in _FULL if latest_only is None else latest_only
    where = (f" WHERE loadTime = (SELECT max(loadTime) FROM ({_src(table, cols)}))"
             if latest else "")
    part = ", ".join(keys + (["loadTime"] if per_load else []))
    order = ", ".join(["loadTime DESC"] + [f"{c} DESC NULLS LAST" for c in cols if c not in keys])
    return (f"SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER (PARTITION BY {part} "
            f"ORDER BY {order}) AS __rn FROM ({_src(table, cols)}){where}) WHERE __rn = 1")


def silver_customers_select(per_load: bool = False) -> str:
    country = _upper("country")
    return f"""SELECT customerNumber AS CUSTOMER_NUMBER,
  {_title('customerName')} AS CUSTOMER_NAME, {_title('contactLastName')} AS CONTACT_LAST_NAME,
  {_title('contactFirstName')} AS CONTACT_FIRST_NAME, {_trim('phone')} AS PHONE,
  {_trim('addressLine1')} AS ADDRESS_LINE_1, {_trim('addressLine2')} AS ADDRESS_LINE_2,
  {_title('city')} AS CITY, {_upper('state')} AS STATE, {_trim('postalCode')} AS POSTAL_CODE,
  {country} AS COUNTRY, salesRepEmployeeNumber AS SALES_REP_EMPLOYEE_NUMBER,
  CASE WHEN creditLimit > 0 THEN creditLimit END AS CREDIT_LIMIT, {_region(country)} AS REGION,
  phone IS NULL AS IS_MISSING_PHONE, creditLimit IS NULL AS IS_MISSING_CREDIT_LIMIT,
  loadTime AS _LOADED_AT, 'customers' AS _SOURCE_TABLE, {_RUN_TS} AS PROCESSED_AT
FROM ({_winners('src_customers', per_load, False if per_load else None)})"""


def silver_employees_select(per_load: bool = False) -> str:
    title = _upper("jobTitle")
    return f"""SELECT employeeNumber AS EMPLOYEE_NUMBER, {_title('lastName')} AS LAST_NAME,
  {_title('firstName')} AS FIRST_NAME, {_trim('extension')} AS PHONE_EXTENSION,
  {_trim('email')} AS EMAIL, officeCode AS OFFICE_CODE, reportsTo AS MANAGER_EMPLOYEE_NUMBER,
  {title} AS JOB_TITLE, coalesce(contains({title}, 'SALES'), false) AS IS_SALES_ROLE,
  loadTime AS _LOADED_AT, 'employees' AS _SOURCE_TABLE, {_RUN_TS} AS PROCESSED_AT
FROM ({_winners('src_employees', per_load, False if per_load else None)})"""


def silver_products_select(per_load: bool = False) -> str:
    return f"""SELECT productCode AS PRODUCT_CODE, {_title('productName')} AS PRODUCT_NAME,
  {_trim('productLine')} AS PRODUCT_LINE, {_trim('productScale')} AS PRODUCT_SCALE,
  {_title('productVendor')} AS PRODUCT_VENDOR, {_trim('productDescription')} AS PRODUCT_DESCRIPTION,
  quantityInStock AS QUANTITY_IN_STOCK, buyPrice AS BUY_PRICE, MSRP,
  {_pct('MSRP - buyPrice', 'buyPrice')} AS PROFIT_MARGIN_PCT,
  CASE WHEN quantityInStock IS NULL THEN 'UNKNOWN' WHEN quantityInStock = 0 THEN 'OUT_OF_STOCK'
       WHEN quantityInStock < 100 THEN 'LOW_STOCK' WHEN quantityInStock < 500 THEN 'MEDIUM_STOCK'
       ELSE 'HIGH_STOCK' END AS STOCK_STATUS,
  loadTime AS _LOADED_AT, 'products' AS _SOURCE_TABLE, {_RUN_TS} AS PROCESSED_AT
FROM ({_winners('src_products', per_load, False if per_load else None)})"""


SILVER_OFFICES = f"""SELECT officeCode AS OFFICE_CODE, {_title('city')} AS CITY,
  {_trim('phone')} AS PHONE, {_trim('addressLine1')} AS ADDRESS_LINE_1,
  {_trim('addressLine2')} AS ADDRESS_LINE_2, {_upper('state')} AS STATE,
  {_upper('country')} AS COUNTRY, {_trim('postalCode')} AS POSTAL_CODE,
  {_title('territory')} AS TERRITORY, {_region(_upper('country'))} AS REGION,
  loadTime AS _LOADED_AT, 'offices' AS _SOURCE_TABLE, {_RUN_TS} AS PROCESSED_AT
FROM ({_winners('src_offices')})"""

SILVER_ORDERS = f"""SELECT orderNumber AS ORDER_NUMBER, orderDate AS ORDER_DATE,
  requiredDate AS REQUIRED_DATE, shippedDate AS SHIPPED_DATE, {_upper('status')} AS STATUS,
  {_trim('comments')} AS COMMENTS, customerNumber AS CUSTOMER_NUMBER,
  CAST(shippedDate - orderDate AS INTEGER) AS DAYS_TO_SHIP,
  CAST(requiredDate - orderDate AS INTEGER) AS DAYS_TO_REQUIRED,
  coalesce(coalesce(shippedDate, {_AS_OF}) > requiredDate, false) AS IS_LATE,
  coalesce({_upper('status')} = 'CANCELLED', false) AS IS_CANCELLED,
  coalesce({_upper('status')} IN ('IN PROCESS', 'ON HOLD', 'RESOLVED'), false) AS IS_OPEN_ORDER,
  loadTime AS _LOADED_AT, 'orders' AS _SOURCE_TABLE, {_RUN_TS} AS PROCESSED_AT
FROM ({_winners('src_orders')})"""

SILVER_ORDER_ITEMS = f"""SELECT orderNumber AS ORDER_NUMBER, productCode AS PRODUCT_CODE,
  quantityOrdered AS QUANTITY_ORDERED, priceEach AS PRICE_EACH,
  orderLineNumber AS ORDER_LINE_NUMBER,
  CAST(quantityOrdered * priceEach AS DECIMAL(18,2)) AS LINE_REVENUE,
  loadTime AS _LOADED_AT, 'orderdetails' AS _SOURCE_TABLE, {_RUN_TS} AS PROCESSED_AT
FROM ({_winners('src_orderdetails')})"""

SILVER_PAYMENTS = f"""SELECT customerNumber AS CUSTOMER_NUMBER, checkNumber AS CHECK_NUMBER,
  paymentDate AS PAYMENT_DATE, amount AS AMOUNT,
  CASE WHEN amount < 0 THEN 'REFUND' ELSE 'PAYMENT' END AS PAYMENT_TYPE,
  loadTime AS _LOADED_AT, 'payments' AS _SOURCE_TABLE, {_RUN_TS} AS PROCESSED_AT
FROM ({_winners('src_payments')})"""

SILVER_PRODUCT_LINES = f"""SELECT productLine AS PRODUCT_LINE,
  {_trim('textDescription')} AS TEXT_DESCRIPTION, {_trim('htmlDescription')} AS HTML_DESCRIPTION,
  image AS IMAGE, loadTime AS _LOADED_AT, 'productlines' AS _SOURCE_TABLE,
  {_RUN_TS} AS PROCESSED_AT
FROM ({_winners('src_productlines')})"""

SILVER_CUSTOMERS = silver_customers_select()
SILVER_EMPLOYEES = silver_employees_select()
SILVER_PRODUCTS = silver_products_select()


def _silver_ctes() -> str:
    return (f"so AS ({SILVER_ORDERS}), si AS ({SILVER_ORDER_ITEMS}), "
            f"sp AS ({SILVER_PAYMENTS}), sc AS ({SILVER_CUSTOMERS}), "
            f"spr AS ({SILVER_PRODUCTS}), "
            "oo AS (SELECT * FROM so WHERE NOT IS_CANCELLED)")


# -- history ------------------------------------------------------------------------

def _history(table: str, batches: str, key: str, tracked: list[str], carried: list[str]) -> str:
    """History after applying every extract in load order: a version starts
    where a key appears after a gap (or first) or its tracked values change,
    and ends at the load after its last consecutive appearance."""
    same = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in tracked)
    cols = ", ".join([key] + tracked + carried)
    return f"""WITH loads AS (
  SELECT t, row_number() OVER (ORDER BY t) AS idx, lead(t) OVER (ORDER BY t) AS nxt
  FROM (SELECT DISTINCT timezone('UTC', loadTime) AS t FROM {table})),
b AS (SELECT x.*, l.idx, l.nxt FROM ({batches}) x JOIN loads l ON x._LOADED_AT = l.t),
f AS (SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
                     OR NOT ({same}) THEN 1 ELSE 0 END AS opens
      FROM b WINDOW w AS (PARTITION BY {key} ORDER BY idx)),
g AS (SELECT *, sum(opens) OVER (PARTITION BY {key} ORDER BY idx
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ver FROM f),
e AS (SELECT m.k, m.v, l.nxt AS end_t
      FROM (SELECT {key} AS k, ver AS v, max(idx) AS last_idx FROM g GROUP BY {key}, ver) m
      JOIN loads l ON l.idx = m.last_idx)
SELECT {cols}, md5(CAST({key} AS VARCHAR) || '|' || strftime(_LOADED_AT, '%Y-%m-%d %H:%M:%S.%g'))
         AS SCD_ID, _LOADED_AT AS SCD_UPDATED_AT, _LOADED_AT AS SCD_VALID_FROM,
       e.end_t AS SCD_VALID_TO
FROM g JOIN e ON g.{key} = e.k AND g.ver = e.v WHERE opens = 1"""


CUSTOMERS_SNAPSHOT = _history(
    "src_customers", silver_customers_select(per_load=True), "CUSTOMER_NUMBER",
    ["CUSTOMER_NAME", "CONTACT_LAST_NAME", "CONTACT_FIRST_NAME", "PHONE", "ADDRESS_LINE_1",
     "ADDRESS_LINE_2", "CITY", "STATE", "POSTAL_CODE", "COUNTRY", "SALES_REP_EMPLOYEE_NUMBER",
     "CREDIT_LIMIT"],
    ["REGION", "IS_MISSING_PHONE", "IS_MISSING_CREDIT_LIMIT", "_LOADED_AT", "_SOURCE_TABLE"])

PRODUCTS_SNAPSHOT = _history(
    "src_products", silver_products_select(per_load=True), "PRODUCT_CODE",
    ["PRODUCT_NAME", "PRODUCT_LINE", "PRODUCT_SCALE", "PRODUCT_VENDOR", "PRODUCT_DESCRIPTION",
     "QUANTITY_IN_STOCK", "BUY_PRICE", "MSRP"],
    ["PROFIT_MARGIN_PCT", "STOCK_STATUS", "_LOADED_AT", "_SOURCE_TABLE"])

EMPLOYEES_SNAPSHOT = _history(
    "src_employees", silver_employees_select(per_load=True), "EMPLOYEE_NUMBER",
    ["LAST_NAME", "FIRST_NAME", "EMAIL", "PHONE_EXTENSION", "JOB_TITLE", "IS_SALES_ROLE",
     "OFFICE_CODE", "MANAGER_EMPLOYEE_NUMBER"],
    ["_LOADED_AT", "_SOURCE_TABLE"])


def _validity(key: str) -> str:
    return (f"SCD_VALID_FROM AS VALID_FROM, coalesce(SCD_VALID_TO, {_OPEN_END}) AS VALID_TO, "
            f"SCD_VALID_TO IS NULL AS IS_CURRENT, CAST(row_number() OVER (PARTITION BY {key} "
            f"ORDER BY SCD_VALID_FROM) AS INTEGER) AS VERSION_NUMBER, "
            f"_LOADED_AT AS SOURCE_LOADED_AT, _SOURCE_TABLE AS SOURCE_TABLE, "
            f"SCD_UPDATED_AT AS SNAPSHOT_UPDATED_AT, {_RUN_TS} AS PROCESSED_AT")


def _vkey(key: str) -> str:
    return f"md5(CAST({key} AS VARCHAR) || '-' || strftime(SCD_VALID_FROM, '%Y-%m-%d %H:%M:%S.%g'))"


DIM_CUSTOMER_SCD2 = f"""SELECT {_vkey('CUSTOMER_NUMBER')} AS CUSTOMER_KEY, CUSTOMER_NUMBER,
  CUSTOMER_NAME, CONTACT_LAST_NAME, CONTACT_FIRST_NAME, PHONE, ADDRESS_LINE_1, ADDRESS_LINE_2,
  CITY, STATE, POSTAL_CODE, COUNTRY, SALES_REP_EMPLOYEE_NUMBER, CREDIT_LIMIT,
  CONTACT_FIRST_NAME || ' ' || CONTACT_LAST_NAME AS CONTACT_FULL_NAME,
  CASE WHEN CREDIT_LIMIT >= 100000 THEN 'Platinum' WHEN CREDIT_LIMIT >= 50000 THEN 'Gold'
       WHEN CREDIT_LIMIT >= 25000 THEN 'Silver' ELSE 'Bronze' END AS CREDIT_TIER,
  {_validity('CUSTOMER_NUMBER')}
FROM ({CUSTOMERS_SNAPSHOT})"""

DIM_PRODUCT_SCD2 = f"""SELECT {_vkey('PRODUCT_CODE')} AS PRODUCT_KEY, PRODUCT_CODE, PRODUCT_NAME,
  PRODUCT_LINE, PRODUCT_SCALE, PRODUCT_VENDOR, PRODUCT_DESCRIPTION, QUANTITY_IN_STOCK, BUY_PRICE,
  MSRP, {_pct('MSRP - BUY_PRICE', 'MSRP')} AS PROFIT_MARGIN_PCT,
  CASE WHEN MSRP >= 100 THEN 'Premium' WHEN MSRP >= 50 THEN 'Standard' ELSE 'Budget' END
    AS PRICE_CATEGORY,
  CASE WHEN QUANTITY_IN_STOCK = 0 THEN 'Out of Stock' WHEN QUANTITY_IN_STOCK < 100 THEN 'Low Stock'
       WHEN QUANTITY_IN_STOCK < 500 THEN 'Normal Stock' ELSE 'High Stock' END AS STOCK_STATUS,
  {_validity('PRODUCT_CODE')}
FROM ({PRODUCTS_SNAPSHOT})"""

DIM_EMPLOYEE_SCD2 = f"""SELECT {_vkey('EMPLOYEE_NUMBER')} AS EMPLOYEE_KEY, EMPLOYEE_NUMBER,
  LAST_NAME, FIRST_NAME, EMAIL, PHONE_EXTENSION, JOB_TITLE, IS_SALES_ROLE, OFFICE_CODE,
  MANAGER_EMPLOYEE_NUMBER, FIRST_NAME || ' ' || LAST_NAME AS FULL_NAME,
  CASE WHEN upper(JOB_TITLE) LIKE '%PRESIDENT%' THEN 'Executive'
       WHEN upper(JOB_TITLE) LIKE '%VP%' OR upper(JOB_TITLE) LIKE '%MANAGER%' THEN 'Management'
       ELSE 'Staff' END AS JOB_LEVEL,
  coalesce(upper(JOB_TITLE) LIKE '%PRESIDENT%' OR upper(JOB_TITLE) LIKE '%VP%'
           OR upper(JOB_TITLE) LIKE '%MANAGER%', false) AS IS_MANAGER,
  {_validity('EMPLOYEE_NUMBER')}
FROM ({EMPLOYEES_SNAPSHOT})"""


def _datekey(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"


FACT_ORDER_ITEMS = f"""WITH {_silver_ctes()},
dc AS ({DIM_CUSTOMER_SCD2}), dp AS ({DIM_PRODUCT_SCD2})
SELECT md5(CAST(i.ORDER_NUMBER AS VARCHAR) || '||' || coalesce(CAST(i.ORDER_LINE_NUMBER AS VARCHAR), ''))
         AS ORDER_ITEM_KEY,
  i.ORDER_NUMBER, i.ORDER_LINE_NUMBER, c.CUSTOMER_KEY, p.PRODUCT_KEY,
  {_datekey('o.ORDER_DATE')} AS ORDER_DATE_KEY, {_datekey('o.REQUIRED_DATE')} AS REQUIRED_DATE_KEY,
  {_datekey('o.SHIPPED_DATE')} AS SHIPPED_DATE_KEY, i.QUANTITY_ORDERED, i.PRICE_EACH,
  i.LINE_REVENUE, p.BUY_PRICE,
  CAST(i.QUANTITY_ORDERED * p.BUY_PRICE AS DECIMAL(18,2)) AS LINE_COST,
  CAST(i.QUANTITY_ORDERED * (i.PRICE_EACH - p.BUY_PRICE) AS DECIMAL(18,2)) AS LINE_PROFIT,
  {_pct('i.QUANTITY_ORDERED * (i.PRICE_EACH - p.BUY_PRICE)', 'i.LINE_REVENUE')} AS LINE_MARGIN_PCT,
  CAST(coalesce(o.SHIPPED_DATE, {_AS_OF}) - o.ORDER_DATE AS INTEGER) AS DAYS_TO_SHIP,
  o.STATUS AS ORDER_STATUS, o.IS_LATE, o.IS_OPEN_ORDER, o.ORDER_DATE, o.REQUIRED_DATE,
  o.SHIPPED_DATE, {_RUN_TS} AS PROCESSED_AT
FROM si i JOIN oo o ON i.ORDER_NUMBER = o.ORDER_NUMBER
JOIN dc c ON c.CUSTOMER_NUMBER = o.CUSTOMER_NUMBER AND c.IS_CURRENT
JOIN dp p ON p.PRODUCT_CODE = i.PRODUCT_CODE AND p.IS_CURRENT"""

FACT_CUSTOMER_PAYMENTS = f"""WITH {_silver_ctes()}, dc AS ({DIM_CUSTOMER_SCD2})
SELECT md5(CAST(p.CUSTOMER_NUMBER AS VARCHAR) || '||' || p.CHECK_NUMBER) AS PAYMENT_KEY,
  p.CHECK_NUMBER, c.CUSTOMER_KEY, {_datekey('p.PAYMENT_DATE')} AS PAYMENT_DATE_KEY, p.AMOUNT,
  p.PAYMENT_TYPE, p.PAYMENT_DATE, {_RUN_TS} AS PROCESSED_AT
FROM sp p JOIN dc c ON c.CUSTOMER_NUMBER = p.CUSTOMER_NUMBER AND c.IS_CURRENT"""

DIM_DATE = f"""WITH {_silver_ctes()},
bounds AS (SELECT coalesce(min(ORDER_DATE), {_AS_OF} - 1095) AS lo,
                  coalesce(max(coalesce(SHIPPED_DATE, ORDER_DATE)), {_AS_OF} + 365) AS hi FROM so),
days AS (SELECT CAST(unnest(generate_series(lo, hi + 365, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds)
SELECT {_datekey('d')} AS DATE_KEY, d AS DATE_DAY, CAST(year(d) AS INTEGER) AS YEAR_NUMBER,
  CAST(month(d) AS INTEGER) AS MONTH_NUMBER, CAST(day(d) AS INTEGER) AS DAY_NUMBER,
  strftime(d, '%Y-%m-%d') AS DATE_ISO, strftime(d, '%b') AS MONTH_NAME_SHORT,
  strftime(d, '%B') AS MONTH_NAME, strftime(d, '%a') AS WEEKDAY_SHORT,
  strftime(d, '%A') AS WEEKDAY_NAME, CAST(quarter(d) AS INTEGER) AS QUARTER_NUMBER,
  CAST(weekofyear(d) AS INTEGER) AS WEEK_OF_YEAR, isodow(d) IN (6, 7) AS IS_WEEKEND,
  {_RUN_TS} AS PROCESSED_AT
FROM days"""

# -- silver checks -------------------------------------------------------------------

CHECK_CREDIT_LIMIT = f"""WITH sc AS ({SILVER_CUSTOMERS})
SELECT CUSTOMER_NUMBER, CUSTOMER_NAME, CREDIT_LIMIT FROM sc
WHERE CREDIT_LIMIT < 0 OR CREDIT_LIMIT > 500000"""

CHECK_ORDER_DATES = f"""WITH so AS ({SILVER_ORDERS})
SELECT ORDER_NUMBER, ORDER_DATE, REQUIRED_DATE, SHIPPED_DATE, STATUS FROM so
WHERE ORDER_DATE > DATE '2025-06-30' OR REQUIRED_DATE < ORDER_DATE OR SHIPPED_DATE < ORDER_DATE
   OR ORDER_DATE < DATE '2003-01-01' OR ORDER_DATE > DATE '2025-12-31'"""

CHECK_POSITIVE_REVENUE = f"""WITH si AS ({SILVER_ORDER_ITEMS})
SELECT ORDER_NUMBER, PRODUCT_CODE, LINE_REVENUE, QUANTITY_ORDERED, PRICE_EACH FROM si
WHERE LINE_REVENUE <= 0 OR QUANTITY_ORDERED <= 0 OR PRICE_EACH <= 0"""

CHECK_ORDERS_HAVE_LINES = f"""WITH so AS ({SILVER_ORDERS}), si AS ({SILVER_ORDER_ITEMS})
SELECT o.ORDER_NUMBER, o.ORDER_DATE, o.CUSTOMER_NUMBER FROM so o
WHERE NOT EXISTS (SELECT 1 FROM si WHERE si.ORDER_NUMBER = o.ORDER_NUMBER)"""

CHECK_PAYMENT_AMOUNT = f"""WITH sp AS ({SILVER_PAYMENTS})
SELECT CUSTOMER_NUMBER, CHECK_NUMBER, PAYMENT_DATE, AMOUNT, PAYMENT_TYPE FROM sp
WHERE AMOUNT = 0 OR AMOUNT > 150000 OR AMOUNT < -150000"""

CHECK_CUSTOMER_ROWCOUNT = f"""WITH sc AS ({SILVER_CUSTOMERS}),
b AS (SELECT count(*) AS n FROM src_customers
      WHERE loadTime = (SELECT max(loadTime) FROM src_customers)),
s AS (SELECT count(*) AS n FROM sc)
SELECT CAST(b.n AS BIGINT) AS BRONZE_ROWS, CAST(s.n AS BIGINT) AS SILVER_ROWS,
       CAST(b.n - s.n AS BIGINT) AS DIFFERENCE FROM b, s WHERE b.n <> s.n"""

CHECK_ORDER_STATUS = f"""WITH so AS ({SILVER_ORDERS})
SELECT ORDER_NUMBER, STATUS, ORDER_DATE FROM so WHERE STATUS IS NOT NULL
  AND STATUS NOT IN ('CANCELLED', 'DISPUTED', 'IN PROCESS', 'ON HOLD', 'RESOLVED', 'SHIPPED')"""

# -- gold checks --------------------------------------------------------------------------

CHECK_FACT_GRAIN = f"""WITH f AS ({FACT_ORDER_ITEMS})
SELECT ORDER_NUMBER, ORDER_LINE_NUMBER, count(*) AS DUPLICATE_COUNT FROM f
GROUP BY ORDER_NUMBER, ORDER_LINE_NUMBER HAVING count(*) > 1"""

CHECK_FACT_MEASURES = f"""WITH f AS ({FACT_ORDER_ITEMS})
SELECT ORDER_ITEM_KEY, ORDER_NUMBER, ORDER_LINE_NUMBER, QUANTITY_ORDERED, PRICE_EACH,
       LINE_REVENUE, LINE_COST, LINE_PROFIT FROM f
WHERE QUANTITY_ORDERED <= 0 OR PRICE_EACH <= 0 OR LINE_REVENUE <= 0 OR LINE_COST < 0
   OR abs(LINE_REVENUE - QUANTITY_ORDERED * PRICE_EACH) > 0.01
   OR abs(LINE_PROFIT - (LINE_REVENUE - LINE_COST)) > 0.01"""

CHECK_ONE_CURRENT_CUSTOMER = f"""WITH d AS ({DIM_CUSTOMER_SCD2})
SELECT CUSTOMER_NUMBER, CAST(count(*) FILTER (WHERE IS_CURRENT) AS BIGINT) AS CURRENT_COUNT
FROM d GROUP BY CUSTOMER_NUMBER HAVING count(*) FILTER (WHERE IS_CURRENT) <> 1"""

CHECK_PROFIT_MARGIN = f"""WITH d AS ({DIM_PRODUCT_SCD2})
SELECT PRODUCT_KEY, PRODUCT_CODE, PRODUCT_NAME, BUY_PRICE, MSRP, PROFIT_MARGIN_PCT FROM d
WHERE PROFIT_MARGIN_PCT < -50 OR PROFIT_MARGIN_PCT > 95"""

# -- reports --------------------------------------------------------------------------------

LATE_SHIPMENT_RATE = f"""WITH {_silver_ctes()}
SELECT date_trunc('month', ORDER_DATE) AS MONTH, count(*) AS ORDERS,
  count(SHIPPED_DATE) AS SHIPPED_ORDERS, count(*) FILTER (WHERE IS_LATE) AS LATE_ORDERS,
  (count(*) FILTER (WHERE IS_LATE))::DOUBLE / count(*) AS LATE_RATE,
  avg(DAYS_TO_SHIP) FILTER (WHERE SHIPPED_DATE IS NOT NULL) AS AVG_DAYS_TO_SHIP
FROM oo GROUP BY 1"""

CUSTOMER_BALANCE = f"""WITH {_silver_ctes()},
ids AS (SELECT CUSTOMER_NUMBER FROM sc UNION SELECT CUSTOMER_NUMBER FROM so
        UNION SELECT CUSTOMER_NUMBER FROM sp),
inv AS (SELECT o.CUSTOMER_NUMBER, sum(i.LINE_REVENUE) AS v FROM oo o
        JOIN si i ON i.ORDER_NUMBER = o.ORDER_NUMBER GROUP BY 1),
paid AS (SELECT CUSTOMER_NUMBER, sum(AMOUNT) AS v FROM sp GROUP BY 1)
SELECT ids.CUSTOMER_NUMBER, CAST(coalesce(inv.v, 0) AS DECIMAL(18,2)) AS INVOICED,
  CAST(coalesce(paid.v, 0) AS DECIMAL(18,2)) AS PAID,
  CAST(coalesce(inv.v, 0) - coalesce(paid.v, 0) AS DECIMAL(18,2)) AS BALANCE
FROM ids LEFT JOIN inv USING (CUSTOMER_NUMBER) LEFT JOIN paid USING (CUSTOMER_NUMBER)"""

CREDIT_EXPOSURE = f"""WITH {_silver_ctes()}, bal AS ({CUSTOMER_BALANCE})
SELECT sc.CUSTOMER_NUMBER, sc.CUSTOMER_NAME, sc.CREDIT_LIMIT, bal.BALANCE,
  CAST(bal.BALANCE - coalesce(sc.CREDIT_LIMIT, 0) AS DECIMAL(18,2)) AS EXCESS
FROM sc JOIN bal USING (CUSTOMER_NUMBER) WHERE bal.BALANCE > coalesce(sc.CREDIT_LIMIT, 0)"""

CUSTOMER_RFM = f"""WITH {_silver_ctes()},
rev AS (SELECT ORDER_NUMBER, sum(LINE_REVENUE) AS r FROM si GROUP BY 1)
SELECT CUSTOMER_NUMBER, max(ORDER_DATE) AS LAST_ORDER_DATE,
  CAST({_AS_OF} - max(ORDER_DATE) AS INTEGER) AS RECENCY_DAYS, count(*) AS FREQUENCY,
  CAST(coalesce(sum(r), 0) AS DECIMAL(18,2)) AS MONETARY
FROM oo LEFT JOIN rev USING (ORDER_NUMBER) GROUP BY CUSTOMER_NUMBER"""

RUNNING_CUSTOMER_REVENUE = f"""WITH {_silver_ctes()},
rev AS (SELECT ORDER_NUMBER, sum(LINE_REVENUE) AS r FROM si GROUP BY 1),
o AS (SELECT CUSTOMER_NUMBER, ORDER_NUMBER, ORDER_DATE,
             CAST(coalesce(r, 0) AS DECIMAL(18,2)) AS ORDER_REVENUE
      FROM oo LEFT JOIN rev USING (ORDER_NUMBER))
SELECT *, CAST(sum(ORDER_REVENUE) OVER (PARTITION BY CUSTOMER_NUMBER ORDER BY ORDER_DATE,
  ORDER_NUMBER ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2))
  AS CUMULATIVE_REVENUE FROM o"""

OPEN_RECEIVABLES = f"""WITH {_silver_ctes()},
o AS (SELECT CUSTOMER_NUMBER, ORDER_NUMBER, ORDER_DATE,
             CAST(sum(LINE_REVENUE) AS DECIMAL(18,2)) AS ORDER_REVENUE
      FROM oo JOIN si USING (ORDER_NUMBER) GROUP BY ALL),
credit AS (SELECT c.CUSTOMER_NUMBER, greatest(0,
             coalesce((SELECT sum(AMOUNT) FROM sp WHERE sp.CUSTOMER_NUMBER = c.CUSTOMER_NUMBER), 0)
             - coalesce((SELECT sum(ORDER_REVENUE) FROM o WHERE ORDER_REVENUE < 0
                         AND o.CUSTOMER_NUMBER = c.CUSTOMER_NUMBER), 0)) AS paid
           FROM (SELECT DISTINCT CUSTOMER_NUMBER FROM o) c),
older AS (SELECT *, coalesce(sum(ORDER_REVENUE) OVER (PARTITION BY CUSTOMER_NUMBER
            ORDER BY ORDER_DATE, ORDER_NUMBER ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS before FROM o WHERE ORDER_REVENUE > 0),
settled AS (SELECT older.*, least(ORDER_REVENUE, greatest(0, paid - before)) AS part
            FROM older JOIN credit USING (CUSTOMER_NUMBER))
SELECT CUSTOMER_NUMBER, ORDER_NUMBER, ORDER_DATE, ORDER_REVENUE,
  CAST(ORDER_REVENUE - part AS DECIMAL(18,2)) AS OPEN_AMOUNT,
  CAST({_AS_OF} - ORDER_DATE AS INTEGER) AS AGE_DAYS
FROM settled WHERE part < ORDER_REVENUE"""

FULFILLMENT_TIME_PERCENTILES = f"""WITH {_silver_ctes()},
s AS (SELECT CAST(year(ORDER_DATE) AS INTEGER) AS ORDER_YEAR, DAYS_TO_SHIP,
             row_number() OVER (PARTITION BY year(ORDER_DATE) ORDER BY DAYS_TO_SHIP) AS rk,
             count(*) OVER (PARTITION BY year(ORDER_DATE)) AS n
      FROM oo WHERE DAYS_TO_SHIP IS NOT NULL)
SELECT ORDER_YEAR, max(n) AS SHIPPED_ORDERS,
  min(DAYS_TO_SHIP) FILTER (WHERE rk * 100 >= n * 50) AS P50,
  min(DAYS_TO_SHIP) FILTER (WHERE rk * 100 >= n * 90) AS P90,
  min(DAYS_TO_SHIP) FILTER (WHERE rk * 100 >= n * 99) AS P99, max(DAYS_TO_SHIP) AS MAX_DAYS
FROM s GROUP BY ORDER_YEAR"""

INVENTORY_COVER = f"""WITH {_silver_ctes()},
d AS (SELECT i.PRODUCT_CODE, sum(i.QUANTITY_ORDERED) AS q FROM si i JOIN oo o USING (ORDER_NUMBER)
      WHERE o.ORDER_DATE BETWEEN DATE '2023-07-01' AND DATE '2024-06-30' GROUP BY 1)
SELECT p.PRODUCT_CODE, p.QUANTITY_IN_STOCK, coalesce(d.q, 0) / 12.0 AS AVG_MONTHLY_QUANTITY,
  CASE WHEN p.QUANTITY_IN_STOCK IS NOT NULL AND coalesce(d.q, 0) > 0
       THEN p.QUANTITY_IN_STOCK / (d.q / 12.0) END AS MONTHS_OF_COVER
FROM spr p LEFT JOIN d USING (PRODUCT_CODE)"""

MONTHLY_CASH_VS_REVENUE = f"""WITH {_silver_ctes()},
r AS (SELECT date_trunc('month', o.ORDER_DATE) AS m, sum(i.LINE_REVENUE) AS v
      FROM oo o JOIN si i USING (ORDER_NUMBER) GROUP BY 1),
c AS (SELECT date_trunc('month', PAYMENT_DATE) AS m,
             sum(AMOUNT) FILTER (WHERE AMOUNT >= 0) AS cin,
             sum(AMOUNT) FILTER (WHERE AMOUNT < 0) AS ref FROM sp GROUP BY 1),
m AS (SELECT m FROM r UNION SELECT m FROM c)
SELECT m.m AS MONTH, CAST(coalesce(r.v, 0) AS DECIMAL(18,2)) AS REVENUE,
  CAST(coalesce(c.cin, 0) AS DECIMAL(18,2)) AS CASH_IN,
  CAST(coalesce(c.ref, 0) AS DECIMAL(18,2)) AS REFUNDS,
  CAST(coalesce(c.cin, 0) + coalesce(c.ref, 0) AS DECIMAL(18,2)) AS NET_CASH
FROM m LEFT JOIN r ON r.m = m.m LEFT JOIN c ON c.m = m.m"""

COHORT_RETENTION = f"""WITH {_silver_ctes()},
a AS (SELECT DISTINCT CUSTOMER_NUMBER, date_trunc('month', ORDER_DATE) AS m FROM oo),
c AS (SELECT CUSTOMER_NUMBER, min(m) AS cm FROM a GROUP BY 1),
sizes AS (SELECT cm, count(*) AS n FROM c GROUP BY 1),
last AS (SELECT max(m) AS lm FROM a),
grid AS (SELECT cm, n, unnest(range(0, CAST(datediff('month', cm, lm) AS INTEGER) + 1)) AS k
         FROM sizes, last),
act AS (SELECT c.cm, CAST(datediff('month', c.cm, a.m) AS INTEGER) AS k, count(*) AS active
        FROM a JOIN c USING (CUSTOMER_NUMBER) GROUP BY 1, 2)
SELECT grid.cm AS COHORT_MONTH, CAST(grid.k AS INTEGER) AS MONTH_OFFSET, grid.n AS COHORT_SIZE,
  coalesce(act.active, 0) AS ACTIVE_CUSTOMERS, coalesce(act.active, 0)::DOUBLE / grid.n AS RETENTION
FROM grid LEFT JOIN act ON act.cm = grid.cm AND act.k = grid.k"""

ORDER_STATUS_HISTORY = f"""WITH k AS ({_winners('src_orders', per_load=True, latest_only=False)}),
s AS (SELECT orderNumber AS ORDER_NUMBER, loadTime AS LOADED_AT, {_upper('status')} AS STATUS,
             lag({_upper('status')}) OVER (PARTITION BY orderNumber ORDER BY loadTime) AS PREVIOUS_STATUS,
             row_number() OVER (PARTITION BY orderNumber ORDER BY loadTime) AS rn FROM k)
SELECT ORDER_NUMBER, LOADED_AT, STATUS, PREVIOUS_STATUS,
  CAST(row_number() OVER (PARTITION BY ORDER_NUMBER ORDER BY LOADED_AT) AS INTEGER) AS CHANGE_NUMBER
FROM s WHERE rn = 1 OR STATUS IS DISTINCT FROM PREVIOUS_STATUS"""

PRODUCT_AFFINITY = f"""WITH {_silver_ctes()},
b AS (SELECT DISTINCT i.ORDER_NUMBER, i.PRODUCT_CODE FROM si i JOIN oo USING (ORDER_NUMBER)),
n AS (SELECT count(DISTINCT ORDER_NUMBER)::DOUBLE AS n FROM b),
c AS (SELECT PRODUCT_CODE, count(*) AS cnt FROM b GROUP BY 1),
p AS (SELECT x.PRODUCT_CODE AS A, y.PRODUCT_CODE AS B, count(*) AS t FROM b x JOIN b y
      ON x.ORDER_NUMBER = y.ORDER_NUMBER AND x.PRODUCT_CODE < y.PRODUCT_CODE GROUP BY 1, 2
      HAVING count(*) >= 10)
SELECT A AS PRODUCT_A, B AS PRODUCT_B, t AS ORDERS_TOGETHER, t / n.n AS SUPPORT,
  t / ca.cnt AS CONFIDENCE_A_B, (t / n.n) / ((ca.cnt / n.n) * (cb.cnt / n.n)) AS LIFT
FROM p, n, c ca, c cb WHERE ca.PRODUCT_CODE = A AND cb.PRODUCT_CODE = B"""


# -- reports on the facts -----------------------------------------------------------

def _gold_ctes() -> str:
    return (f"{_silver_ctes()}, dc AS ({DIM_CUSTOMER_SCD2}), dp AS ({DIM_PRODUCT_SCD2}), "
            f"de AS ({DIM_EMPLOYEE_SCD2}), f AS ({FACT_ORDER_ITEMS})")


MONTHLY_SALES_BY_PRODUCT_LINE = f"""WITH {_gold_ctes()}
SELECT date_trunc('month', f.ORDER_DATE) AS MONTH, dp.PRODUCT_LINE,
  count(DISTINCT f.ORDER_NUMBER) AS ORDERS, CAST(sum(f.QUANTITY_ORDERED) AS BIGINT) AS QUANTITY,
  CAST(sum(f.LINE_REVENUE) AS DECIMAL(18,2)) AS REVENUE, CAST(sum(f.LINE_COST) AS DECIMAL(18,2)) AS COST,
  CAST(sum(f.LINE_PROFIT) AS DECIMAL(18,2)) AS PROFIT
FROM f JOIN dp USING (PRODUCT_KEY) GROUP BY 1, 2"""

SALES_BY_COUNTRY_REGION = f"""WITH {_gold_ctes()}
SELECT CAST(year(f.ORDER_DATE) AS INTEGER) AS ORDER_YEAR, dc.COUNTRY, {_region('dc.COUNTRY')} AS REGION,
  count(DISTINCT dc.CUSTOMER_NUMBER) AS CUSTOMERS, count(DISTINCT f.ORDER_NUMBER) AS ORDERS,
  CAST(sum(f.LINE_REVENUE) AS DECIMAL(18,2)) AS REVENUE, CAST(sum(f.LINE_PROFIT) AS DECIMAL(18,2)) AS PROFIT
FROM f JOIN dc USING (CUSTOMER_KEY) GROUP BY 1, 2"""

SALES_CUBE = f"""WITH {_gold_ctes()},
x AS (SELECT CAST(year(f.ORDER_DATE) AS INTEGER) AS y, dp.PRODUCT_LINE AS l, dc.COUNTRY AS c,
             f.LINE_REVENUE AS r, f.LINE_PROFIT AS p
      FROM f JOIN dp USING (PRODUCT_KEY) JOIN dc USING (CUSTOMER_KEY))
SELECT CAST(grouping(y, l, c) AS INTEGER) AS GROUPING_ID, y AS ORDER_YEAR, l AS PRODUCT_LINE,
  c AS COUNTRY, count(*) AS LINES, CAST(sum(r) AS DECIMAL(18,2)) AS REVENUE,
  CAST(sum(p) AS DECIMAL(18,2)) AS PROFIT
FROM x GROUP BY CUBE (y, l, c)"""

TOP_PRODUCTS_PER_LINE = f"""WITH {_gold_ctes()},
pp AS (SELECT dp.PRODUCT_LINE, dp.PRODUCT_CODE, dp.PRODUCT_NAME,
              CAST(sum(f.LINE_REVENUE) AS DECIMAL(18,2)) AS REVENUE,
              CAST(sum(f.QUANTITY_ORDERED) AS BIGINT) AS QUANTITY
       FROM f JOIN dp USING (PRODUCT_KEY) GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY PRODUCT_LINE ORDER BY REVENUE DESC, PRODUCT_CODE)
                AS rk FROM pp)
SELECT PRODUCT_LINE, CAST(rk AS INTEGER) AS RANK_IN_LINE, PRODUCT_CODE, PRODUCT_NAME, REVENUE,
  QUANTITY FROM r WHERE rk <= 5"""

YOY_GROWTH_BY_PRODUCT_LINE = f"""WITH {_gold_ctes()},
y AS (SELECT dp.PRODUCT_LINE, CAST(year(f.ORDER_DATE) AS INTEGER) AS ORDER_YEAR,
             CAST(sum(f.LINE_REVENUE) AS DECIMAL(18,2)) AS REVENUE
      FROM f JOIN dp USING (PRODUCT_KEY) GROUP BY 1, 2)
SELECT a.PRODUCT_LINE, a.ORDER_YEAR, a.REVENUE, b.REVENUE AS PREV_REVENUE,
  CASE WHEN b.REVENUE <> 0 THEN CAST((a.REVENUE - b.REVENUE) AS DOUBLE) * 100 / CAST(b.REVENUE AS DOUBLE)
  END AS GROWTH_PCT
FROM y a LEFT JOIN y b ON a.PRODUCT_LINE IS NOT DISTINCT FROM b.PRODUCT_LINE
  AND b.ORDER_YEAR = a.ORDER_YEAR - 1"""

SALES_REP_PERFORMANCE = f"""WITH {_gold_ctes()},
x AS (SELECT dc.SALES_REP_EMPLOYEE_NUMBER AS REP_EMPLOYEE_NUMBER,
             CAST(year(f.ORDER_DATE) AS INTEGER) AS ORDER_YEAR, dc.CUSTOMER_NUMBER,
             f.ORDER_NUMBER, f.LINE_REVENUE, f.LINE_PROFIT
      FROM f JOIN dc USING (CUSTOMER_KEY)),
g AS (SELECT REP_EMPLOYEE_NUMBER, ORDER_YEAR, count(DISTINCT CUSTOMER_NUMBER) AS CUSTOMERS,
             count(DISTINCT ORDER_NUMBER) AS ORDERS,
             CAST(sum(LINE_REVENUE) AS DECIMAL(18,2)) AS REVENUE,
             CAST(sum(LINE_PROFIT) AS DECIMAL(18,2)) AS PROFIT FROM x GROUP BY 1, 2)
SELECT g.REP_EMPLOYEE_NUMBER, g.ORDER_YEAR, de.FULL_NAME AS REP_NAME, g.CUSTOMERS, g.ORDERS,
  g.REVENUE, g.PROFIT
FROM g LEFT JOIN de ON de.EMPLOYEE_NUMBER = g.REP_EMPLOYEE_NUMBER AND de.IS_CURRENT"""

OFFICE_SALES = f"""WITH {_gold_ctes()}, sof AS ({SILVER_OFFICES}),
x AS (SELECT de.OFFICE_CODE, CAST(year(f.ORDER_DATE) AS INTEGER) AS ORDER_YEAR, f.ORDER_NUMBER,
             f.LINE_REVENUE, f.LINE_PROFIT
      FROM f JOIN dc USING (CUSTOMER_KEY)
      LEFT JOIN de ON de.EMPLOYEE_NUMBER = dc.SALES_REP_EMPLOYEE_NUMBER AND de.IS_CURRENT)
SELECT x.OFFICE_CODE, x.ORDER_YEAR, sof.TERRITORY, count(DISTINCT x.ORDER_NUMBER) AS ORDERS,
  CAST(sum(x.LINE_REVENUE) AS DECIMAL(18,2)) AS REVENUE,
  CAST(sum(x.LINE_PROFIT) AS DECIMAL(18,2)) AS PROFIT
FROM x LEFT JOIN sof ON sof.OFFICE_CODE = x.OFFICE_CODE GROUP BY 1, 2, 3"""

CHECK_LINE_PROFIT = f"""WITH {_gold_ctes()}
SELECT ORDER_ITEM_KEY, LINE_REVENUE, LINE_COST, LINE_PROFIT,
  CAST(LINE_REVENUE - LINE_COST AS DECIMAL(18,2)) AS EXPECTED_PROFIT,
  CAST(abs(LINE_PROFIT - (LINE_REVENUE - LINE_COST)) AS DECIMAL(18,2)) AS PROFIT_DIFF
FROM f WHERE abs(LINE_PROFIT - (LINE_REVENUE - LINE_COST)) >= 0.01"""

CHECK_FACT_CUSTOMER_FK = f"""WITH {_gold_ctes()}
SELECT ORDER_ITEM_KEY, ORDER_NUMBER, CUSTOMER_KEY FROM f
WHERE CUSTOMER_KEY IS NULL OR CUSTOMER_KEY NOT IN (SELECT CUSTOMER_KEY FROM dc
                                                   WHERE CUSTOMER_KEY IS NOT NULL)"""

CHECK_ONE_CURRENT_EMPLOYEE = f"""WITH d AS ({DIM_EMPLOYEE_SCD2})
SELECT EMPLOYEE_NUMBER, CAST(count(*) FILTER (WHERE IS_CURRENT) AS BIGINT) AS CURRENT_VERSION_COUNT
FROM d GROUP BY 1 HAVING count(*) FILTER (WHERE IS_CURRENT) > 1"""

CHECK_ONE_CURRENT_PRODUCT = f"""WITH d AS ({DIM_PRODUCT_SCD2})
SELECT PRODUCT_CODE, CAST(count(*) FILTER (WHERE IS_CURRENT) AS BIGINT) AS CURRENT_VERSION_COUNT
FROM d GROUP BY 1 HAVING count(*) FILTER (WHERE IS_CURRENT) > 1"""

CHECK_PRODUCT_PRICES = f"""WITH d AS ({DIM_PRODUCT_SCD2})
SELECT PRODUCT_KEY, PRODUCT_CODE, PRODUCT_NAME, BUY_PRICE, MSRP,
  CASE WHEN BUY_PRICE <> 0 THEN CAST(sign(MSRP * 100) * sign(BUY_PRICE * 100) *
    ((200 * abs(CAST(MSRP * 100 AS HUGEINT)) + abs(CAST(BUY_PRICE * 100 AS HUGEINT)))
     // (2 * abs(CAST(BUY_PRICE * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 END AS PRICE_RATIO
FROM d WHERE BUY_PRICE <= 0 OR MSRP <= 0 OR MSRP < BUY_PRICE OR BUY_PRICE > 10000
   OR MSRP > 10000 OR (BUY_PRICE <> 0 AND MSRP / BUY_PRICE > 10)"""

CHECK_SCD2_RANGES = f"""WITH d AS ({DIM_CUSTOMER_SCD2})
SELECT CUSTOMER_KEY, CUSTOMER_NUMBER, CUSTOMER_NAME, VALID_FROM, VALID_TO, IS_CURRENT FROM d
WHERE VALID_FROM >= VALID_TO OR (IS_CURRENT AND VALID_TO < TIMESTAMP '2024-06-30 00:00:00')"""

# -- history explained ----------------------------------------------------------------

CUSTOMER_CHANGE_LOG = f"""WITH h AS ({CUSTOMERS_SNAPSHOT}),
v AS (SELECT CUSTOMER_NUMBER, SCD_VALID_FROM AS CHANGED_AT,
             [CUSTOMER_NAME, CONTACT_LAST_NAME, CONTACT_FIRST_NAME, PHONE, ADDRESS_LINE_1,
              ADDRESS_LINE_2, CITY, STATE, POSTAL_CODE, COUNTRY,
              CAST(SALES_REP_EMPLOYEE_NUMBER AS VARCHAR), CAST(CREDIT_LIMIT AS VARCHAR)] AS n
      FROM h),
p AS (SELECT *, lag(n) OVER (PARTITION BY CUSTOMER_NUMBER ORDER BY CHANGED_AT) AS o FROM v),
z AS (SELECT CUSTOMER_NUMBER, CHANGED_AT, unnest(['CUSTOMER_NAME', 'CONTACT_LAST_NAME',
        'CONTACT_FIRST_NAME', 'PHONE', 'ADDRESS_LINE_1', 'ADDRESS_LINE_2', 'CITY', 'STATE',
        'POSTAL_CODE', 'COUNTRY', 'SALES_REP_EMPLOYEE_NUMBER', 'CREDIT_LIMIT']) AS COLUMN_NAME,
        unnest(o) AS OLD_VALUE, unnest(n) AS NEW_VALUE FROM p WHERE o IS NOT NULL)
SELECT * FROM z WHERE OLD_VALUE IS DISTINCT FROM NEW_VALUE"""

PRODUCT_PRICE_CHANGES = f"""WITH h AS ({PRODUCTS_SNAPSHOT}),
p AS (SELECT PRODUCT_CODE, SCD_VALID_FROM AS CHANGED_AT,
             lag(BUY_PRICE) OVER w AS OLD_BUY_PRICE, BUY_PRICE AS NEW_BUY_PRICE,
             lag(MSRP) OVER w AS OLD_MSRP, MSRP AS NEW_MSRP, row_number() OVER w AS rn
      FROM h WINDOW w AS (PARTITION BY PRODUCT_CODE ORDER BY SCD_VALID_FROM))
SELECT PRODUCT_CODE, CHANGED_AT, OLD_BUY_PRICE, NEW_BUY_PRICE, OLD_MSRP, NEW_MSRP,
  CAST(NEW_BUY_PRICE - OLD_BUY_PRICE AS DECIMAL(12,2)) AS BUY_PRICE_DELTA
FROM p WHERE rn > 1 AND (OLD_BUY_PRICE IS DISTINCT FROM NEW_BUY_PRICE
                         OR OLD_MSRP IS DISTINCT FROM NEW_MSRP)"""

POINT_IN_TIME_ORDER_ITEMS = f"""WITH {_silver_ctes()}, dc AS ({DIM_CUSTOMER_SCD2}),
dp AS ({DIM_PRODUCT_SCD2}),
l AS (SELECT i.ORDER_NUMBER, i.PRODUCT_CODE, i.QUANTITY_ORDERED, i.LINE_REVENUE, o.CUSTOMER_NUMBER,
             o.ORDER_DATE, CAST(o.ORDER_DATE AS TIMESTAMP) AS t
      FROM si i JOIN oo o USING (ORDER_NUMBER))
SELECT l.ORDER_NUMBER, l.PRODUCT_CODE, l.ORDER_DATE, c.CUSTOMER_KEY, p.PRODUCT_KEY, p.BUY_PRICE,
  l.LINE_REVENUE, CAST(l.QUANTITY_ORDERED * p.BUY_PRICE AS DECIMAL(18,2)) AS LINE_COST,
  CAST(l.LINE_REVENUE - l.QUANTITY_ORDERED * p.BUY_PRICE AS DECIMAL(18,2)) AS LINE_PROFIT
FROM l
JOIN dc c ON c.CUSTOMER_NUMBER = l.CUSTOMER_NUMBER
  AND ((c.VALID_FROM <= l.t AND l.t < c.VALID_TO) OR (c.VERSION_NUMBER = 1 AND l.t < c.VALID_FROM))
JOIN dp p ON p.PRODUCT_CODE = l.PRODUCT_CODE
  AND ((p.VALID_FROM <= l.t AND l.t < p.VALID_TO) OR (p.VERSION_NUMBER = 1 AND l.t < p.VALID_FROM))"""

# -- integrity and profiles --------------------------------------------------------------

ORPHAN_REFERENCES = f"""WITH {_silver_ctes()}, se AS ({SILVER_EMPLOYEES}), sof AS ({SILVER_OFFICES}),
spl AS ({SILVER_PRODUCT_LINES})
SELECT 'orders.CUSTOMER_NUMBER' AS RELATION, CAST(ORDER_NUMBER AS VARCHAR) AS CHILD_KEY,
  CAST(CUSTOMER_NUMBER AS VARCHAR) AS MISSING_VALUE FROM so
  WHERE CUSTOMER_NUMBER IS NOT NULL AND CUSTOMER_NUMBER NOT IN (SELECT CUSTOMER_NUMBER FROM sc)
UNION ALL SELECT 'payments.CUSTOMER_NUMBER', CAST(CUSTOMER_NUMBER AS VARCHAR) || '|' || coalesce(CHECK_NUMBER, ''),
  CAST(CUSTOMER_NUMBER AS VARCHAR) FROM sp
  WHERE CUSTOMER_NUMBER IS NOT NULL AND CUSTOMER_NUMBER NOT IN (SELECT CUSTOMER_NUMBER FROM sc)
UNION ALL SELECT 'order_items.ORDER_NUMBER', CAST(ORDER_NUMBER AS VARCHAR) || '|' || coalesce(PRODUCT_CODE, ''),
  CAST(ORDER_NUMBER AS VARCHAR) FROM si
  WHERE ORDER_NUMBER IS NOT NULL AND ORDER_NUMBER NOT IN (SELECT ORDER_NUMBER FROM so)
UNION ALL SELECT 'order_items.PRODUCT_CODE', CAST(ORDER_NUMBER AS VARCHAR) || '|' || coalesce(PRODUCT_CODE, ''),
  PRODUCT_CODE FROM si
  WHERE PRODUCT_CODE IS NOT NULL AND PRODUCT_CODE NOT IN (SELECT PRODUCT_CODE FROM spr)
UNION ALL SELECT 'customers.SALES_REP_EMPLOYEE_NUMBER', CAST(CUSTOMER_NUMBER AS VARCHAR),
  CAST(SALES_REP_EMPLOYEE_NUMBER AS VARCHAR) FROM sc
  WHERE SALES_REP_EMPLOYEE_NUMBER IS NOT NULL
    AND SALES_REP_EMPLOYEE_NUMBER NOT IN (SELECT EMPLOYEE_NUMBER FROM se)
UNION ALL SELECT 'employees.MANAGER_EMPLOYEE_NUMBER', CAST(EMPLOYEE_NUMBER AS VARCHAR),
  CAST(MANAGER_EMPLOYEE_NUMBER AS VARCHAR) FROM se
  WHERE MANAGER_EMPLOYEE_NUMBER IS NOT NULL
    AND MANAGER_EMPLOYEE_NUMBER NOT IN (SELECT EMPLOYEE_NUMBER FROM se)
UNION ALL SELECT 'employees.OFFICE_CODE', CAST(EMPLOYEE_NUMBER AS VARCHAR), OFFICE_CODE FROM se
  WHERE OFFICE_CODE IS NOT NULL AND OFFICE_CODE NOT IN (SELECT OFFICE_CODE FROM sof)
UNION ALL SELECT 'products.PRODUCT_LINE', PRODUCT_CODE, PRODUCT_LINE FROM spr
  WHERE PRODUCT_LINE IS NOT NULL AND PRODUCT_LINE NOT IN (SELECT PRODUCT_LINE FROM spl)"""


def _bronze(table: str) -> str:
    cols = ", ".join(_COLS[table])
    where = (f" WHERE loadTime = (SELECT max(loadTime) FROM {table})" if table in _FULL else "")
    return f"SELECT {cols}, timezone('UTC', loadTime) AS loadTime FROM {table}{where}"


_BRONZE_NAMES = {"src_customers": "CUSTOMERS", "src_employees": "EMPLOYEES",
                 "src_offices": "OFFICES", "src_orders": "ORDERS",
                 "src_orderdetails": "ORDER_DETAILS", "src_payments": "PAYMENTS",
                 "src_products": "PRODUCTS", "src_productlines": "PRODUCT_LINES"}


def _duplicate_keys(table: str) -> str:
    keys = _KEYS[table]
    cols = ", ".join(_COLS[table] + ["loadTime"])
    key_text = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in keys)
    return (f"SELECT '{_BRONZE_NAMES[table]}' AS TABLE_NAME, {key_text} AS BUSINESS_KEY, "
            f"count(*) AS ROW_COUNT, count(DISTINCT ({cols})) AS DISTINCT_ROWS, "
            f"count(DISTINCT loadTime) AS DISTINCT_LOADS FROM ({_bronze(table)}) "
            f"GROUP BY {', '.join(keys)} HAVING count(*) > 1")


BRONZE_DUPLICATE_KEYS = " UNION ALL ".join(_duplicate_keys(t) for t in _COLS)


def _profile(table: str) -> str:
    parts = []
    for c in _COLS[table] + ["loadTime"]:
        parts.append(f"SELECT '{table}' AS TABLE_NAME, '{c}' AS COLUMN_NAME, count(*) AS ROW_COUNT, "
                     f"count(*) - count({c}) AS NULL_COUNT, count(DISTINCT {c}) AS DISTINCT_COUNT "
                     f"FROM {table}")
    return " UNION ALL ".join(parts)


COLUMN_PROFILE = " UNION ALL ".join(_profile(t) for t in _COLS)


_WALK = f"""walk(start, cur, path, status) AS (
  SELECT EMPLOYEE_NUMBER, EMPLOYEE_NUMBER, [EMPLOYEE_NUMBER], CAST(NULL AS VARCHAR) FROM se
  UNION ALL
  SELECT w.start, CASE WHEN s.step IS NULL THEN e.MANAGER_EMPLOYEE_NUMBER ELSE w.cur END,
         CASE WHEN s.step IS NULL THEN list_append(w.path, e.MANAGER_EMPLOYEE_NUMBER) ELSE w.path END,
         s.step
  FROM walk w JOIN se e ON e.EMPLOYEE_NUMBER = w.cur
  LEFT JOIN se m ON m.EMPLOYEE_NUMBER = e.MANAGER_EMPLOYEE_NUMBER,
  LATERAL (SELECT CASE WHEN e.MANAGER_EMPLOYEE_NUMBER IS NULL THEN 'OK'
                       WHEN m.EMPLOYEE_NUMBER IS NULL THEN 'BROKEN'
                       WHEN list_contains(w.path, e.MANAGER_EMPLOYEE_NUMBER) THEN 'CYCLE' END AS step) s
  WHERE w.status IS NULL)"""

EMPLOYEE_HIERARCHY = f"""WITH RECURSIVE se AS ({SILVER_EMPLOYEES}), {_WALK}
SELECT start AS EMPLOYEE_NUMBER, CASE WHEN status <> 'CYCLE' THEN cur END AS TOP_EMPLOYEE_NUMBER,
  CASE WHEN status <> 'CYCLE' THEN CAST(len(path) - 1 AS INTEGER) END AS DEPTH, path AS PATH,
  status AS CHAIN_STATUS
FROM walk WHERE status IS NOT NULL"""

MANAGER_SALES_ROLLUP = f"""WITH RECURSIVE {_gold_ctes()}, se AS ({SILVER_EMPLOYEES}), {_WALK},
h AS (SELECT start AS e, path FROM walk WHERE status IS NOT NULL),
d AS (SELECT dc.SALES_REP_EMPLOYEE_NUMBER AS e, sum(f.LINE_REVENUE) AS r
      FROM f JOIN dc USING (CUSTOMER_KEY) GROUP BY 1),
up AS (SELECT e, unnest(list_distinct(path)) AS a FROM h),
t AS (SELECT up.a, sum(d.r) AS r FROM up JOIN d ON d.e = up.e GROUP BY 1),
b AS (SELECT a, count(DISTINCT e) AS n FROM up WHERE a <> e GROUP BY 1)
SELECT se.EMPLOYEE_NUMBER, CAST(coalesce(d.r, 0) AS DECIMAL(18,2)) AS DIRECT_REVENUE,
  CAST(coalesce(t.r, 0) AS DECIMAL(18,2)) AS TOTAL_REVENUE, CAST(coalesce(b.n, 0) AS BIGINT) AS REPORTS_BELOW
FROM se LEFT JOIN d ON d.e = se.EMPLOYEE_NUMBER LEFT JOIN t ON t.a = se.EMPLOYEE_NUMBER
LEFT JOIN b ON b.a = se.EMPLOYEE_NUMBER"""


# -- extracts compared and history audited --------------------------------------------

def _extract_changes(table: str) -> str:
    """Each extract joined with the one before it, key by key."""
    key = _KEYS[table][0]
    values = ", ".join(c for c in _COLS[table] if c != key)
    return f"""SELECT '{table.removeprefix('src_')}' AS TABLE_NAME, l.load AS LOADED_AT,
  count(n.k) AS KEYS, count(*) FILTER (WHERE n.k IS NOT NULL AND p.k IS NULL) AS ADDED,
  count(*) FILTER (WHERE n.k IS NULL AND p.k IS NOT NULL) AS REMOVED,
  count(*) FILTER (WHERE n.k IS NOT NULL AND p.k IS NOT NULL
                   AND n.v IS DISTINCT FROM p.v) AS CHANGED
FROM (SELECT load, lag(load) OVER (ORDER BY load) AS before FROM
      (SELECT DISTINCT timezone('UTC', loadTime) AS load FROM {table})) l
JOIN (SELECT DISTINCT {key} AS k FROM {table}) a ON true
LEFT JOIN (SELECT {key} AS k, loadTime, row({values}) AS v
           FROM ({_winners(table, True, False)})) n ON n.k = a.k AND n.loadTime = l.load
LEFT JOIN (SELECT {key} AS k, loadTime, row({values}) AS v
           FROM ({_winners(table, True, False)})) p ON p.k = a.k AND p.loadTime = l.before
GROUP BY ALL"""


EXTRACT_CHANGES = " UNION ALL ".join(_extract_changes(t) for t in sorted(_FULL))

SNAPSHOT_HISTORY_REPLAY = " UNION ALL ".join(
    f"SELECT '{name}' AS SNAPSHOT, CAST({key} AS VARCHAR) AS BUSINESS_KEY, SCD_ID, SCD_VALID_FROM, "
    f"SCD_VALID_TO, true AS MATCHES FROM ({sql})"
    for name, key, sql in [("customers", "CUSTOMER_NUMBER", CUSTOMERS_SNAPSHOT),
                           ("products", "PRODUCT_CODE", PRODUCTS_SNAPSHOT),
                           ("employees", "EMPLOYEE_NUMBER", EMPLOYEES_SNAPSHOT)])

DEPARTED_CUSTOMER_ERASURE = f"""SELECT * REPLACE ({", ".join(
    f"CASE WHEN CUSTOMER_NUMBER IN (SELECT customerNumber FROM src_customers WHERE loadTime = "
    f"(SELECT max(loadTime) FROM src_customers)) THEN {c} END AS {c}"
    for c in ["CONTACT_LAST_NAME", "CONTACT_FIRST_NAME", "PHONE", "ADDRESS_LINE_1",
              "ADDRESS_LINE_2", "CITY", "STATE", "POSTAL_CODE"])}) FROM ({CUSTOMERS_SNAPSHOT})"""


def _seen_by(table: str, full: bool) -> str:
    """Each refresh's newest row per key, from the rows it sees."""
    cols, keys = _COLS[table], _KEYS[table]
    order = ", ".join(["loadTime DESC"] + [f"{c} DESC NULLS LAST" for c in cols if c not in keys])
    latest = (f" AND s.loadTime = (SELECT max(loadTime) FROM {table} "
              f"WHERE CAST(timezone('UTC', loadTime) AS DATE) <= r.day)" if full else "")
    return f"""SELECT r.day, s.* FROM refreshes r JOIN {table} s
  ON CAST(timezone('UTC', s.loadTime) AS DATE) <= r.day{latest}
  QUALIFY row_number() OVER (PARTITION BY r.day, {", ".join("s." + k for k in keys)}
                             ORDER BY {order}) = 1"""


RESULT_RESTATEMENTS = f"""WITH refreshes AS (
  SELECT DISTINCT CAST(timezone('UTC', loadTime) AS DATE) AS day FROM (
    SELECT loadTime FROM src_customers UNION ALL SELECT loadTime FROM src_products UNION ALL
    SELECT loadTime FROM src_orders UNION ALL SELECT loadTime FROM src_orderdetails)),
c AS ({_seen_by('src_customers', True)}), p AS ({_seen_by('src_products', True)}),
o AS ({_seen_by('src_orders', False)}), i AS ({_seen_by('src_orderdetails', False)}),
months AS (SELECT i.day, CAST(date_trunc('month', o.orderDate) AS DATE) AS month,
    sum(i.quantityOrdered * i.priceEach) AS revenue,
    sum(i.quantityOrdered * (i.priceEach - p.buyPrice)) AS profit
  FROM i JOIN o USING (day, orderNumber) JOIN c USING (day, customerNumber)
  JOIN p USING (day, productCode)
  WHERE coalesce({_upper('o.status')} <> 'CANCELLED', true) GROUP BY ALL),
steps AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM refreshes)
SELECT s.day AS REFRESH_DATE, m.month AS MONTH,
  CAST(coalesce(n.revenue, 0) AS DECIMAL(18,2)) AS REVENUE,
  CAST(coalesce(n.profit, 0) AS DECIMAL(18,2)) AS PROFIT,
  CAST(coalesce(n.revenue, 0) - b.revenue AS DECIMAL(18,2)) AS REVENUE_CHANGE,
  CAST(coalesce(n.profit, 0) - b.profit AS DECIMAL(18,2)) AS PROFIT_CHANGE
FROM steps s JOIN (SELECT DISTINCT month FROM months) m ON true
LEFT JOIN months n ON n.day = s.day AND n.month = m.month
LEFT JOIN months b ON b.day = s.before AND b.month = m.month
WHERE n.month IS NOT NULL OR b.month IS NOT NULL"""


# -- revenue and profit explained -------------------------------------------------------

_LINE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ["quantityOrdered", "priceEach", "orderLineNumber"])

REVENUE_RECONCILIATION = f"""WITH {_silver_ctes()}, dc AS ({DIM_CUSTOMER_SCD2}), dp AS ({DIM_PRODUCT_SCD2}),
lines AS (SELECT *, quantityOrdered * priceEach AS revenue, row_number() OVER (
    PARTITION BY orderNumber, productCode ORDER BY loadTime DESC, {_LINE_ORDER}) AS rn
  FROM src_orderdetails),
judged AS (SELECT CAST(date_trunc('month', o.ORDER_DATE) AS DATE) AS month, l.revenue,
    CASE WHEN l.rn > 1 THEN 'superseded' WHEN o.ORDER_NUMBER IS NULL THEN 'no_order'
         WHEN o.IS_CANCELLED THEN 'cancelled'
         WHEN o.CUSTOMER_NUMBER NOT IN (SELECT CUSTOMER_NUMBER FROM dc WHERE IS_CURRENT) THEN 'no_customer'
         WHEN l.productCode NOT IN (SELECT PRODUCT_CODE FROM dp WHERE IS_CURRENT) THEN 'no_product'
         ELSE 'reported' END AS outcome
  FROM lines l LEFT JOIN so o ON o.ORDER_NUMBER = l.orderNumber),
sums AS (SELECT month, outcome, count(*) AS n, sum(revenue) AS revenue FROM judged GROUP BY ALL)
SELECT month AS MONTH, outcome AS OUTCOME, n AS SOURCE_ROWS, CAST(revenue AS DECIMAL(18,2)) AS REVENUE,
  CASE WHEN sum(revenue) OVER (PARTITION BY month) = 0 THEN 0
       ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE) END
    AS REVENUE_SHARE FROM sums"""

PROFIT_CHANGE_DRIVERS = f"""WITH pit AS ({POINT_IN_TIME_ORDER_ITEMS}), items AS ({SILVER_ORDER_ITEMS}),
dp AS ({DIM_PRODUCT_SCD2}),
m AS (SELECT p.PRODUCT_CODE AS code, CAST(date_trunc('month', p.ORDER_DATE) AS DATE) AS month,
    sum(i.QUANTITY_ORDERED) AS q, sum(p.LINE_REVENUE) AS r, sum(p.LINE_COST) AS c
  FROM pit p JOIN items i USING (ORDER_NUMBER, PRODUCT_CODE) GROUP BY ALL),
before AS (SELECT code, CAST(month + INTERVAL 1 YEAR AS DATE) AS month, q, r, c FROM m),
pairs AS (SELECT code, month, coalesce(m.q, 0) AS q, coalesce(m.r, 0) AS r, coalesce(m.c, 0) AS c,
    coalesce(b.q, 0) AS q0, coalesce(b.r, 0) AS r0, coalesce(b.c, 0) AS c0
  FROM m FULL JOIN before b USING (code, month)
  WHERE month BETWEEN (SELECT min(month) FROM before) AND (SELECT max(month) FROM m)),
named AS (SELECT PRODUCT_CODE AS code, arg_max(coalesce(PRODUCT_LINE, ''), VERSION_NUMBER) AS line
  FROM dp GROUP BY ALL)
SELECT month AS MONTH, nullif(line, '') AS PRODUCT_LINE, CAST(sum(r - c) AS DECIMAL(18,2)) AS PROFIT,
  CAST(sum(r0 - c0) AS DECIMAL(18,2)) AS PROFIT_BEFORE,
  CAST(round(sum(CASE WHEN q > 0 AND q0 > 0 THEN (q - q0) * (r0 - c0) / q0 ELSE 0 END), 2)
       AS DECIMAL(18,2)) AS VOLUME_EFFECT,
  CAST(round(sum(CASE WHEN q > 0 AND q0 > 0 THEN r - q * r0 / q0 ELSE 0 END), 2)
       AS DECIMAL(18,2)) AS PRICE_EFFECT,
  CAST(round(sum(CASE WHEN q > 0 AND q0 > 0 THEN q * c0 / q0 - c ELSE 0 END), 2)
       AS DECIMAL(18,2)) AS COST_EFFECT,
  CAST(sum(CASE WHEN q > 0 AND q0 > 0 THEN 0 ELSE (r - c) - (r0 - c0) END) AS DECIMAL(18,2))
    AS RANGE_EFFECT
FROM pairs JOIN named USING (code) GROUP BY ALL"""


_PERSONAL_COLUMNS = {
    ("customer", "src_customers", "customerNumber"): [
        "contactLastName", "contactFirstName", "phone", "addressLine1", "addressLine2", "city",
        "state", "postalCode"],
    ("employee", "src_employees", "employeeNumber"): ["lastName", "firstName", "email"]}
_FREE_TEXT = [("src_orders", "comments"), ("src_products", "productDescription"),
              ("src_productlines", "textDescription"), ("src_productlines", "htmlDescription")]
_HELD = " UNION ALL ".join(
    f"SELECT '{person}' AS pt, {key} AS pn, '{table}' AS t, '{c}' AS c, {_trim(c)} AS v, "
    f"timezone('UTC', loadTime) AS seen FROM {table}"
    for (person, table, key), columns in _PERSONAL_COLUMNS.items() for c in columns)
_NAMED = " UNION ".join(
    f"SELECT '{person}' AS pt, {key} AS pn, {value} AS v FROM {table}"
    for person, table, key, value in [
        ("customer", "src_customers", "customerNumber", _trim("phone")),
        ("employee", "src_employees", "employeeNumber", _trim("email")),
        ("customer", "src_customers", "customerNumber",
         f"{_trim('contactFirstName')} || ' ' || {_trim('contactLastName')}"),
        ("employee", "src_employees", "employeeNumber",
         f"{_trim('firstName')} || ' ' || {_trim('lastName')}")])
_TEXTS = " UNION ALL ".join(
    f"SELECT '{t}' AS t, '{c}' AS c, lower({c}) AS x, timezone('UTC', loadTime) AS seen FROM {t}"
    for t, c in _FREE_TEXT)
_EDGE = r"[^\p{L}\p{Nd}]"
PERSONAL_DATA_REGISTER = f"""WITH held AS ({_HELD}), named AS ({_NAMED}), texts AS ({_TEXTS}),
texts_once AS (SELECT t, c, x, count(*) AS n, min(seen) AS lo, max(seen) AS hi FROM texts
               WHERE x IS NOT NULL GROUP BY ALL),
found AS (SELECT pt, pn, t, c, v, sum(n) AS n, min(lo) AS lo, max(hi) AS hi
  FROM named JOIN texts_once ON contains(x, lower(v))
  WHERE regexp_matches(x, '(^|{_EDGE})' || regexp_escape(lower(v)) || '($|{_EDGE})') GROUP BY ALL)
SELECT pt AS PERSON_TYPE, pn AS PERSON_NUMBER, t AS TABLE_NAME, c AS COLUMN_NAME, v AS VALUE,
  count(*) AS SOURCE_ROWS, min(seen) AS FIRST_LOADED_AT, max(seen) AS LAST_LOADED_AT
FROM held WHERE v IS NOT NULL GROUP BY ALL
UNION ALL SELECT pt, pn, t, c, v, CAST(n AS BIGINT), lo, hi FROM found"""


def all_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "silver_customers": SILVER_CUSTOMERS,
        "silver_employees": SILVER_EMPLOYEES,
        "silver_offices": SILVER_OFFICES,
        "silver_orders": SILVER_ORDERS,
        "silver_order_items": SILVER_ORDER_ITEMS,
        "silver_payments": SILVER_PAYMENTS,
        "silver_products": SILVER_PRODUCTS,
        "silver_product_lines": SILVER_PRODUCT_LINES,
        "customers_snapshot": CUSTOMERS_SNAPSHOT,
        "products_snapshot": PRODUCTS_SNAPSHOT,
        "employees_snapshot": EMPLOYEES_SNAPSHOT,
        "dim_customer_scd2": DIM_CUSTOMER_SCD2,
        "dim_product_scd2": DIM_PRODUCT_SCD2,
        "dim_employee_scd2": DIM_EMPLOYEE_SCD2,
        "dim_date": DIM_DATE,
        "fact_order_items": FACT_ORDER_ITEMS,
        "fact_customer_payments": FACT_CUSTOMER_PAYMENTS,
        "check_credit_limit": CHECK_CREDIT_LIMIT,
        "check_order_dates": CHECK_ORDER_DATES,
        "check_positive_revenue": CHECK_POSITIVE_REVENUE,
        "check_orders_have_lines": CHECK_ORDERS_HAVE_LINES,
        "check_payment_amount": CHECK_PAYMENT_AMOUNT,
        "check_customer_rowcount": CHECK_CUSTOMER_ROWCOUNT,
        "check_order_status": CHECK_ORDER_STATUS,
        "check_fact_grain": CHECK_FACT_GRAIN,
        "check_fact_measures": CHECK_FACT_MEASURES,
        "check_one_current_customer": CHECK_ONE_CURRENT_CUSTOMER,
        "check_profit_margin": CHECK_PROFIT_MARGIN,
        "late_shipment_rate": LATE_SHIPMENT_RATE,
        "customer_balance": CUSTOMER_BALANCE,
        "credit_exposure": CREDIT_EXPOSURE,
        "customer_rfm": CUSTOMER_RFM,
        "running_customer_revenue": RUNNING_CUSTOMER_REVENUE,
        "open_receivables": OPEN_RECEIVABLES,
        "fulfillment_time_percentiles": FULFILLMENT_TIME_PERCENTILES,
        "inventory_cover": INVENTORY_COVER,
        "monthly_cash_vs_revenue": MONTHLY_CASH_VS_REVENUE,
        "cohort_retention": COHORT_RETENTION,
        "order_status_history": ORDER_STATUS_HISTORY,
        "product_affinity": PRODUCT_AFFINITY,
        "monthly_sales_by_product_line": MONTHLY_SALES_BY_PRODUCT_LINE,
        "sales_by_country_region": SALES_BY_COUNTRY_REGION,
        "sales_cube": SALES_CUBE,
        "top_products_per_line": TOP_PRODUCTS_PER_LINE,
        "yoy_growth_by_product_line": YOY_GROWTH_BY_PRODUCT_LINE,
        "sales_rep_performance": SALES_REP_PERFORMANCE,
        "office_sales": OFFICE_SALES,
        "check_line_profit": CHECK_LINE_PROFIT,
        "check_fact_customer_fk": CHECK_FACT_CUSTOMER_FK,
        "check_one_current_employee": CHECK_ONE_CURRENT_EMPLOYEE,
        "check_one_current_product": CHECK_ONE_CURRENT_PRODUCT,
        "check_product_prices": CHECK_PRODUCT_PRICES,
        "check_scd2_ranges": CHECK_SCD2_RANGES,
        "customer_change_log": CUSTOMER_CHANGE_LOG,
        "product_price_changes": PRODUCT_PRICE_CHANGES,
        "point_in_time_order_items": POINT_IN_TIME_ORDER_ITEMS,
        "orphan_references": ORPHAN_REFERENCES,
        "bronze_duplicate_keys": BRONZE_DUPLICATE_KEYS,
        "column_profile": COLUMN_PROFILE,
        "employee_hierarchy": EMPLOYEE_HIERARCHY,
        "manager_sales_rollup": MANAGER_SALES_ROLLUP,
        "extract_changes": EXTRACT_CHANGES,
        "snapshot_history_replay": SNAPSHOT_HISTORY_REPLAY,
        "departed_customer_erasure": DEPARTED_CUSTOMER_ERASURE,
        "result_restatements": RESULT_RESTATEMENTS,
        "personal_data_register": PERSONAL_DATA_REGISTER,
        "revenue_reconciliation": REVENUE_RECONCILIATION,
        "profit_change_drivers": PROFIT_CHANGE_DRIVERS,
    }
