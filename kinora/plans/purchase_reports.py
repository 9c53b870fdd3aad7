"""Reports over the purchase table as one load leaves it.

Line amount is quantity times the exactly widened unit price; a NULL in
either leaves the line out of sums, and a sum over no amounts is NULL.  All
reports aggregate with Spark's partial (map-side) aggregation, so a customer
or country holding a large share of the lines is pre-combined in every task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinora.operators.dimensions import dense_keys, dimension
from kinora.operators.fact import customer_totals
from kinora.operators.profile import field_profile
from kinora.operators.purchases import PURCHASE_COLUMNS, line_amount
from kinora.plans.inputs import purchase_table, staged_purchases
from kinora.session import stored

# DuckDB SQL of the purchase table after one load, over the raw feeds; the
# report SQL below builds on it as a common table expression.
PURCHASE_TABLE_SQL = r"""
WITH raw_lines AS (
  SELECT *, regexp_replace(customer_ref, '^\s+|\s+$', '', 'g') AS ref_text
  FROM purchase_rows
), referenced AS (
  SELECT *,
    CASE
      WHEN customer_ref IS NULL OR ref_text = ''
        OR ref_text IN ('NA', 'NaN', 'nan', 'N/A', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN 'missing'
      WHEN NOT regexp_full_match(ref_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad'
      ELSE 'ok'
    END AS ref_status,
    CASE
      WHEN regexp_extract(ref_text, '^[+-]?0*([0-9]*)', 1) = '' THEN '0'
      WHEN starts_with(ref_text, '-') THEN '-' || regexp_extract(ref_text, '^[+-]?0*([0-9]*)', 1)
      ELSE regexp_extract(ref_text, '^[+-]?0*([0-9]*)', 1)
    END AS parsed_customer
  FROM raw_lines
), classified AS (
  SELECT *,
    CASE
      WHEN ref_status = 'missing' THEN 'missing_customer'
      WHEN ref_status = 'bad' THEN 'bad_customer'
      WHEN (quantity IS NOT NULL AND (NOT regexp_full_match(trim(quantity), '[+-]?[0-9]+')
                                      OR TRY_CAST(trim(quantity) AS INTEGER) IS NULL))
        OR (invoice_date IS NOT NULL AND (NOT regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                          OR TRY_STRPTIME(invoice_date, '%Y-%m-%d %H:%M:%S') IS NULL))
        OR (unit_price IS NOT NULL AND NOT regexp_full_match(trim(unit_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
        THEN 'bad_value'
    END AS reason
  FROM referenced
), purchases AS (
  SELECT invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country
  FROM stored_purchases
  UNION ALL
  SELECT invoice_number, stock_code, detail, CAST(trim(quantity) AS INTEGER),
         CAST(STRPTIME(invoice_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP), CAST(trim(unit_price) AS FLOAT),
         parsed_customer, country
  FROM classified WHERE reason IS NULL
), priced AS (
  SELECT *, CAST(CAST(unit_price AS VARCHAR) AS DOUBLE) AS price, quantity * CAST(CAST(unit_price AS VARCHAR) AS DOUBLE) AS amount
  FROM purchases
), labelled AS (
  SELECT cid, id_review,
         CASE WHEN regexp_matches(lower(review_str), '(^|[ \t\n\x0B\f\r])good([ \t\n\x0B\f\r]|$)') THEN 1 ELSE 0 END
           AS positive_review
  FROM review_rows
)
"""


def country_monthly_revenue(purchases: DataFrame) -> DataFrame:
    """Lines, invoices and revenue per country and invoice month."""
    return (
        purchases.select(
            "country",
            F.year("invoice_date").alias("year"),
            F.month("invoice_date").alias("month"),
            "invoice_number",
            line_amount().alias("amount"),
        )
        .groupBy("country", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("invoice_number").alias("invoices"),
            F.sum("amount").alias("revenue"),
        )
    )


COUNTRY_MONTHLY_REVENUE_SQL = PURCHASE_TABLE_SQL + """
SELECT country, CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
       COUNT(*) AS lines, COUNT(DISTINCT invoice_number) AS invoices, SUM(amount) AS revenue
FROM priced GROUP BY 1, 2, 3
"""


def cancellation_summary(purchases: DataFrame) -> DataFrame:
    """Invoices, cancelled invoices, cancelled lines and value per country."""
    cancelled = F.col("invoice_number").startswith("C")
    return (
        purchases.select("country", "invoice_number", cancelled.alias("cancelled"), line_amount().alias("amount"))
        .groupBy("country")
        .agg(
            F.countDistinct("invoice_number").alias("invoices"),
            F.countDistinct(F.when(F.col("cancelled"), F.col("invoice_number"))).alias("cancelled_invoices"),
            F.count(F.when(F.col("cancelled"), F.lit(1))).alias("cancelled_lines"),
            F.sum(F.when(F.col("cancelled"), F.col("amount"))).alias("cancelled_value"),
        )
    )


CANCELLATION_SUMMARY_SQL = PURCHASE_TABLE_SQL + """
SELECT country, COUNT(DISTINCT invoice_number) AS invoices,
       COUNT(DISTINCT CASE WHEN starts_with(invoice_number, 'C') THEN invoice_number END) AS cancelled_invoices,
       COUNT(CASE WHEN starts_with(invoice_number, 'C') THEN 1 END) AS cancelled_lines,
       SUM(CASE WHEN starts_with(invoice_number, 'C') THEN amount END) AS cancelled_value
FROM priced GROUP BY 1
"""


def invoice_totals(purchases: DataFrame) -> DataFrame:
    """One row per invoice: lines, units, total value, first time, customers."""
    return (
        purchases.select("invoice_number", "quantity", "invoice_date", "customer_id", line_amount().alias("amount"))
        .groupBy("invoice_number")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("quantity").cast("long")).alias("units"),
            F.sum("amount").alias("total"),
            F.min("invoice_date").alias("first_time"),
            F.countDistinct("customer_id").alias("customers"),
        )
    )


INVOICE_TOTALS_SQL = PURCHASE_TABLE_SQL + """
SELECT invoice_number, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units, SUM(amount) AS total,
       MIN(invoice_date) AS first_time, COUNT(DISTINCT customer_id) AS customers
FROM priced GROUP BY 1
"""


def customer_spend(staged: DataFrame) -> DataFrame:
    """Spend and line count per customer over the staged purchases."""
    return customer_totals(staged).select("customer_id", "spend", "lines")


CUSTOMER_SPEND_SQL = PURCHASE_TABLE_SQL + """
SELECT customer_id, SUM(amount) AS spend, COUNT(*) AS lines FROM priced GROUP BY 1
"""


def top_products_by_revenue(purchases: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` stock codes by revenue, ties by code; codes with NULL revenue left out."""
    revenue = (
        purchases.select("stock_code", line_amount().alias("amount"))
        .groupBy("stock_code")
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))
        .where(F.col("revenue").isNotNull())
    )
    ranked = revenue.orderBy(F.col("revenue").desc(), F.col("stock_code").asc()).limit(top)
    order = Window.orderBy(F.col("revenue").desc(), F.col("stock_code").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "stock_code", "revenue", "lines")


TOP_PRODUCTS_BY_REVENUE_SQL = PURCHASE_TABLE_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, stock_code) AS INTEGER) AS rank, stock_code, revenue, lines
FROM (SELECT stock_code, SUM(amount) AS revenue, COUNT(*) AS lines FROM priced GROUP BY 1) t
WHERE revenue IS NOT NULL ORDER BY revenue DESC, stock_code LIMIT 20
"""


def top_customers_by_spend(staged: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` customers by spend with their share of all non-NULL spend."""
    spend = stored(customer_spend(staged).where(F.col("spend").isNotNull()), "customer-spend")
    total = spend.select(F.sum("spend")).scalar()
    ranked = spend.orderBy(F.col("spend").desc(), F.col("customer_id").asc()).limit(top)
    order = Window.orderBy(F.col("spend").desc(), F.col("customer_id").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "customer_id",
        "spend",
        "lines",
        (F.col("spend") / total).alias("share"),
    )


TOP_CUSTOMERS_BY_SPEND_SQL = PURCHASE_TABLE_SQL + """
, spend AS (SELECT customer_id, SUM(amount) AS spend, COUNT(*) AS lines FROM priced GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank, customer_id, spend, lines,
       spend / (SELECT SUM(spend) FROM spend) AS share
FROM spend WHERE spend IS NOT NULL ORDER BY spend DESC, customer_id LIMIT 20
"""


def customer_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Per month of first purchase and months since then: customers who bought, and their share of the cohort.

    Cancellations and rows without a time don't count.
    """
    month = F.trunc(F.to_date("invoice_date"), "month")
    active = (
        purchases.where(F.col("invoice_date").isNotNull() & ~F.col("invoice_number").startswith("C"))
        .select("customer_id", month.alias("month"))
        .distinct()
    )
    months = F.collect_list("month")
    since = F.transform(
        months, lambda m: F.struct(F.array_min(months).alias("cohort_month"), m.alias("month"))
    )
    found = active.groupBy("customer_id").agg(F.explode(since).alias("found")).select("found.*")
    counts = found.groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")
    ).agg(F.count("*").alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("share", F.col("customers") / size)


def customer_cohort_retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_cohort_retention(purchase_table(spark, tables_dir))


CUSTOMER_COHORT_RETENTION_SQL = PURCHASE_TABLE_SQL + """
, active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month
  FROM purchases WHERE invoice_date IS NOT NULL AND invoice_number NOT LIKE 'C%'
), cohorts AS (SELECT customer_id, MIN(month) AS cohort_month FROM active GROUP BY 1)
, counts AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, COUNT(*) AS customers
  FROM active JOIN cohorts ON active.customer_id IS NOT DISTINCT FROM cohorts.customer_id GROUP BY 1, 2
)
SELECT cohort_month, months_since, customers,
       customers / MAX(customers) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort_month) AS share
FROM counts
"""


def customer_rfm(purchases: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    per_customer = (
        purchases.select(
            "customer_id",
            "invoice_date",
            F.when(~F.col("invoice_number").startswith("C"), F.col("invoice_number")).alias("order_invoice"),
            line_amount().alias("amount"),
        )
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("last_time"),
            F.countDistinct("order_invoice").alias("frequency"),
            F.sum("amount").alias("monetary"),
        )
    )
    per_customer = stored(per_customer, "customer-rfm")
    latest = per_customer.select(F.max("last_time")).scalar()
    return per_customer.select(
        "customer_id",
        "last_time",
        F.datediff(F.to_date(latest), F.to_date("last_time")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


CUSTOMER_RFM_SQL = PURCHASE_TABLE_SQL + """
SELECT customer_id, MAX(invoice_date) AS last_time,
       CAST(date_diff('day', CAST(MAX(invoice_date) AS DATE), CAST((SELECT MAX(invoice_date) FROM priced) AS DATE)) AS INTEGER) AS recency_days,
       COUNT(DISTINCT CASE WHEN NOT starts_with(invoice_number, 'C') THEN invoice_number END) AS frequency,
       SUM(amount) AS monetary
FROM priced GROUP BY 1
"""


def monthly_active_customers(purchases: DataFrame) -> DataFrame:
    """Active and first-time customers per invoice month (cancellations left out)."""
    orders = purchases.where(F.col("invoice_date").isNotNull() & ~F.col("invoice_number").startswith("C"))
    months = orders.select(
        "customer_id", (F.year("invoice_date") * 100 + F.month("invoice_date")).alias("period")
    ).distinct()
    first = months.groupBy("customer_id").agg(F.min("period").alias("first_period"))
    active = months.groupBy("period").agg(F.count(F.lit(1)).alias("active"))
    new = first.groupBy(F.col("first_period").alias("period")).agg(F.count(F.lit(1)).alias("new_customers"))
    return active.join(new, "period", "left").select(
        (F.col("period") / 100).cast("int").alias("year"),
        (F.col("period") % 100).cast("int").alias("month"),
        "active",
        F.coalesce("new_customers", F.lit(0)).cast("long").alias("new_customers"),
    )


MONTHLY_ACTIVE_CUSTOMERS_SQL = PURCHASE_TABLE_SQL + """
, months AS (
  SELECT DISTINCT customer_id, year(invoice_date) * 100 + month(invoice_date) AS period
  FROM priced WHERE invoice_date IS NOT NULL AND NOT starts_with(invoice_number, 'C')
), firsts AS (SELECT customer_id, MIN(period) AS first_period FROM months GROUP BY 1)
SELECT CAST(m.period // 100 AS INTEGER) AS year, CAST(m.period % 100 AS INTEGER) AS month,
       COUNT(*) AS active, COUNT(CASE WHEN f.first_period = m.period THEN 1 END) AS new_customers
FROM months m JOIN firsts f USING (customer_id) GROUP BY m.period
"""


def product_price_ranges(purchases: DataFrame) -> DataFrame:
    """Distinct price points, lowest and highest price, and lines per stock code."""
    price = F.col("unit_price").cast("string").cast("double")
    return (
        purchases.select("stock_code", price.alias("price"))
        .groupBy("stock_code")
        .agg(
            F.countDistinct("price").alias("prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


PRODUCT_PRICE_RANGES_SQL = PURCHASE_TABLE_SQL + """
SELECT stock_code, COUNT(DISTINCT price) AS prices, MIN(price) AS min_price, MAX(price) AS max_price, COUNT(*) AS lines
FROM priced GROUP BY 1
"""


def country_dimension(purchases: DataFrame) -> DataFrame:
    """Dense keys for every country text, NULL first."""
    return dimension(purchases, "country", "id_dim_country")


COUNTRY_DIMENSION_SQL = PURCHASE_TABLE_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY country ASC NULLS FIRST) AS BIGINT) AS id_dim_country, country
FROM (SELECT DISTINCT country FROM priced) t
"""


def product_dimension(purchases: DataFrame) -> DataFrame:
    """Dense keys for every stock code, NULL first (range-partitioned numbering)."""
    return dense_keys(purchases, "stock_code", "id_dim_product")


PRODUCT_DIMENSION_SQL = PURCHASE_TABLE_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY stock_code ASC NULLS FIRST) AS BIGINT) AS id_dim_product, stock_code
FROM (SELECT DISTINCT stock_code FROM priced) t
"""


def customer_dimension(purchases: DataFrame) -> DataFrame:
    """Dense keys for every customer id, numbered across many tasks."""
    return dense_keys(purchases, "customer_id", "id_dim_customer")


CUSTOMER_DIMENSION_SQL = PURCHASE_TABLE_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY customer_id ASC NULLS FIRST) AS BIGINT) AS id_dim_customer, customer_id
FROM (SELECT DISTINCT customer_id FROM priced) t
"""


def purchase_field_profile(purchases: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of each purchase table column."""
    return field_profile(purchases, PURCHASE_COLUMNS)


PURCHASE_FIELD_PROFILE_SQL = PURCHASE_TABLE_SQL + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS field, COUNT(*) AS row_count, COUNT(*) - COUNT({c}) AS nulls,
       COUNT(DISTINCT CAST({c} AS VARCHAR)) AS distinct_values FROM purchases"""
    for c in PURCHASE_COLUMNS
)


# Jobs over a folder of feeds.

def country_monthly_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_monthly_revenue(purchase_table(spark, tables_dir))


def cancellation_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cancellation_summary(purchase_table(spark, tables_dir))


def invoice_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_totals(purchase_table(spark, tables_dir))


def customer_spend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_spend(staged_purchases(spark, tables_dir))


def top_products_by_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_by_revenue(purchase_table(spark, tables_dir))


def top_customers_by_spend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_customers_by_spend(staged_purchases(spark, tables_dir))


def customer_rfm_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_rfm(purchase_table(spark, tables_dir))


def monthly_active_customers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_active_customers(purchase_table(spark, tables_dir))


def product_price_ranges_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_price_ranges(purchase_table(spark, tables_dir))


def country_dimension_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_dimension(purchase_table(spark, tables_dir))


def product_dimension_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_dimension(purchase_table(spark, tables_dir))


def customer_dimension_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_dimension(purchase_table(spark, tables_dir))


def purchase_field_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_field_profile(purchase_table(spark, tables_dir))
