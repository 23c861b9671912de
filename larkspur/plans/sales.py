"""Sales reporting jobs: from the five retail tables to the monthly panel,
its validation and the rankings behind the state and category charts.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds
``purchases``, ``buyers``, ``order_lines``, ``products`` and
``category_names`` as Parquet, and returns a DataFrame.  The ``*_SQL``
constants state the same results in plain SQL over tables of those names;
the test-suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators import sales as S
from larkspur.session import fresh_path
from larkspur.sources.retail import read_retail

# ---------------------------------------------------------------- SQL ------

SALES_FACT_SQL = """
SELECT p.order_id, p.customer_id,
       CAST(year(p.order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(p.order_purchase_timestamp) AS INTEGER) AS month,
       b.customer_state, l.product_id, l.price,
       pr.product_category_name, c.product_category_name_english
FROM purchases p
JOIN buyers b ON p.customer_id = b.customer_id
JOIN order_lines l ON p.order_id = l.order_id
JOIN products pr ON l.product_id = pr.product_id
JOIN category_names c ON pr.product_category_name = c.product_category_name
"""

MONTHLY_SALES_EXACT_SQL = f"""
SELECT year, month, customer_state, product_category_name_english,
       COALESCE(SUM(CAST(price AS DECIMAL(18,2))), 0) AS monthly_sales
FROM ({SALES_FACT_SQL}) fact
WHERE customer_state IS NOT NULL
GROUP BY year, month, customer_state, product_category_name_english
"""

MONTHLY_SALES_SQL = f"""
SELECT year, month, customer_state, product_category_name_english,
       CAST(monthly_sales AS DOUBLE) AS monthly_sales
FROM ({MONTHLY_SALES_EXACT_SQL}) panel
"""

SALES_CARDINALITY_SQL = f"""
SELECT CAST(COUNT(DISTINCT customer_state) AS BIGINT) AS n_states,
       CAST(COUNT(DISTINCT product_category_name_english) AS BIGINT) AS n_categories
FROM ({MONTHLY_SALES_SQL}) panel
"""

STATE_DISTINCT_TOTALS_SQL = f"""
SELECT customer_state, CAST(COUNT(DISTINCT monthly_sales) AS BIGINT) AS n_distinct
FROM ({MONTHLY_SALES_EXACT_SQL}) panel
GROUP BY customer_state
"""

CATEGORY_DISTINCT_PRICES_SQL = f"""
SELECT product_category_name_english,
       CAST(COUNT(DISTINCT CAST(price AS DECIMAL(18,2))) AS BIGINT) AS n_distinct
FROM ({SALES_FACT_SQL}) fact
GROUP BY product_category_name_english
"""

TOP_STATES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_distinct DESC, customer_state) AS INTEGER) AS rank,
       customer_state, n_distinct
FROM ({STATE_DISTINCT_TOTALS_SQL}) s
ORDER BY n_distinct DESC, customer_state
LIMIT 10
"""

TOP_STATES_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_state) AS INTEGER) AS rank,
       customer_state, CAST(revenue AS DOUBLE) AS revenue
FROM (SELECT customer_state, SUM(monthly_sales) AS revenue
      FROM ({MONTHLY_SALES_EXACT_SQL}) panel GROUP BY customer_state) s
ORDER BY revenue DESC, customer_state
LIMIT 10
"""

TOP_CATEGORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_distinct DESC, product_category_name_english)
            AS INTEGER) AS rank,
       product_category_name_english, n_distinct
FROM ({CATEGORY_DISTINCT_PRICES_SQL}) c
ORDER BY n_distinct DESC, product_category_name_english
LIMIT 5
"""

TOP_CATEGORIES_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_category_name_english)
            AS INTEGER) AS rank,
       product_category_name_english, CAST(revenue AS DOUBLE) AS revenue
FROM (SELECT product_category_name_english,
             COALESCE(SUM(CAST(price AS DECIMAL(18,2))), 0) AS revenue
      FROM ({SALES_FACT_SQL}) fact GROUP BY product_category_name_english) c
ORDER BY revenue DESC, product_category_name_english
LIMIT 5
"""

TOP_CATEGORY_SHARES_SQL = f"""
SELECT rank, product_category_name_english, n_distinct,
       CAST(floor((n_distinct * 20000 + SUM(n_distinct) OVER ())
                  / (2 * SUM(n_distinct) OVER ())) / 100 AS DOUBLE) AS share_pct
FROM ({TOP_CATEGORIES_SQL}) t
"""

SALES_CHART_FIGURES_SQL = f"""
SELECT 'top_states' AS report, rank, customer_state AS label, n_distinct AS measure,
       CAST(NULL AS DOUBLE) AS share_pct
FROM ({TOP_STATES_SQL}) s
UNION ALL
SELECT 'top_categories' AS report, rank, product_category_name_english AS label,
       n_distinct AS measure, share_pct
FROM ({TOP_CATEGORY_SHARES_SQL}) c
"""

SALES_JOIN_LOSSES_SQL = """
WITH order_flags AS (
  SELECT p.order_id, bool_or(b.customer_id IS NOT NULL) AS has_buyer
  FROM purchases p
  LEFT JOIN (SELECT DISTINCT customer_id FROM buyers) b ON p.customer_id = b.customer_id
  GROUP BY p.order_id),
product_flags AS (
  SELECT pr.product_id, pr.product_category_name IS NOT NULL AS has_category,
         c.product_category_name IS NOT NULL AS has_translation
  FROM products pr
  LEFT JOIN category_names c ON pr.product_category_name = c.product_category_name),
reasons AS (
  SELECT CASE WHEN o.has_buyer IS NULL THEN 'no_order'
              WHEN NOT o.has_buyer THEN 'no_buyer'
              WHEN f.has_category IS NULL THEN 'no_product'
              WHEN NOT f.has_category THEN 'no_category'
              WHEN NOT f.has_translation THEN 'no_translation'
              ELSE 'kept' END AS reason,
         l.price
  FROM order_lines l
  LEFT JOIN order_flags o ON l.order_id = o.order_id
  LEFT JOIN product_flags f ON l.product_id = f.product_id),
all_reasons AS (
  SELECT * FROM (VALUES ('no_order'), ('no_buyer'), ('no_product'), ('no_category'),
                        ('no_translation'), ('kept')) v(reason))
SELECT a.reason, CAST(COUNT(r.reason) AS BIGINT) AS lines,
       CAST(COALESCE(SUM(CAST(r.price AS DECIMAL(18,2))), 0) AS DOUBLE) AS price_total
FROM all_reasons a LEFT JOIN reasons r ON a.reason = r.reason
GROUP BY a.reason
"""

SALES_DOUBLE_COUNT_AUDIT_SQL = f"""
WITH source AS (
  SELECT year, month, COUNT(*) AS n, SUM(CAST(price AS DECIMAL(18,2))) AS total
  FROM ({SALES_FACT_SQL}) f GROUP BY 1, 2),
current_orders AS (
  SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM purchases
  QUALIFY rank() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1),
once AS (
  SELECT year(p.order_purchase_timestamp) AS year, month(p.order_purchase_timestamp) AS month,
         COUNT(*) AS n, SUM(CAST(l.price AS DECIMAL(18,2))) AS total
  FROM current_orders p
  JOIN (SELECT DISTINCT customer_id FROM buyers) b USING (customer_id)
  JOIN (SELECT DISTINCT order_id, order_item_id, product_id, price FROM order_lines) l USING (order_id)
  JOIN products USING (product_id) JOIN category_names USING (product_category_name)
  GROUP BY 1, 2)
SELECT CAST(s.year AS INTEGER) AS year, CAST(s.month AS INTEGER) AS month, CAST(s.n AS BIGINT) AS source_lines,
       CAST(COALESCE(s.total, 0) AS DOUBLE) AS source_total, CAST(COALESCE(o.n, 0) AS BIGINT) AS once_lines,
       CAST(COALESCE(o.total, 0) AS DOUBLE) AS once_total
FROM source s LEFT JOIN once o ON s.year = o.year AND s.month = o.month
"""

SALES_LATE_ARRIVALS_SQL = """
WITH fact AS (
  SELECT p.order_purchase_timestamp AS bought, greatest(p.ingested_at, l.ingested_at) AS arrived,
         CAST(l.price AS DECIMAL(18,2)) AS price
  FROM purchases p JOIN buyers b USING (customer_id) JOIN order_lines l USING (order_id)
  JOIN products USING (product_id) JOIN category_names USING (product_category_name)),
lagged AS (
  SELECT year(bought) AS year, month(bought) AS month, COUNT(*) AS lines, COALESCE(SUM(price), 0) AS total,
         greatest(0, date_diff('month', bought, arrived)) AS lag
  FROM fact GROUP BY ALL),
known AS (
  SELECT *, SUM(total) OVER (PARTITION BY year, month ORDER BY lag) AS known_total,
         SUM(total) OVER (PARTITION BY year, month) AS month_total
  FROM lagged)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(lag AS INTEGER) AS lag, lines,
       CAST(total AS DOUBLE) AS total, CAST(known_total AS DOUBLE) AS known_total,
       CAST(known_total AS DOUBLE) / NULLIF(CAST(month_total AS DOUBLE), 0) AS known_share
FROM known
"""

# --------------------------------------------------------------- jobs ------


def sales_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item-level sales fact of the five retail tables."""
    return S.sales_fact(read_retail(spark, base_dir))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` (replacing it) and return
    the table as read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales panel, written as a table under the work folder."""
    panel = S.monthly_sales(read_retail(spark, base_dir))
    return write_table(panel, fresh_path(spark, "monthly_sales"))


def sales_join_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and price lost at each step of the sales join."""
    return S.join_losses(read_retail(spark, base_dir))


def sales_double_count_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much repeated rows and older order versions add to each month."""
    return S.double_count_audit(read_retail(spark, base_dir))


def sales_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each month's sales is known when the month closes, and how
    much late exports add in the months after."""
    return S.late_arrivals(read_retail(spark, base_dir))


def sales_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct states and categories of the monthly panel."""
    return S.sales_cardinality(S.monthly_sales(read_retail(spark, base_dir)))


def state_distinct_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct monthly totals per buyer state."""
    return S.state_distinct_totals(read_retail(spark, base_dir))


def state_distinct_totals_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct monthly totals per buyer state."""
    return S.state_distinct_totals(read_retail(spark, base_dir), approx=True)


def category_distinct_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct item prices per English category."""
    return S.category_distinct_prices(read_retail(spark, base_dir))


def category_distinct_prices_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct item prices per English category."""
    return S.category_distinct_prices(read_retail(spark, base_dir), approx=True)


def top_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten states with the most distinct monthly totals."""
    return S.top_k(S.state_distinct_totals(read_retail(spark, base_dir)), S.STATE, "n_distinct", 10)


def top_states_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten states with the largest total sales."""
    ranked = S.top_k(S.state_revenue(read_retail(spark, base_dir)), S.STATE, "revenue", 10)
    return ranked.withColumn("revenue", F.col("revenue").cast("double"))


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five English categories with the most distinct item prices."""
    return S.top_k(S.category_distinct_prices(read_retail(spark, base_dir)), S.CATEGORY,
                   "n_distinct", 5)


def top_categories_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five English categories with the largest total item price."""
    ranked = S.top_k(S.category_revenue(read_retail(spark, base_dir)), S.CATEGORY, "revenue", 5)
    return ranked.withColumn("revenue", F.col("revenue").cast("double"))


def top_category_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five top categories with their share of the five's combined count."""
    return S.with_shares(top_categories(spark, base_dir), "n_distinct")


def sales_chart_figures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbers behind the state and category charts, as one long table."""
    t = read_retail(spark, base_dir)
    states = S.top_k(S.state_distinct_totals(t), S.STATE, "n_distinct", 10)
    categories = S.with_shares(
        S.top_k(S.category_distinct_prices(t), S.CATEGORY, "n_distinct", 5), "n_distinct")
    return (states.select(F.lit("top_states").alias("report"), "rank",
                          F.col(S.STATE).alias("label"), F.col("n_distinct").alias("measure"),
                          F.lit(None).cast("double").alias("share_pct"))
            .unionByName(categories.select(F.lit("top_categories").alias("report"), "rank",
                                           F.col(S.CATEGORY).alias("label"),
                                           F.col("n_distinct").alias("measure"), "share_pct")))
