"""Sales workflow: the item-level fact, the monthly panel and its rankings.

Money is summed as ``decimal(18,2)`` so totals are exact to the cent and do
not depend on the order in which partitions are combined; it is returned as
double at the end.

Plan notes for large inputs:

* ``order_lines`` is the largest table and its ``product_id`` is skewed (one
  product may carry a large share of all lines), so it meets the product
  dimension through :func:`larkspur.operators.joins.skew_safe_join`.
* the monthly panel is pre-aggregated to one row per order and category
  before the join to the order/buyer side, so the order join shuffles far
  fewer rows than there are lines; every order version and buyer copy still
  multiplies its lines exactly as the item-level fact does.
* distinct counts group on (key, value) first, so a state holding a large
  share of the rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.operators.joins import estimated_bytes, skew_safe_join
from larkspur.sources.retail import RetailTables

MONEY = T.DecimalType(18, 2)
STATE = "customer_state"
CATEGORY = "product_category_name_english"
PANEL_KEYS = ["year", "month", STATE, CATEGORY]

JOIN_LOSS_REASONS = ["no_order", "no_buyer", "no_product", "no_category",
                     "no_translation", "kept"]


def cents(col: Column | str) -> Column:
    """A price as an exact two-decimal amount."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def order_buyers(t: RetailTables) -> DataFrame:
    """One row per matching (order version, buyer row): order, customer,
    purchase year and month, and the buyer state as stored."""
    orders = t.purchases.select(
        "order_id", "customer_id",
        F.year("order_purchase_timestamp").alias("year"),
        F.month("order_purchase_timestamp").alias("month"))
    return orders.join(t.buyers.select("customer_id", STATE), "customer_id", "inner")


def product_categories(t: RetailTables) -> DataFrame:
    """Products with a translated category: product, native and English name."""
    products = t.products.select("product_id", "product_category_name")
    return skew_safe_join(products, t.category_names.select("product_category_name", CATEGORY),
                          "product_category_name")


def product_categories_bytes(t: RetailTables) -> int | None:
    """A size bound for :func:`product_categories`: the translation table has
    one row per native name, so the join keeps at most one row per product,
    each no wider than a product row plus a translation row."""
    products = estimated_bytes(t.products.select("product_id", "product_category_name"))
    names = estimated_bytes(t.category_names)
    if products is None or names is None:
        return None
    return 2 * products + names


def lines_with_category(t: RetailTables) -> DataFrame:
    """Order lines whose product has a translated category."""
    lines = t.order_lines.select("order_id", "product_id", "price")
    return skew_safe_join(lines, product_categories(t), "product_id",
                          dim_bytes=product_categories_bytes(t))


def sales_fact(t: RetailTables) -> DataFrame:
    """Item-level fact: one row per matching order version, buyer row, line,
    product and translation; nothing is filtered or deduplicated."""
    fact = order_buyers(t).join(lines_with_category(t), "order_id", "inner")
    return fact.select("order_id", "customer_id", "year", "month", STATE, "product_id",
                       "price", "product_category_name", CATEGORY)


def _order_category_totals(t: RetailTables) -> DataFrame:
    """Exact price total per (order, English category), nulls ignored."""
    return (lines_with_category(t)
            .groupBy("order_id", CATEGORY)
            .agg(F.sum(cents("price")).alias("amount")))


def monthly_sales(t: RetailTables, exact: bool = False) -> DataFrame:
    """Total item price by year, month, buyer state and English category.

    Groups with a null key are dropped; a group whose prices are all null
    totals 0.  With ``exact=True`` the total stays ``decimal``.
    """
    orders = order_buyers(t).where(F.col(STATE).isNotNull()).select("order_id", "year", "month", STATE)
    panel = (orders.join(_order_category_totals(t), "order_id", "inner")
             .groupBy(*PANEL_KEYS)
             .agg(F.coalesce(F.sum("amount"), F.lit(0).cast(MONEY)).alias("monthly_sales")))
    if not exact:
        panel = panel.withColumn("monthly_sales", F.col("monthly_sales").cast("double"))
    return panel


def sales_cardinality(panel: DataFrame) -> DataFrame:
    """Distinct states and distinct English categories of the panel."""
    return panel.agg(F.count_distinct(STATE).alias("n_states"),
                     F.count_distinct(CATEGORY).alias("n_categories"))


def distinct_per_group(df: DataFrame, key: str, value: Column, approx: bool = False,
                       rsd: float = 0.01) -> DataFrame:
    """Number of distinct non-null ``value`` per ``key``.

    The exact form groups on (key, value) first, with a map-side partial
    aggregate, so a heavy key is spread across tasks.  The approximate form
    uses HyperLogLog++ with relative standard deviation ``rsd``.
    """
    if approx:
        return df.groupBy(key).agg(
            F.approx_count_distinct(value, rsd).cast("double").alias("n_distinct"))
    # A null value stays as a pair of its own, so keys without values get 0.
    pairs = df.select(key, value.alias("_v")).distinct()
    return pairs.groupBy(key).agg(F.count("_v").alias("n_distinct"))


def state_distinct_totals(t: RetailTables, approx: bool = False) -> DataFrame:
    """Distinct monthly totals (to the cent) per buyer state of the panel."""
    panel = monthly_sales(t, exact=True)
    return distinct_per_group(panel, STATE, F.col("monthly_sales"), approx)


def category_distinct_prices(t: RetailTables, approx: bool = False) -> DataFrame:
    """Distinct item prices (to the cent) per English category of the fact.

    A line belongs to the fact when its order has at least one buyer row, so a
    semi join decides membership without multiplying lines."""
    orders_with_buyer = order_buyers(t).select("order_id")
    lines = lines_with_category(t).join(orders_with_buyer, "order_id", "left_semi")
    return distinct_per_group(lines, CATEGORY, cents("price"), approx)


def category_revenue(t: RetailTables) -> DataFrame:
    """Exact total price per English category over the fact's rows: each
    line counts once per matching (order version, buyer row)."""
    multiplicity = order_buyers(t).groupBy("order_id").agg(F.count("*").alias("copies"))
    totals = _order_category_totals(t).join(multiplicity, "order_id", "inner")
    return (totals.groupBy(CATEGORY)
            .agg(F.coalesce(F.sum(F.col("amount") * F.col("copies")), F.lit(0))
                 .cast(T.DecimalType(38, 2)).alias("revenue")))


def state_revenue(t: RetailTables) -> DataFrame:
    """Exact total of the panel's monthly sales per buyer state."""
    return (monthly_sales(t, exact=True).groupBy(STATE)
            .agg(F.sum("monthly_sales").alias("revenue")))


def top_k(df: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``key`` ascending
    (code-point order), numbered 1..k in column ``rank``.

    The limit runs as a per-partition top-k followed by a merge, so only
    ``k`` rows per partition move; ranks are then assigned over those k rows.
    """
    order = [F.desc(measure), F.asc(key)]
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      key, measure)


def with_shares(top: DataFrame, measure: str, name: str = "share_pct") -> DataFrame:
    """Each row's percentage of the rows' combined integer ``measure``,
    rounded half away from zero to two decimals, in exact integer arithmetic.
    Meant for a small, already limited table."""
    total = F.sum(measure).over(Window.partitionBy())
    hundredths = F.floor(F.try_divide(F.col(measure) * 20000 + total, total * 2))
    return top.withColumn(name, (hundredths / 100).cast("double"))


def join_losses(t: RetailTables) -> DataFrame:
    """Order lines lost at each join step, with their exact price total.

    Every stored line gets the first reason that applies; all six reasons
    appear, with zero counts where nothing is lost."""
    buyer_ids = t.buyers.select("customer_id").distinct().withColumn("_buyer", F.lit(True))
    order_flags = (t.purchases.select("order_id", "customer_id")
                   .join(buyer_ids, "customer_id", "left")
                   .groupBy("order_id")
                   .agg(F.max(F.coalesce("_buyer", F.lit(False))).alias("has_buyer")))
    names = t.category_names.select("product_category_name").withColumn("_named", F.lit(True))
    product_flags = (skew_safe_join(t.products.select("product_id", "product_category_name"),
                                    names, "product_category_name", how="left")
                     .select("product_id",
                             F.col("product_category_name").isNotNull().alias("has_category"),
                             F.coalesce("_named", F.lit(False)).alias("has_translation")))
    lines = t.order_lines.select("order_id", "product_id", "price")
    flagged = skew_safe_join(lines.join(order_flags, "order_id", "left"), product_flags,
                             "product_id", how="left", dim_bytes=product_categories_bytes(t))
    reason = (F.when(F.col("has_buyer").isNull(), "no_order")
              .when(~F.col("has_buyer"), "no_buyer")
              .when(F.col("has_category").isNull(), "no_product")
              .when(~F.col("has_category"), "no_category")
              .when(~F.col("has_translation"), "no_translation")
              .otherwise("kept"))
    counted = (flagged.groupBy(reason.alias("reason"))
               .agg(F.count("*").alias("lines"), F.sum(cents("price")).alias("price_total")))
    spark = t.order_lines.sparkSession
    reasons = spark.createDataFrame([(r,) for r in JOIN_LOSS_REASONS], "reason string")
    return (reasons.join(F.broadcast(counted), "reason", "left")
            .select("reason",
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce("price_total", F.lit(0)).cast("double").alias("price_total")))


def late_arrivals(t: RetailTables) -> DataFrame:
    """``year, month, lag, lines, total, known_total, known_share``: the rows of
    the item-level fact by the number of months between the purchase and the
    arrival of the last record they need, an order version or an order line.

    As in :func:`double_count_audit`, both sides are counted for each order
    before they meet."""
    index = lambda day: F.year(day) * 12 + F.month(day)
    orders = (t.purchases.select(
        "order_id", "customer_id", F.year("order_purchase_timestamp").alias("year"),
        F.month("order_purchase_timestamp").alias("month"), index("ingested_at").alias("_ordered"))
        .join(t.buyers.groupBy("customer_id").agg(F.count("*").alias("_buyers")), "customer_id")
        .groupBy("order_id", "year", "month", "_ordered").agg(F.sum("_buyers").alias("_times")))
    lines = skew_safe_join(
        t.order_lines.select("order_id", "product_id", cents("price").alias("_price"),
                             index("ingested_at").alias("_listed")),
        product_categories(t).select("product_id"), "product_id", dim_bytes=product_categories_bytes(t))
    lines = lines.groupBy("order_id", "_listed").agg(F.count("*").alias("_lines"), F.sum("_price").alias("_amount"))

    lag = F.greatest("_ordered", "_listed") - (F.col("year") * 12 + F.col("month"))
    by_lag = orders.join(lines, "order_id").groupBy(
        "year", "month", F.greatest(lag, F.lit(0)).cast("int").alias("lag")).agg(
        F.sum(F.col("_times") * F.col("_lines")).alias("lines"),
        F.coalesce(F.sum((F.col("_times") * F.col("_amount")).cast(MONEY)), F.lit(0)).alias("total"))
    month = Window.partitionBy("year", "month")
    known = F.sum("total").over(month.orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)).cast("double")
    return by_lag.select(
        "year", "month", "lag", "lines", F.col("total").cast("double").alias("total"), known.alias("known_total"),
        F.try_divide(known, F.sum("total").over(month).cast("double")).alias("known_share"))


def double_count_audit(t: RetailTables) -> DataFrame:
    """``year, month, source_lines, source_total, once_lines, once_total``: the
    size of the item-level fact, and what is left of it when each order counts
    in its latest version only, and each buyer and order line once.

    Both are counted for each order before orders and lines meet, so the fact
    itself, in which repeats multiply each other, is never built."""
    copies = t.buyers.groupBy("customer_id").agg(F.count("*").alias("_buyers"))
    versions = t.purchases.select(
        "order_id", "customer_id", "ingested_at", F.year("order_purchase_timestamp").alias("year"),
        F.month("order_purchase_timestamp").alias("month")).join(copies, "customer_id", "left")
    months = versions.groupBy("order_id", "year", "month").agg(
        F.coalesce(F.sum("_buyers"), F.lit(0)).alias("_times"), F.max("ingested_at").alias("_latest"),
        F.max_by(F.col("_buyers").isNotNull(), "ingested_at").alias("_known"))
    latest = F.max("_latest").over(Window.partitionBy("order_id"))
    months = months.withColumn("_once", (F.col("_known") & (F.col("_latest") == latest)).cast("int"))

    items = t.order_lines.groupBy("order_id", "order_item_id").agg(
        F.count("*").alias("_copies"), F.first(F.struct("product_id", "price")).alias("_line"))
    items = items.select("order_id", "_copies", "_line.product_id", cents("_line.price").alias("_price"))
    sold = skew_safe_join(items, product_categories(t).select("product_id"), "product_id",
                          dim_bytes=product_categories_bytes(t))
    orders = sold.groupBy("order_id").agg(
        F.sum("_copies").alias("_all"), F.sum((F.col("_copies") * F.col("_price")).cast(MONEY)).alias("_all_total"),
        F.count("*").alias("_items"), F.sum("_price").alias("_items_total"))

    total = lambda times, amount: F.coalesce(
        F.sum((F.col(times) * F.col(amount)).cast(MONEY)), F.lit(0)).cast("double")
    return (months.where("_times > 0").join(orders, "order_id").groupBy("year", "month").agg(
        F.sum(F.col("_times") * F.col("_all")).alias("source_lines"),
        total("_times", "_all_total").alias("source_total"),
        F.sum(F.col("_once") * F.col("_items")).alias("once_lines"),
        total("_once", "_items_total").alias("once_total")))
