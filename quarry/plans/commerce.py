"""Shop orders and their items: loads, reports and key maintenance.

Items are aggregated per order before they meet the orders table, so every
order-level join is one-to-one and no order is multiplied by its items; one
product holding a large share of lines only matters to per-product groups,
which combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import exact_mean, norm_lower
from quarry.operators.quality import split_clean, with_problems
from quarry.session import persist, run_folder
from quarry.sources.tables import read_table

ORDER_COLUMNS = ["order_id", "user_id", "order_date", "total_amount", "payment_status"]
ITEM_COLUMNS = ["item_id", "order_id", "product_name", "product_price", "quantity"]


def order_month(ts: str = "order_date") -> F.Column:
    """Year * 100 + month, e.g. 202403."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def items_per_order(items: DataFrame) -> DataFrame:
    """Per order: item rows, non-NULL names, price sum and count, and priced-quantity total."""
    price, qty = F.col("product_price"), F.col("quantity")
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count("product_name").alias("n_named"),
        F.sum("product_price").alias("price_sum"),
        F.count("product_price").alias("n_priced"),
        F.sum(F.when(price.isNotNull() & qty.isNotNull(), price * qty)).alias("items_total"))


# ---------------------------------------------------------------- loads

def load_orders(orders: DataFrame, path: str) -> DataFrame:
    """Write orders partitioned by order month, sorted by (order_id, order_date) in each file.

    Rows are range-partitioned on (month, order_id), so a large month is
    spread over many tasks and files instead of landing in one.
    """
    staged = orders.select(*ORDER_COLUMNS).withColumn("order_month", order_month())
    (staged.repartitionByRange("order_month", "order_id")
           .sortWithinPartitions("order_month", "order_id", "order_date")
           .write.mode("overwrite").partitionBy("order_month").parquet(path))
    back = orders.sparkSession.read.parquet(path)
    return back.select(*ORDER_COLUMNS, F.col("order_month").cast("int"))


def order_item_problems(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items with the names of broken rules: unknown order, bad quantity, NULL price or name."""
    known = orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    flagged = items.select(*ITEM_COLUMNS).join(known, "order_id", "left")
    rules = [
        ("orphan_order", F.col("_known").isNull()),
        ("bad_quantity", F.col("quantity").isNull() | (F.col("quantity") <= 0)),
        ("null_price", F.col("product_price").isNull()),
        ("null_product", F.col("product_name").isNull()),
    ]
    return with_problems(flagged, rules).select(*ITEM_COLUMNS, "problems")


# ---------------------------------------------------------------- reports

def payment_status_summary(orders: DataFrame) -> DataFrame:
    """Count, total and mean order amount per payment status as stored."""
    return orders.groupBy("payment_status").agg(
        F.count(F.lit(1)).alias("count_order"),
        F.sum("total_amount").alias("sum_amount"),
        exact_mean("total_amount").alias("avg_amount"))


def order_item_totals(orders: DataFrame, items: DataFrame,
                      fill_unmatched: bool = True) -> DataFrame:
    """Global totals of orders left-joined to items.

    By default an order without items counts as one row with product name ''
    and price 0 (as a database that fills unmatched join columns does); with
    ``fill_unmatched=False`` those columns are NULL and are not counted or
    averaged. Equal to aggregating the joined rows, but computed from
    per-order item aggregates: an order with k items weighs k, one without
    items weighs 1.
    """
    per = orders.select("order_id", "total_amount").join(items_per_order(items), "order_id", "left")
    matched = F.col("n_items").isNotNull()
    weight = F.when(matched, F.col("n_items")).otherwise(F.lit(1))
    filler = 1 if fill_unmatched else 0
    return per.agg(
        F.sum(F.when(matched, F.col("n_named")).otherwise(F.lit(filler))).cast("bigint")
        .alias("count_product"),
        F.sum(F.col("total_amount") * weight).cast("decimal(20,2)").alias("sum_amount"),
        F.try_divide(F.sum(F.when(matched, F.col("price_sum")).otherwise(F.lit(0))).cast("double"),
                     F.sum(F.when(matched, F.col("n_priced")).otherwise(F.lit(filler))))
        .alias("avg_price"))


def daily_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per (month, day of month): joined order-item rows and summed item prices."""
    per = (orders.select("order_id", "order_date")
                 .join(items_per_order(items), "order_id", "left"))
    return (per.groupBy(F.month("order_date").alias("month_date"),
                        F.dayofmonth("order_date").alias("day_date"))
               .agg(F.sum(F.coalesce("n_items", F.lit(1))).cast("bigint").alias("count_order"),
                    F.coalesce(F.sum("price_sum"), F.lit(0)).cast("decimal(20,2)")
                    .alias("sum_price")))


def top_users_by_orders(orders: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` users with most orders, user id breaking ties."""
    order = [F.col("count_order").desc(), F.col("user_id").asc()]
    counts = (orders.where(F.col("user_id").isNotNull()).groupBy("user_id")
                    .agg(F.count(F.lit(1)).alias("count_order")))
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
                      "user_id", "count_order")


def order_totals_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order: item count and total against the stored total, with a match status."""
    per = orders.select("order_id", "total_amount").join(items_per_order(items), "order_id", "left")
    items_total = F.coalesce(F.col("items_total"), F.lit(0)).cast("decimal(31,2)")
    diff = (F.col("total_amount") - items_total).cast("decimal(31,2)")
    return per.select(
        "order_id", F.coalesce("n_items", F.lit(0)).cast("bigint").alias("item_count"),
        items_total.alias("items_total"), diff.alias("difference")
    ).withColumn("status", F.when(F.col("item_count") == 0, "no_items")
                 .when(F.col("difference") == 0, "match").otherwise("mismatch"))


def monthly_product_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per month and product: units, revenue and distinct orders from paid orders."""
    paid = (orders.where(norm_lower("payment_status") == "paid")
                  .select("order_id", order_month().alias("order_month")))
    good = items.where(F.col("product_name").isNotNull() & (F.col("quantity") > 0)
                       & F.col("product_price").isNotNull())
    return (good.join(paid, "order_id")
                .groupBy("order_month", "product_name")
                .agg(F.sum("quantity").cast("bigint").alias("units"),
                     F.sum(F.col("product_price") * F.col("quantity")).cast("decimal(31,2)")
                     .alias("revenue"),
                     F.count_distinct("order_id").alias("orders")))


def lookup_order_users(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Each user id referenced by orders, whether it exists, with name and email when found."""
    counts = (orders.where(F.col("user_id").isNotNull()).groupBy("user_id")
                    .agg(F.count(F.lit(1)).alias("orders")))
    found = users.select("user_id", "username", "email").withColumn("found", F.lit(True))
    return (counts.join(found, "user_id", "left")
                  .select("user_id", F.coalesce("found", F.lit(False)).alias("found"),
                          "username", "email", "orders"))


def delete_by_key(target: DataFrame, doomed: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Target rows whose key is not doomed, and the doomed keys that matched nothing."""
    keys = doomed.select(key).where(F.col(key).isNotNull()).distinct()
    kept = target.join(keys, key, "left_anti")
    not_found = keys.join(target.select(key), key, "left_anti")
    return kept, not_found


def apply_deletes(target: DataFrame, doomed: DataFrame, key: str, out: str) -> DataFrame:
    """Write the target without the doomed keys to ``out`` and the unknown keys beside it.

    Deleting the same keys again from the written table changes nothing.
    """
    kept, not_found = delete_by_key(target, doomed, key)
    not_found.write.mode("overwrite").parquet(f"{out}/not_found")
    return persist(kept, f"{out}/table")


def merged_account_map(users: DataFrame) -> DataFrame:
    """user_id → smallest user_id of the accounts sharing its normalised email (groups of 2+)."""
    keyed = users.select("user_id", norm_lower("email").alias("_email")).where(
        F.col("_email").isNotNull())
    groups = (keyed.groupBy("_email").agg(F.min("user_id").alias("survivor"),
                                          F.count(F.lit(1)).alias("_n"))
                   .where(F.col("_n") >= 2))
    return keyed.join(groups, "_email").select("user_id", "survivor")


def cascade_keys(orders: DataFrame, key_map: DataFrame) -> DataFrame:
    """Orders with their user id carried to the surviving account."""
    return (orders.select("order_id", F.col("user_id").alias("original_user_id"))
                  .join(key_map, F.col("original_user_id") == F.col("user_id"), "left")
                  .select("order_id", "original_user_id",
                          F.coalesce("survivor", "original_user_id").alias("user_id")))


PAYMENT_STATUS_SUMMARY_SQL = """
SELECT payment_status, count(*) AS count_order, sum(total_amount) AS sum_amount,
       avg(total_amount) AS avg_amount
FROM shop_orders GROUP BY payment_status
"""

ORDER_ITEM_TOTALS_SQL = """
SELECT count(CASE WHEN i.item_id IS NULL THEN '' ELSE i.product_name END) AS count_product,
       sum(o.total_amount) AS sum_amount,
       avg(CASE WHEN i.item_id IS NULL THEN 0 ELSE i.product_price END) AS avg_price
FROM shop_orders o LEFT JOIN order_items i ON i.order_id = o.order_id
"""

DAILY_ORDER_ITEMS_SQL = """
SELECT CAST(month(o.order_date) AS INTEGER) AS month_date,
       CAST(day(o.order_date) AS INTEGER) AS day_date,
       count(*) AS count_order, coalesce(sum(i.product_price), 0) AS sum_price
FROM shop_orders o LEFT JOIN order_items i ON i.order_id = o.order_id
GROUP BY 1, 2
"""

TOP_USERS_BY_ORDERS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id) AS rank_no, user_id,
       count(*) AS count_order
FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id
ORDER BY rank_no LIMIT 3
"""

ORDER_TOTALS_RECONCILIATION_SQL = """
WITH i AS (SELECT order_id, count(*) AS n,
                  sum(CASE WHEN product_price IS NOT NULL AND quantity IS NOT NULL
                           THEN product_price * quantity END) AS tot
           FROM order_items GROUP BY order_id)
SELECT o.order_id, coalesce(i.n, 0) AS item_count,
       CAST(coalesce(i.tot, 0) AS DECIMAL(31,2)) AS items_total,
       CAST(o.total_amount - coalesce(i.tot, 0) AS DECIMAL(31,2)) AS difference,
       CASE WHEN coalesce(i.n, 0) = 0 THEN 'no_items'
            WHEN o.total_amount - coalesce(i.tot, 0) = 0 THEN 'match' ELSE 'mismatch' END AS status
FROM shop_orders o LEFT JOIN i ON i.order_id = o.order_id
"""

MONTHLY_PRODUCT_REVENUE_SQL = """
SELECT CAST(year(o.order_date) * 100 + month(o.order_date) AS INTEGER) AS order_month,
       i.product_name, sum(i.quantity) AS units,
       CAST(sum(i.product_price * i.quantity) AS DECIMAL(31,2)) AS revenue,
       count(DISTINCT o.order_id) AS orders
FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
WHERE lower(trim(o.payment_status)) = 'paid' AND i.product_name IS NOT NULL
  AND i.quantity > 0 AND i.product_price IS NOT NULL
GROUP BY 1, 2
"""

LOOKUP_ORDER_USERS_SQL = """
SELECT o.user_id, u.user_id IS NOT NULL AS found, u.username, u.email, o.orders
FROM (SELECT user_id, count(*) AS orders FROM shop_orders WHERE user_id IS NOT NULL
      GROUP BY user_id) o
LEFT JOIN app_users u ON u.user_id = o.user_id
"""

CASCADE_KEYS_SQL = """
WITH k AS (SELECT user_id, lower(trim(email)) AS e FROM app_users WHERE email IS NOT NULL),
     g AS (SELECT e, min(user_id) AS survivor FROM k GROUP BY e HAVING count(*) >= 2),
     m AS (SELECT k.user_id, g.survivor FROM k JOIN g ON g.e = k.e)
SELECT o.order_id, o.user_id AS original_user_id, coalesce(m.survivor, o.user_id) AS user_id
FROM shop_orders o LEFT JOIN m ON m.user_id = o.user_id
"""

LOAD_ORDERS_SQL = """
SELECT order_id, user_id, order_date, total_amount, payment_status,
       CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS order_month
FROM shop_orders
"""

LOAD_ORDER_ITEMS_SQL = """
SELECT item_id, order_id, product_name, product_price, quantity, list_filter([
    CASE WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'orphan_order' END,
    CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' END,
    CASE WHEN product_price IS NULL THEN 'null_price' END,
    CASE WHEN product_name IS NULL THEN 'null_product' END], lambda x: x IS NOT NULL) AS problems
FROM order_items
"""


# ---------------------------------------------------------------- jobs

def _orders(spark: SparkSession, src: str) -> DataFrame:
    return read_table(spark, src, "shop_orders")


def _items(spark: SparkSession, src: str) -> DataFrame:
    return read_table(spark, src, "order_items")


def run_load_orders(spark: SparkSession, src: str) -> DataFrame:
    """Write the typed orders table partitioned by month and read it back."""
    return load_orders(_orders(spark, src), f"{run_folder(spark, 'load_orders')}/orders")


def run_load_order_items(spark: SparkSession, src: str) -> DataFrame:
    """Flag item problems, write the items table and the quarantine."""
    out = run_folder(spark, "load_order_items")
    flagged = persist(order_item_problems(_items(spark, src), _orders(spark, src)),
                      f"{out}/flagged")
    clean, quarantine = split_clean(flagged)
    clean.drop("problems").write.mode("overwrite").parquet(f"{out}/order_items")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return flagged


def run_payment_status_summary(spark: SparkSession, src: str) -> DataFrame:
    return payment_status_summary(_orders(spark, src))


def run_order_item_totals(spark: SparkSession, src: str) -> DataFrame:
    return order_item_totals(_orders(spark, src), _items(spark, src))


def run_daily_order_items(spark: SparkSession, src: str) -> DataFrame:
    return daily_order_items(_orders(spark, src), _items(spark, src))


def run_top_users_by_orders(spark: SparkSession, src: str) -> DataFrame:
    return top_users_by_orders(_orders(spark, src))


def run_order_totals_reconciliation(spark: SparkSession, src: str) -> DataFrame:
    return order_totals_reconciliation(_orders(spark, src), _items(spark, src))


def run_monthly_product_revenue(spark: SparkSession, src: str) -> DataFrame:
    return monthly_product_revenue(_orders(spark, src), _items(spark, src))


def run_lookup_order_users(spark: SparkSession, src: str) -> DataFrame:
    return lookup_order_users(_orders(spark, src), read_table(spark, src, "app_users"))


def run_cascade_keys(spark: SparkSession, src: str) -> DataFrame:
    """Merge accounts sharing an email and re-key their orders; write both results."""
    out = run_folder(spark, "cascade_keys")
    key_map = persist(merged_account_map(read_table(spark, src, "app_users")), f"{out}/key_map")
    return persist(cascade_keys(_orders(spark, src), key_map), f"{out}/orders")

