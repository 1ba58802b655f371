"""Cross-domain views of users and days: sessions, tickets, orders and card transactions.

Each fact table is first reduced to one row per user (or per day) with a
map-side combined aggregation, and only those small aggregates are joined.
A user holding a tenth of all transactions therefore never concentrates raw
rows in one join task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import count_if, norm_lower
from quarry.plans.payments import dedup_transactions
from quarry.plans.warehouse import migrate_sessions, migrate_tickets
from quarry.sources.tables import read_table


def customer_activity_profile(users: DataFrame, sessions: DataFrame, tickets: DataFrame,
                              orders: DataFrame, tx: DataFrame) -> DataFrame:
    """One row per user with session, ticket, order and transaction counts and amounts.

    ``sessions`` and ``tickets`` are the migrated tables and ``tx`` the
    deduplicated transactions.
    """
    known = F.col("user_id").isNotNull()
    s = sessions.where(known).groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
    t = tickets.where(known).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        count_if(norm_lower("status").isin("open", "in_progress")).alias("open_tickets"))
    o = orders.where(known).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(norm_lower("payment_status") == "paid", F.col("total_amount")))
        .alias("paid_order_amount"))
    x = tx.where(known).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        count_if(F.col("is_fraud") == 1).alias("fraud_transactions"),
        F.sum("amount").alias("transaction_amount"))
    out = users.select("user_id", "username")
    for part in (s, t, o, x):
        out = out.join(part, "user_id", "left")
    zero = F.lit(0)
    return out.select(
        "user_id", "username",
        F.coalesce("sessions", zero).cast("bigint").alias("sessions"),
        F.coalesce("tickets", zero).cast("bigint").alias("tickets"),
        F.coalesce("open_tickets", zero).cast("bigint").alias("open_tickets"),
        F.coalesce("orders", zero).cast("bigint").alias("orders"),
        F.coalesce("paid_order_amount", zero).cast("decimal(20,2)").alias("paid_order_amount"),
        F.coalesce("transactions", zero).cast("bigint").alias("transactions"),
        F.coalesce("fraud_transactions", zero).cast("bigint").alias("fraud_transactions"),
        F.coalesce("transaction_amount", zero).cast("decimal(20,2)").alias("transaction_amount"))


def daily_activity_report(sessions: DataFrame, tickets: DataFrame, orders: DataFrame,
                          tx: DataFrame) -> DataFrame:
    """Per calendar day: sessions started, tickets opened, orders and their amount, transactions.

    The four sources are projected to one shape and unioned, so a single
    aggregation produces every day that had any activity.
    """
    zero_amount = F.lit(None).cast("decimal(10,2)")

    def events(df, ts, kind, amount=zero_amount, fraud=F.lit(False)):
        return (df.where(F.col(ts).isNotNull())
                  .select(F.to_date(ts).alias("activity_date"), F.lit(kind).alias("kind"),
                          amount.cast("decimal(10,2)").alias("amount"), fraud.alias("fraud")))

    union = reduce(DataFrame.unionByName, [
        events(sessions, "start_time", "session"),
        events(tickets, "created_at", "ticket"),
        events(orders, "order_date", "order", F.col("total_amount")),
        events(tx, "transaction_date", "tx", fraud=F.coalesce(F.col("is_fraud") == 1,
                                                              F.lit(False))),
    ])
    kind = F.col("kind")
    return union.groupBy("activity_date").agg(
        count_if(kind == "session").alias("sessions_started"),
        count_if(kind == "ticket").alias("tickets_opened"),
        count_if(kind == "order").alias("orders_placed"),
        F.coalesce(F.sum(F.when(kind == "order", F.col("amount"))), F.lit(0))
        .cast("decimal(20,2)").alias("order_amount"),
        count_if(kind == "tx").alias("transactions"),
        count_if((kind == "tx") & F.col("fraud")).alias("fraud_transactions"))


_SESSIONS = """(SELECT * FROM user_sessions QUALIFY row_number() OVER
   (PARTITION BY session_id ORDER BY exported_at DESC, doc_id DESC) = 1)"""
_TICKETS = """(SELECT * FROM support_tickets QUALIFY row_number() OVER
   (PARTITION BY ticket_id ORDER BY exported_at DESC, doc_id DESC) = 1)"""
_TX = """(SELECT * FROM card_transactions QUALIFY row_number() OVER
   (PARTITION BY transaction_id ORDER BY received_at DESC, amount DESC NULLS LAST,
    transaction_date DESC NULLS LAST, user_id DESC NULLS LAST, currency DESC NULLS LAST,
    is_fraud DESC NULLS LAST) = 1)"""

CUSTOMER_ACTIVITY_PROFILE_SQL = f"""
WITH s AS (SELECT user_id, count(*) AS n FROM {_SESSIONS} x GROUP BY user_id),
     t AS (SELECT user_id, count(*) AS n,
                  count_if(lower(trim(status)) IN ('open', 'in_progress')) AS open_n
           FROM {_TICKETS} x GROUP BY user_id),
     o AS (SELECT user_id, count(*) AS n,
                  sum(CASE WHEN lower(trim(payment_status)) = 'paid' THEN total_amount END) AS paid
           FROM shop_orders GROUP BY user_id),
     x AS (SELECT user_id, count(*) AS n, count_if(is_fraud = 1) AS fraud, sum(amount) AS amt
           FROM {_TX} y GROUP BY user_id)
SELECT u.user_id, u.username, coalesce(s.n, 0) AS sessions, coalesce(t.n, 0) AS tickets,
       coalesce(t.open_n, 0) AS open_tickets, coalesce(o.n, 0) AS orders,
       CAST(coalesce(o.paid, 0) AS DECIMAL(20,2)) AS paid_order_amount,
       coalesce(x.n, 0) AS transactions, coalesce(x.fraud, 0) AS fraud_transactions,
       CAST(coalesce(x.amt, 0) AS DECIMAL(20,2)) AS transaction_amount
FROM app_users u
LEFT JOIN s ON s.user_id = u.user_id LEFT JOIN t ON t.user_id = u.user_id
LEFT JOIN o ON o.user_id = u.user_id LEFT JOIN x ON x.user_id = u.user_id
"""

DAILY_ACTIVITY_REPORT_SQL = f"""
WITH e AS (
  SELECT CAST(start_time AS DATE) AS d, 'session' AS k, NULL::DECIMAL(10,2) AS amt, false AS f
    FROM {_SESSIONS} a WHERE start_time IS NOT NULL
  UNION ALL SELECT CAST(created_at AS DATE), 'ticket', NULL, false
    FROM {_TICKETS} b WHERE created_at IS NOT NULL
  UNION ALL SELECT CAST(order_date AS DATE), 'order', total_amount, false
    FROM shop_orders WHERE order_date IS NOT NULL
  UNION ALL SELECT CAST(transaction_date AS DATE), 'tx', NULL, coalesce(is_fraud = 1, false)
    FROM {_TX} c WHERE transaction_date IS NOT NULL)
SELECT d AS activity_date, count_if(k = 'session') AS sessions_started,
       count_if(k = 'ticket') AS tickets_opened, count_if(k = 'order') AS orders_placed,
       CAST(coalesce(sum(CASE WHEN k = 'order' THEN amt END), 0) AS DECIMAL(20,2)) AS order_amount,
       count_if(k = 'tx') AS transactions, count_if(k = 'tx' AND f) AS fraud_transactions
FROM e GROUP BY d
"""


def _inputs(spark: SparkSession, src: str):
    return (migrate_sessions(read_table(spark, src, "user_sessions"),
                             ["session_id", "user_id", "start_time"]),
            migrate_tickets(read_table(spark, src, "support_tickets"),
                            ["ticket_id", "user_id", "status", "created_at"]),
            read_table(spark, src, "shop_orders"),
            dedup_transactions(read_table(spark, src, "card_transactions")))


def run_customer_activity_profile(spark: SparkSession, src: str) -> DataFrame:
    sessions, tickets, orders, tx = _inputs(spark, src)
    return customer_activity_profile(read_table(spark, src, "app_users"), sessions, tickets,
                                     orders, tx)


def run_daily_activity_report(spark: SparkSession, src: str) -> DataFrame:
    return daily_activity_report(*_inputs(spark, src))
