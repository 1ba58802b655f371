"""Document collections to relational tables, three marts and their reports.

Exported session, ticket and price documents arrive as nested rows; a
collection may export the same document several times. Migration keeps the
latest export of each key, then the marts aggregate the migrated tables and
the reports read only the marts.

Every ``run_*`` function takes ``(spark, source_dir)`` where ``source_dir``
holds the raw tables as Parquet; the other functions are pure
DataFrame-to-DataFrame steps that can be reused on any input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import count_if, hours_between, mean_of_cents, minutes_between
from quarry.operators.dedup import latest_per_key
from quarry.session import persist, run_folder
from quarry.sources.tables import read_table

SESSION_COLUMNS = ["session_id", "user_id", "start_time", "end_time", "pages_visited", "device",
                   "actions"]
TICKET_COLUMNS = ["ticket_id", "user_id", "status", "issue_type", "messages", "created_at",
                  "updated_at"]
PRICE_COLUMNS = ["product_id", "price_changes", "current_price", "currency"]

# Device types counted in the activity mart.
DEVICE_TYPES = ["mobile", "desktop", "tablet"]
# Ticket statuses that count as open and as closed.
OPEN_STATUSES = ["open", "in_progress"]
CLOSED_STATUSES = ["resolved", "closed"]


def _now(now: dt.datetime | None) -> F.Column:
    """The run's single clock reading as a timestamp_ntz literal."""
    moment = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(moment).cast("timestamp_ntz")


# ---------------------------------------------------------------- migration

def latest_export(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The latest export of each document key (greatest exported_at, then doc_id), whole."""
    return latest_per_key(docs.select(*columns, "exported_at", "doc_id"), [key],
                          ["exported_at", "doc_id"]).select(*columns)


def migrate_sessions(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Sessions table: one row per session_id from its latest export, values untouched.

    ``columns`` narrows the carried columns when only some are needed (the
    latest row is picked with all columns in one struct, which Spark cannot
    prune afterwards).
    """
    return latest_export(docs, "session_id", columns or SESSION_COLUMNS)


def migrate_tickets(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Tickets table: one row per ticket_id from its latest export."""
    return latest_export(docs, "ticket_id", columns or TICKET_COLUMNS)


def migrate_price_history(docs: DataFrame) -> DataFrame:
    """Price-history table: one row per product_id from its latest export."""
    out = latest_export(docs, "product_id", PRICE_COLUMNS)
    return out.withColumn("current_price", F.col("current_price").cast("decimal(10,2)"))


MIGRATE_SESSIONS_SQL = """
SELECT session_id, user_id, start_time, end_time, pages_visited, device, actions
FROM user_sessions
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY exported_at DESC, doc_id DESC) = 1
"""

MIGRATE_TICKETS_SQL = """
SELECT ticket_id, user_id, status, issue_type, messages, created_at, updated_at
FROM support_tickets
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC, doc_id DESC) = 1
"""

MIGRATE_PRICE_HISTORY_SQL = """
SELECT product_id, price_changes, current_price, currency
FROM price_history
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY exported_at DESC, doc_id DESC) = 1
"""


# Columns the marts read from the migrated tables.
MART_SESSION_COLUMNS = ["session_id", "user_id", "start_time", "end_time", "pages_visited",
                        "device"]
MART_TICKET_COLUMNS = ["ticket_id", "status", "issue_type", "created_at", "updated_at"]


# ---------------------------------------------------------------- marts

def user_activity_mart(sessions: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Per user: sessions, mean minutes, pages, last activity, sessions per device type.

    Input is the migrated sessions table (one row per session_id). Sessions
    without a user are left out; the hot user is combined map-side like any other.
    """
    pages = F.when(F.col("pages_visited").isNotNull(), F.size("pages_visited"))
    device = F.col("device.type")
    return (sessions.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count("session_id").alias("total_sessions"),
                 F.avg(minutes_between("start_time", "end_time")).alias("avg_session_duration"),
                 F.sum(pages).cast("bigint").alias("total_pages_visited"),
                 F.max("end_time").alias("last_activity"),
                 F.struct(*[count_if(device == d).alias(d) for d in DEVICE_TYPES])
                 .alias("device_distribution"))
            .withColumn("last_updated", _now(now)))


def support_efficiency_mart(tickets: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Per issue type: counts, mean resolution hours, open/closed and hour bands."""
    h = hours_between("created_at", "updated_at")
    status = F.col("status")
    return (tickets.where(F.col("issue_type").isNotNull())
            .withColumn("_h", h)
            .groupBy("issue_type")
            .agg(F.count(F.lit(1)).alias("total_tickets"),
                 F.avg("_h").alias("avg_resolution_time"),
                 count_if(status.isin(OPEN_STATUSES)).alias("open_tickets"),
                 count_if(status.isin(CLOSED_STATUSES)).alias("closed_tickets"),
                 F.struct(count_if(F.col("_h") < 24).alias("under_24h"),
                          count_if(F.col("_h").between(24, 48)).alias("h_24_to_48"),
                          count_if(F.col("_h") > 48).alias("over_48h"))
                 .alias("response_time_distribution"))
            .withColumn("last_updated", _now(now)))


def product_price_mart(prices: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Per currency as stored: mean/min/max current price and products by change count."""
    n = F.size("price_changes")
    has = F.col("price_changes").isNotNull()
    return (prices.groupBy("currency")
            .agg(mean_of_cents("current_price").cast("decimal(10,2)").alias("avg_price"),
                 F.min("current_price").alias("min_price"),
                 F.max("current_price").alias("max_price"),
                 F.struct(count_if(has & (n < 3)).alias("low"),
                          count_if(has & n.between(3, 6)).alias("medium"),
                          count_if(has & (n > 6)).alias("high"))
                 .alias("price_change_frequency"))
            .withColumn("last_updated", _now(now)))


USER_ACTIVITY_MART_SQL = """
SELECT user_id,
       count(session_id) AS total_sessions,
       avg(date_diff('microsecond', start_time, end_time) / 60000000.0) AS avg_session_duration,
       sum(CASE WHEN pages_visited IS NOT NULL THEN len(pages_visited) END) AS total_pages_visited,
       max(end_time) AS last_activity,
       struct_pack(mobile := count_if(device.type = 'mobile'),
                   desktop := count_if(device.type = 'desktop'),
                   tablet := count_if(device.type = 'tablet')) AS device_distribution
FROM (""" + MIGRATE_SESSIONS_SQL + """) s
WHERE user_id IS NOT NULL
GROUP BY user_id
"""

SUPPORT_EFFICIENCY_MART_SQL = """
WITH t AS (SELECT *, date_diff('microsecond', created_at, updated_at) / 3600000000.0 AS h
           FROM (""" + MIGRATE_TICKETS_SQL + """) x)
SELECT issue_type, count(*) AS total_tickets, avg(h) AS avg_resolution_time,
       count_if(status IN ('open', 'in_progress')) AS open_tickets,
       count_if(status IN ('resolved', 'closed')) AS closed_tickets,
       struct_pack(under_24h := count_if(h < 24), h_24_to_48 := count_if(h BETWEEN 24 AND 48),
                   over_48h := count_if(h > 48)) AS response_time_distribution
FROM t WHERE issue_type IS NOT NULL GROUP BY issue_type
"""

PRODUCT_PRICE_MART_SQL = """
WITH p AS (""" + MIGRATE_PRICE_HISTORY_SQL + """)
SELECT currency,
       CAST(CAST(floor((2 * sum(CAST(current_price * 100 AS BIGINT)) + count(current_price))
                       / (2 * count(current_price))) AS BIGINT) / 100.0 AS DECIMAL(10,2)) AS avg_price,
       min(current_price) AS min_price, max(current_price) AS max_price,
       struct_pack(low := count_if(len(price_changes) < 3),
                   medium := count_if(len(price_changes) BETWEEN 3 AND 6),
                   high := count_if(len(price_changes) > 6)) AS price_change_frequency
FROM p GROUP BY currency
"""


# ---------------------------------------------------------------- reports

def _ranked(df: DataFrame, order: list, limit: int | None = None) -> DataFrame:
    """Rows in ``order`` with a 1-based ``rank_no``; with ``limit``, only the first rows.

    The limit runs first as a distributed top-k, so the numbering window only
    sees ``limit`` rows. Without a limit it is used on marts with one row per
    category (issue types, currencies), never on fact rows.
    """
    if limit is not None:
        df = df.orderBy(*order).limit(limit)
    return df.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))


def user_activity_totals(mart: DataFrame) -> DataFrame:
    """Users and unweighted means of the activity mart's per-user figures."""
    return mart.agg(F.count(F.lit(1)).alias("total_users"),
                    F.avg("total_sessions").cast("double").alias("avg_sessions_per_user"),
                    F.avg("avg_session_duration").alias("avg_session_duration"),
                    F.avg("total_pages_visited").cast("double").alias("avg_pages_per_user"))


def device_totals(mart: DataFrame) -> DataFrame:
    """Sessions per device type summed out of the nested distribution."""
    return mart.agg(*[F.coalesce(F.sum(f"device_distribution.{d}"), F.lit(0)).cast("bigint")
                      .alias(f"{d}_sessions") for d in DEVICE_TYPES])


def top_active_users(mart: DataFrame, users: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` users with most sessions, then most pages (NULL first), with name and email."""
    joined = mart.join(users.select("user_id", "username", "email"), "user_id")
    order = [F.col("total_sessions").desc(), F.col("total_pages_visited").desc_nulls_first(),
             F.col("user_id").asc()]
    return _ranked(joined, order, n).select(
        "rank_no", "user_id", "username", "email", "total_sessions", "total_pages_visited",
        "avg_session_duration")


def query_user_activity(mart: DataFrame, limit: int = 10) -> DataFrame:
    """Users with the most sessions, user id breaking ties."""
    order = [F.col("total_sessions").desc(), F.col("user_id").asc()]
    return _ranked(mart, order, limit).select(
        "rank_no", "user_id", "total_sessions", "avg_session_duration", "total_pages_visited",
        "last_activity")


def support_totals(mart: DataFrame) -> DataFrame:
    """Total, open and closed tickets and the unweighted mean of per-type means."""
    return mart.agg(F.sum("total_tickets").cast("bigint").alias("total_tickets"),
                    F.avg("avg_resolution_time").alias("avg_resolution_time"),
                    F.sum("open_tickets").cast("bigint").alias("open_tickets"),
                    F.sum("closed_tickets").cast("bigint").alias("closed_tickets"))


def support_issue_report(mart: DataFrame) -> DataFrame:
    """The support mart with bands flattened, busiest issue type first."""
    order = [F.col("total_tickets").desc(), F.col("issue_type").asc()]
    bands = "response_time_distribution"
    return _ranked(mart, order).select(
        "rank_no", "issue_type", "total_tickets", "avg_resolution_time", "open_tickets",
        "closed_tickets", F.col(f"{bands}.under_24h").alias("resolved_under_24h"),
        F.col(f"{bands}.h_24_to_48").alias("resolved_24h_to_48h"),
        F.col(f"{bands}.over_48h").alias("resolved_over_48h"))


def query_product_prices(mart: DataFrame) -> DataFrame:
    """Currencies by mean price, highest first with NULL first, then currency."""
    order = [F.col("avg_price").desc_nulls_first(), F.col("currency").asc_nulls_last()]
    freq = "price_change_frequency"
    return _ranked(mart, order).select(
        "rank_no", "currency", "avg_price", "min_price", "max_price",
        F.col(f"{freq}.low").alias("low_changes"), F.col(f"{freq}.medium").alias("medium_changes"),
        F.col(f"{freq}.high").alias("high_changes"))


USER_ACTIVITY_TOTALS_SQL = """
SELECT count(*) AS total_users, avg(total_sessions) AS avg_sessions_per_user,
       avg(avg_session_duration) AS avg_session_duration,
       avg(total_pages_visited) AS avg_pages_per_user
FROM (""" + USER_ACTIVITY_MART_SQL + """) m
"""

DEVICE_TOTALS_SQL = """
SELECT coalesce(sum(device_distribution.mobile), 0) AS mobile_sessions,
       coalesce(sum(device_distribution.desktop), 0) AS desktop_sessions,
       coalesce(sum(device_distribution.tablet), 0) AS tablet_sessions
FROM (""" + USER_ACTIVITY_MART_SQL + """) m
"""

TOP_ACTIVE_USERS_SQL = """
SELECT row_number() OVER (ORDER BY total_sessions DESC, total_pages_visited DESC NULLS FIRST,
                          m.user_id) AS rank_no,
       m.user_id, u.username, u.email, total_sessions, total_pages_visited, avg_session_duration
FROM (""" + USER_ACTIVITY_MART_SQL + """) m JOIN app_users u ON u.user_id = m.user_id
ORDER BY rank_no LIMIT 5
"""

QUERY_USER_ACTIVITY_SQL = """
SELECT row_number() OVER (ORDER BY total_sessions DESC, user_id) AS rank_no,
       user_id, total_sessions, avg_session_duration, total_pages_visited, last_activity
FROM (""" + USER_ACTIVITY_MART_SQL + """) m
ORDER BY rank_no LIMIT 10
"""

SUPPORT_TOTALS_SQL = """
SELECT sum(total_tickets) AS total_tickets, avg(avg_resolution_time) AS avg_resolution_time,
       sum(open_tickets) AS open_tickets, sum(closed_tickets) AS closed_tickets
FROM (""" + SUPPORT_EFFICIENCY_MART_SQL + """) m
"""

SUPPORT_ISSUE_REPORT_SQL = """
SELECT row_number() OVER (ORDER BY total_tickets DESC, issue_type) AS rank_no,
       issue_type, total_tickets, avg_resolution_time, open_tickets, closed_tickets,
       response_time_distribution.under_24h AS resolved_under_24h,
       response_time_distribution.h_24_to_48 AS resolved_24h_to_48h,
       response_time_distribution.over_48h AS resolved_over_48h
FROM (""" + SUPPORT_EFFICIENCY_MART_SQL + """) m
"""

QUERY_PRODUCT_PRICES_SQL = """
SELECT row_number() OVER (ORDER BY avg_price DESC NULLS FIRST, currency ASC NULLS LAST) AS rank_no,
       currency, avg_price, min_price, max_price,
       price_change_frequency.low AS low_changes, price_change_frequency.medium AS medium_changes,
       price_change_frequency.high AS high_changes
FROM (""" + PRODUCT_PRICE_MART_SQL + """) m
"""


# ---------------------------------------------------------------- behaviour reports

# Session actions of the conversion funnel, in funnel order.
FUNNEL_ACTIONS = ["view", "click", "purchase"]


def session_action_funnel(sessions: DataFrame) -> DataFrame:
    """Per device type as stored: sessions reaching each funnel action, and late actions.

    Actions are looked at inside each session's own list with array
    functions, so no action row is exploded or shuffled.
    """
    acts = F.coalesce(F.col("actions"), F.array())

    def reached(action: str) -> Column:
        return count_if(F.exists(acts, lambda a: a["type"] == action)).alias(f"{action}_sessions")

    cols = [reached(t) for t in FUNNEL_ACTIONS]
    late = F.size(F.filter(acts, lambda a: a["timestamp"] > F.col("end_time")))
    return (sessions.groupBy(F.col("device.type").alias("device_type"))
                    .agg(F.count(F.lit(1)).alias("sessions"), *cols,
                         F.sum(F.when(F.col("end_time").isNotNull(), late)).cast("bigint")
                         .alias("actions_after_end")))


def ticket_message_stats(tickets: DataFrame) -> DataFrame:
    """Per issue type as stored: tickets, tickets without messages, mean and most messages."""
    n = F.when(F.col("messages").isNotNull(), F.size("messages"))
    return (tickets.where(F.col("issue_type").isNotNull()).groupBy("issue_type")
                   .agg(F.count(F.lit(1)).alias("tickets"),
                        count_if(F.coalesce(n, F.lit(0)) == 0).alias("without_messages"),
                        F.avg(n).alias("avg_messages"),
                        F.max(n).cast("bigint").alias("max_messages")))


SESSION_ACTION_FUNNEL_SQL = """
WITH s AS (""" + MIGRATE_SESSIONS_SQL + """)
SELECT device.type AS device_type, count(*) AS sessions,
       count_if(list_bool_or(list_transform(coalesce(actions, []), lambda a: a.type = 'view')))
         AS view_sessions,
       count_if(list_bool_or(list_transform(coalesce(actions, []), lambda a: a.type = 'click')))
         AS click_sessions,
       count_if(list_bool_or(list_transform(coalesce(actions, []), lambda a: a.type = 'purchase')))
         AS purchase_sessions,
       sum(CASE WHEN end_time IS NOT NULL THEN
             len(list_filter(coalesce(actions, []), lambda a: a.timestamp > end_time)) END)
         AS actions_after_end
FROM s GROUP BY 1
"""

TICKET_MESSAGE_STATS_SQL = """
WITH t AS (""" + MIGRATE_TICKETS_SQL + """)
SELECT issue_type, count(*) AS tickets,
       count_if(coalesce(len(messages), 0) = 0) AS without_messages,
       avg(len(messages)) AS avg_messages, max(len(messages)) AS max_messages
FROM t WHERE issue_type IS NOT NULL GROUP BY issue_type
"""


# ---------------------------------------------------------------- whole job

def build_warehouse(sessions_docs: DataFrame, tickets_docs: DataFrame, price_docs: DataFrame,
                    users: DataFrame, out: str, now: dt.datetime | None = None) -> DataFrame:
    """Migrate the collections and users, check user references, rebuild the marts.

    Each table is written whole under ``out/<table>`` (replacing what was there),
    and the marts read the written tables, so a rerun on the same input writes
    equal tables. Returns one row per written table with its row count and the
    number of rows pointing at unknown users.
    """
    written: dict[str, DataFrame] = {}
    written["users"] = persist(latest_per_key(users, ["user_id"], ["created_at", "username"]),
                               f"{out}/users")
    written["sessions"] = persist(migrate_sessions(sessions_docs), f"{out}/sessions")
    written["tickets"] = persist(migrate_tickets(tickets_docs), f"{out}/tickets")
    written["price_history"] = persist(migrate_price_history(price_docs), f"{out}/price_history")
    written["user_activity_mart"] = persist(user_activity_mart(written["sessions"], now),
                                            f"{out}/user_activity_mart")
    written["support_efficiency_mart"] = persist(support_efficiency_mart(written["tickets"], now),
                                                 f"{out}/support_efficiency_mart")
    written["product_price_mart"] = persist(product_price_mart(written["price_history"], now),
                                            f"{out}/product_price_mart")
    known = written["users"].select("user_id").withColumn("_known", F.lit(True))
    rows = []
    for name, df in written.items():
        if name in ("sessions", "tickets"):
            # Rows are counted per user first, so the hot user is one row in the join.
            per_user = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
            lost = F.col("user_id").isNotNull() & F.col("_known").isNull()
            counts = per_user.join(known, "user_id", "left").agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.coalesce(F.sum(F.when(lost, F.col("_n"))), F.lit(0)).cast("bigint")
                .alias("orphan_rows"))
        else:
            counts = df.agg(F.count(F.lit(1)).alias("row_count"),
                            F.lit(0).cast("bigint").alias("orphan_rows"))
        rows.append(counts.select(F.lit(name).alias("table_name"), "row_count", "orphan_rows"))
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


# ---------------------------------------------------------------- jobs

def _sessions(spark: SparkSession, src: str, columns: list[str] | None = None) -> DataFrame:
    return migrate_sessions(read_table(spark, src, "user_sessions"), columns)


def _tickets(spark: SparkSession, src: str, columns: list[str] | None = None) -> DataFrame:
    return migrate_tickets(read_table(spark, src, "support_tickets"), columns)


def _prices(spark: SparkSession, src: str) -> DataFrame:
    return migrate_price_history(read_table(spark, src, "price_history"))


def _mart_sessions(spark: SparkSession, src: str) -> DataFrame:
    return _sessions(spark, src, MART_SESSION_COLUMNS)


def _mart_tickets(spark: SparkSession, src: str) -> DataFrame:
    return _tickets(spark, src, MART_TICKET_COLUMNS)


def run_migrate_sessions(spark: SparkSession, src: str) -> DataFrame:
    """Migrate session documents and write the sessions table."""
    return persist(_sessions(spark, src), f"{run_folder(spark, 'migrate_sessions')}/sessions")


def run_migrate_tickets(spark: SparkSession, src: str) -> DataFrame:
    """Migrate ticket documents and write the tickets table."""
    return persist(_tickets(spark, src), f"{run_folder(spark, 'migrate_tickets')}/tickets")


def run_migrate_price_history(spark: SparkSession, src: str) -> DataFrame:
    """Migrate price documents and write the price-history table."""
    return persist(_prices(spark, src), f"{run_folder(spark, 'migrate_price_history')}/prices")


def run_user_activity_mart(spark: SparkSession, src: str) -> DataFrame:
    """Rebuild the user activity mart in full."""
    folder = run_folder(spark, "user_activity_mart")
    return persist(user_activity_mart(_mart_sessions(spark, src)), f"{folder}/user_activity_mart")


def run_support_efficiency_mart(spark: SparkSession, src: str) -> DataFrame:
    """Rebuild the support efficiency mart in full."""
    folder = run_folder(spark, "support_efficiency_mart")
    return persist(support_efficiency_mart(_mart_tickets(spark, src)), f"{folder}/support_mart")


def run_product_price_mart(spark: SparkSession, src: str) -> DataFrame:
    """Rebuild the product price mart in full."""
    folder = run_folder(spark, "product_price_mart")
    return persist(product_price_mart(_prices(spark, src)), f"{folder}/product_price_mart")


def run_user_activity_totals(spark: SparkSession, src: str) -> DataFrame:
    return user_activity_totals(user_activity_mart(_mart_sessions(spark, src)))


def run_device_totals(spark: SparkSession, src: str) -> DataFrame:
    return device_totals(user_activity_mart(_mart_sessions(spark, src)))


def run_top_active_users(spark: SparkSession, src: str) -> DataFrame:
    return top_active_users(user_activity_mart(_mart_sessions(spark, src)),
                            read_table(spark, src, "app_users"))


def run_query_user_activity(spark: SparkSession, src: str) -> DataFrame:
    return query_user_activity(user_activity_mart(_mart_sessions(spark, src)))


def run_support_totals(spark: SparkSession, src: str) -> DataFrame:
    return support_totals(support_efficiency_mart(_mart_tickets(spark, src)))


def run_support_issue_report(spark: SparkSession, src: str) -> DataFrame:
    return support_issue_report(support_efficiency_mart(_mart_tickets(spark, src)))


def run_query_product_prices(spark: SparkSession, src: str) -> DataFrame:
    return query_product_prices(product_price_mart(_prices(spark, src)))


def run_session_action_funnel(spark: SparkSession, src: str) -> DataFrame:
    return session_action_funnel(_sessions(spark, src, ["session_id", "end_time", "device",
                                                         "actions"]))


def run_ticket_message_stats(spark: SparkSession, src: str) -> DataFrame:
    return ticket_message_stats(_tickets(spark, src, ["ticket_id", "issue_type", "messages"]))


def run_build_warehouse(spark: SparkSession, src: str) -> DataFrame:
    """The whole daily warehouse job over the raw collections in ``src``."""
    return build_warehouse(read_table(spark, src, "user_sessions"),
                           read_table(spark, src, "support_tickets"),
                           read_table(spark, src, "price_history"),
                           read_table(spark, src, "app_users"),
                           run_folder(spark, "build_warehouse"))
