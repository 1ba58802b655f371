"""How users come back and how long customers wait for support."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import count_if, hours_between
from quarry.operators.sequence import with_position
from quarry.plans.warehouse import migrate_sessions, migrate_tickets
from quarry.sources.tables import read_table


def user_retention(sessions: DataFrame) -> DataFrame:
    """Per month in which users first came, how many were active in each month since.

    Sessions are reduced to the set of months per user first, so a user with many sessions
    costs no more than one with few.
    """
    months = (sessions.where("user_id is not null and start_time is not null").groupBy("user_id")
                      .agg(F.collect_set(F.trunc(F.col("start_time").cast("date"), "month")).alias("months")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = (months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
                    .groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("active_users")))
    users = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_users", users)
                  .select("cohort_month", "months_since", "cohort_users", "active_users",
                          (F.col("active_users") / F.col("cohort_users")).cast("double").alias("retention")))


def support_response_times(tickets: DataFrame) -> DataFrame:
    """Per issue type, hours from a ticket's creation to the first message from support.

    The median is exact: answered tickets are numbered in one distributed sort by issue type
    and hours, and only the middle places of each type are looked up.
    """
    answers = F.filter("messages", lambda m: (m["sender"] == "support") & m["timestamp"].isNotNull())
    first = F.array_min(F.transform(answers, lambda m: m["timestamp"]))
    waits = (tickets.where("issue_type is not null").withColumn("answered_at", first)
                    .select("issue_type", hours_between("created_at", "answered_at").alias("hours")))
    h = F.col("hours")
    totals = waits.groupBy("issue_type").agg(
        F.count(F.lit(1)).alias("tickets"), count_if(h.isNull()).alias("unanswered"), F.avg(h).alias("mean_hours"),
        count_if(h < 24).alias("under_24h"), count_if((h >= 24) & (h <= 48)).alias("h_24_to_48"), count_if(h > 48).alias("over_48h"))

    placed = with_position(waits.where(h.isNotNull()), ["issue_type", "hours"], "place")
    ends = placed.groupBy("issue_type").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    middles = ends.select(F.explode(F.array(F.expr("(low + high) div 2"), F.expr("(low + high + 1) div 2"))).alias("place"))
    medians = placed.join(middles, "place").groupBy("issue_type").agg(F.avg("hours").alias("median_hours"))
    return totals.join(medians, "issue_type", "left").select(
        "issue_type", "tickets", "unanswered", "mean_hours", "median_hours", "under_24h", "h_24_to_48", "over_48h")


USER_RETENTION_SQL = """
WITH latest AS (
  SELECT * FROM user_sessions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY exported_at DESC, doc_id DESC) = 1),
active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', start_time) AS DATE) AS month FROM latest WHERE user_id IS NOT NULL),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
"""

SUPPORT_RESPONSE_TIMES_SQL = """
WITH latest AS (
  SELECT * FROM support_tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC, doc_id DESC) = 1),
answers AS (
  SELECT ticket_id, min(m.timestamp) AS answered_at
  FROM (SELECT ticket_id, unnest(messages) AS m FROM latest) WHERE m.sender = 'support' GROUP BY 1),
waits AS (
  SELECT issue_type, (epoch_us(answered_at) - epoch_us(created_at)) / 3600000000.0 AS h
  FROM latest LEFT JOIN answers USING (ticket_id) WHERE issue_type IS NOT NULL)
SELECT issue_type, count(*) AS tickets, count(*) FILTER (h IS NULL) AS unanswered, avg(h) AS mean_hours, median(h) AS median_hours,
       count(*) FILTER (h < 24) AS under_24h, count(*) FILTER (h BETWEEN 24 AND 48) AS h_24_to_48, count(*) FILTER (h > 48) AS over_48h
FROM waits GROUP BY 1
"""


def run_user_retention(spark: SparkSession, src: str) -> DataFrame:
    """Monthly cohorts over the latest export of each session."""
    return user_retention(migrate_sessions(read_table(spark, src, "user_sessions"), ["session_id", "user_id", "start_time"]))


def run_support_response_times(spark: SparkSession, src: str) -> DataFrame:
    """First-response times over the latest export of each ticket."""
    return support_response_times(migrate_tickets(read_table(spark, src, "support_tickets"),
                                                  ["ticket_id", "issue_type", "created_at", "messages"]))
