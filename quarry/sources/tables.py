"""Typed scans of the warehouse's raw tables.

Each raw table has a declared schema; loads read with it so a drifting file
fails loudly instead of silently changing types. Scans stay lazy so Catalyst
can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw tables, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "app_users": "user_id bigint, username string, email string, created_at timestamp_ntz",
    "user_sessions": (
        "doc_id string, session_id string, user_id bigint, start_time timestamp_ntz, "
        "end_time timestamp_ntz, pages_visited array<string>, "
        "device struct<type:string,os:string,browser:string>, "
        "actions array<struct<type:string,timestamp:timestamp_ntz>>, exported_at timestamp_ntz"
    ),
    "support_tickets": (
        "doc_id string, ticket_id string, user_id bigint, status string, issue_type string, "
        "messages array<struct<sender:string,text:string,timestamp:timestamp_ntz>>, "
        "created_at timestamp_ntz, updated_at timestamp_ntz, exported_at timestamp_ntz"
    ),
    "price_history": (
        "doc_id string, product_id bigint, "
        "price_changes array<struct<date:timestamp_ntz,old_price:double,new_price:double>>, "
        "current_price decimal(10,2), currency string, exported_at timestamp_ntz"
    ),
    "card_transactions": (
        "transaction_id bigint, user_id bigint, amount decimal(10,2), currency string, "
        "transaction_date timestamp_ntz, is_fraud int, received_at timestamp_ntz"
    ),
    "transaction_logs": (
        "log_id bigint, transaction_id bigint, category string, comment string, "
        "log_timestamp timestamp_ntz"
    ),
    "shop_orders": (
        "order_id bigint, user_id bigint, order_date timestamp_ntz, "
        "total_amount decimal(10,2), payment_status string"
    ),
    "order_items": (
        "item_id bigint, order_id bigint, product_name string, "
        "product_price decimal(10,2), quantity int"
    ),
    "service_requests": (
        "request_id bigint, event_time timestamp_ntz, received_at timestamp_ntz, endpoint string, "
        "status_code int, latency_s double, model_ver string, payload string"
    ),
    "bills_of_lading": (
        "bill_id bigint, route_number string, conosament string, bill_date timestamp_ntz, "
        "vessel string, transport string, production string, package_kg decimal(8,2), "
        "places int, operation_type string, company string"
    ),
    "trade_deals": (
        "deal_id bigint, deal_kind string, contract_num string, agreement_num string, "
        "deal_date timestamp_ntz, bl_num string, invoice string, counterparty string, "
        "seller string, product string, package_kg decimal(8,2), places int, price decimal(19,2)"
    ),
    "superstore_rows": (
        "row_id bigint, load_ts timestamp_ntz, record_source string, order_id string, "
        "ship_mode string, segment string, country string, city string, state string, "
        "postal_code string, region string, category string, sub_category string, "
        "sales decimal(15,4), quantity int, discount decimal(5,3), profit decimal(15,3)"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan table ``name`` from ``folder``, with its declared schema when it has one.

    Times in the tables are UTC wall-clock times, so the session's zone is set to UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
