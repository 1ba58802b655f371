import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.sources import catalog, files
from quarry.sources.stores import FileStore, replicate_tables
from quarry.sources.tables import SCHEMAS
from tests.conftest import data_dir


def test_read_delimited_keeps_bad_lines(spark, scratch_dir):
    path = f"{scratch_dir}/logs.txt"
    # Log lines below are made up for the test; the third is deliberately malformed.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("log_id;transaction_id;category\n1;10;travel\n2;;Электроника\nx;y;z\n")
    df = files.read_delimited(spark, path, "log_id int, transaction_id int, category string", sep=";")
    rows = {r.log_id: r for r in df.collect()}
    assert rows[1].category == "travel" and rows[2].transaction_id is None
    assert rows[2].category == "Электроника"
    assert rows[None]._corrupt_record == "x;y;z"


def test_text_sink_and_empty_marker(spark, scratch_dir):
    df = spark.createDataFrame([(1, None, "a")], "a int, b string, c string")
    files.write_files(df, f"{scratch_dir}/t", "text")
    assert spark.read.text(f"{scratch_dir}/t").first().value == "1\t\\N\ta"
    assert files.write_or_mark_empty(df.limit(0), f"{scratch_dir}/e", "parquet") is False
    assert spark.read.text(f"{scratch_dir}/e/empty").count() == 1
    with pytest.raises(ValueError):
        files.read_files(spark, f"{scratch_dir}/t", "xml")


def test_documents_json_round_trip(spark, scratch_dir):
    docs = spark.read.parquet(f"{data_dir('odd')}/user_sessions.parquet")
    files.write_files(docs, f"{scratch_dir}/docs", "json")
    back = files.read_documents(spark, f"{scratch_dir}/docs", SCHEMAS["user_sessions"])
    assert sorted(back.collect()) == sorted(docs.collect())


def test_catalog_table_and_sql(spark):
    df = spark.createDataFrame([(1, "2024-01-02 03:04:05")], "id long, ts string")
    table = catalog.load_table(df, "quarry_test.events", "id int, ts timestamp_ntz")
    assert table.schema.simpleString() == "struct<id:int,ts:timestamp_ntz>"
    out = catalog.run_sql(spark, "SELECT id FROM e WHERE ts >= :since", {"e": table},
                          {"since": dt.datetime(2024, 1, 1)})
    assert [r.id for r in out.collect()] == [1]


def test_replicate_between_folders(spark, scratch_dir):
    src = FileStore(spark, data_dir("sf0.001"))
    dst = FileStore(spark, f"{scratch_dir}/copy")
    out = replicate_tables(src, dst, ["app_users", "bills_of_lading"], {"app_users": "user_id"}, 4)
    assert all(r.source_rows == r.target_rows for r in out.collect())
    assert dst.read("bills_of_lading").schema == src.read("bills_of_lading").schema
    assert dst.read("app_users").agg(F.count_distinct("user_id")).first()[0] > 0
