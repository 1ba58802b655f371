import datetime as dt

import pytest

from quarry.plans import engagement as E
from quarry.plans import reload as R
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (E.run_user_retention, E.USER_RETENTION_SQL),
    (E.run_support_response_times, E.SUPPORT_RESPONSE_TIMES_SQL),
    (R.run_truncate_cascade, R.TRUNCATE_CASCADE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql)


def test_response_median_of_even_count_and_unanswered_type(spark):
    start = dt.datetime(2024, 1, 1)
    # Tickets made up for the test: waits of 1, 3, 24 and 50 hours, and a type nobody answered.
    rows = [("billing", start, [("user", start), ("support", start + dt.timedelta(hours=h + 9)), ("support", start + dt.timedelta(hours=h))])
            for h in (50, 1, 24, 3)] + [("account", start, []), ("account", start, None)]
    tickets = spark.createDataFrame(rows, "issue_type string, created_at timestamp_ntz, messages array<struct<sender string, timestamp timestamp_ntz>>")
    found = {r.issue_type: tuple(r)[1:] for r in E.support_response_times(tickets).collect()}
    assert found == {"billing": (4, 0, 19.5, 13.5, 2, 1, 1), "account": (2, 2, None, None, 0, 0, 0)}


def test_emptied_tables_keep_their_schema(spark, tmp_path):
    parent, child = spark.range(3), spark.createDataFrame([(1, None)], "item bigint, parent bigint")
    report = R.truncate_cascade({"parent": parent, "child": child}, ["parent"], str(tmp_path), {"child": "parent"})
    assert sorted(map(tuple, report.collect())) == [("parent", "child", 1), ("parent", "parent", 3)]
    emptied = spark.read.parquet(f"{tmp_path}/parent/child")
    assert emptied.schema == child.schema and emptied.count() == 0
