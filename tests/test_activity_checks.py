import pytest

from quarry.plans import activity as A
from quarry.plans import checks as Q
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (A.run_customer_activity_profile, A.CUSTOMER_ACTIVITY_PROFILE_SQL),
    (A.run_daily_activity_report, A.DAILY_ACTIVITY_REPORT_SQL),
    (Q.run_check_columns, Q.CHECK_COLUMNS_SQL),
    (Q.run_check_unique_keys, Q.CHECK_UNIQUE_KEYS_SQL),
    (Q.run_check_foreign_keys, Q.CHECK_FOREIGN_KEYS_SQL),
    (Q.run_check_rules, Q.CHECK_RULES_SQL),
    (Q.run_check_domains, Q.CHECK_DOMAINS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql)


def test_rules_null_passes(spark):
    df = spark.createDataFrame([(1, None, None, None), (2, -1.0, 0, 1.5), (3, 1.0, 1, 0.0)],
                               "row_id bigint, sales double, quantity int, discount double")
    out = {r.row_id: r.failed_rules for r in Q.check_rules(df).collect()}
    assert out == {2: ["sales_non_negative", "quantity_positive", "discount_range"]}


def test_url_and_list_domains(spark):
    from quarry.operators.quality import bad_urls, empty_lists
    # URLs below are made up for the test.
    df = spark.createDataFrame([(1, "https://a.example/x", [1.0]), (2, "ftp://a.example", []),
                                (3, "not a url", None), (4, None, [2.0]), (5, "http:///path", [3.0])],
                               "id int, url string, f array<double>")
    assert sorted(r.id for r in bad_urls(df, "url").collect()) == [2, 3, 5]
    assert sorted(r.id for r in empty_lists(df, "f").collect()) == [2, 3]
