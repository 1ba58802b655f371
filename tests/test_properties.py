"""Property tests on small generated inputs: bands add up, loads are idempotent,
positions are a permutation."""

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from quarry.plans import payments, warehouse

SLOW = settings(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])
T0 = dt.datetime(2024, 1, 1)

hours = st.one_of(st.none(), st.sampled_from([0.5, 23.99, 24, 36, 48, 48.01, 100]))
statuses = st.sampled_from(["open", "in_progress", "resolved", "closed", "Closed", None])


@SLOW
@given(st.lists(st.tuples(hours, statuses, st.sampled_from(["billing", "Billing"])), max_size=25))
def test_bands_add_up(spark, rows):
    data = [(str(i), 1, s, t, None, T0, None if h is None else T0 + dt.timedelta(hours=h))
            for i, (h, s, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "ticket_id string, user_id bigint, status string, "
                               "issue_type string, messages array<struct<sender:string,"
                               "text:string,timestamp:timestamp_ntz>>, created_at timestamp_ntz, "
                               "updated_at timestamp_ntz")
    for r in warehouse.support_efficiency_mart(df).collect():
        b = r.response_time_distribution
        known = sum(1 for h, _, t in rows if t == r.issue_type and h is not None)
        assert b.under_24h + b.h_24_to_48 + b.over_48h == known
        assert r.open_tickets + r.closed_tickets <= r.total_tickets


amounts = st.one_of(st.none(), st.sampled_from(["-1.00", "0.00", "5.00", "7.50"]))


@SLOW
@given(st.lists(st.tuples(st.integers(1, 6), amounts, st.integers(0, 3),
                          st.sampled_from(["usd", " EUR", "???", None])), max_size=30))
def test_transaction_load_is_idempotent(spark, rows):
    data = [(tid, 1, None if a is None else decimal.Decimal(a), c, T0, 0,
             T0 + dt.timedelta(days=d)) for tid, a, d, c in rows]
    df = spark.createDataFrame(data, "transaction_id bigint, user_id bigint, amount decimal(10,2), "
                               "currency string, transaction_date timestamp_ntz, is_fraud int, "
                               "received_at timestamp_ntz")
    once = payments.dedup_transactions(df)
    twice = payments.dedup_transactions(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == len({r[0] for r in rows})


@SLOW
@given(st.lists(st.floats(-100, 100, allow_nan=False), min_size=1, max_size=40),
       st.sampled_from([0.0, 0.05, 0.5, 0.95, 1.0]))
def test_exact_quantiles_match_numpy(spark, xs, q):
    import numpy as np
    from quarry.operators.quantiles import exact_quantiles
    df = spark.createDataFrame([(x,) for x in xs] + [(None,)], "x double")
    got = exact_quantiles(df, "x", [q])[0]
    assert abs(got - float(np.quantile(np.array(xs), q))) <= 1e-9 * max(1.0, abs(got))
