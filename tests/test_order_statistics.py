"""Order statistics by counting, against a sort."""

import math
import random

from quarry.operators.quantiles import exact_quantiles, order_statistics


def test_equal_a_sort(spark):
    rng = random.Random(4)
    spread = [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(400)]
    cases = {"ties": [1.0] * 50 + [2.0] * 50, "spread": spread, "one": [7.5], "close": [1 + i * 2 ** -52 for i in range(300)],
             "ends": [-math.inf, -math.inf, -1.7e308, 0.0, 1.7e308, math.inf]}
    for name, values in cases.items():
        found = order_statistics(spark.createDataFrame([(v,) for v in values], "x double"), range(1, len(values) + 1, max(1, len(values) // 7)))
        assert found == {r: sorted(values)[r - 1] for r in found}, name
    with_nan = order_statistics(spark.createDataFrame([(math.nan,), (3.0,)], "x double"), [1, 2])
    assert with_nan[1] == 3.0 and math.isnan(with_nan[2])


def test_quantiles_interpolate(spark):
    rows = spark.createDataFrame([(v,) for v in (4, 1, None, 3, 2)], "v int")
    assert exact_quantiles(rows, "v", [0, 0.5, 0.9, 1]) == [1.0, 2.5, 3.7, 4.0]
    assert exact_quantiles(rows.where("v is null"), "v", [0.5]) is None
    plan = rows.selectExpr("CAST(v AS DOUBLE) AS x").where("x is not null")
    assert order_statistics(plan, [2]) == {2: 2.0}
