"""A schema found from messages with differing fields. All messages are made up."""

import json
from collections import defaultdict

import pytest

from quarry.plans import service
from quarry.streaming.schemas import message_schema, path_report, with_paths
from quarry.streaming.topic import decode_rows
from tests.conftest import data_dir

MESSAGES = ['{"a": 1, "b": {"c": [1, 2.5, null]}}', '{"a": null, "b": {"c": [], "d": "x"}}', '{"b": {"c": [[true]]}, "E": {}}', '{"a": 2, "a": 3}',
            '{"n": null}', "[1]", '{"a": NaN}', '{"a": 1} {"a": 2}', "", None, '{"x.y": 1, "x": {"y": "t"}}', '{"l": [{"k": 1}, {"k": null, "m": 2}]}']


def _landed(spark, messages):
    return spark.createDataFrame(list(enumerate(messages)), "offset int, value string")


def test_paths_of_messages(spark):
    got = {r.path: tuple(r)[1:] for r in path_report(with_paths(_landed(spark, MESSAGES), "value")).collect()}
    assert got == {
        "a": ("number", 3, 1), "b": ("object", 3, 0), "b.c": ("array", 3, 0), "b.c[]": ("string", 2, 1), "b.c[][]": ("boolean", 1, 0),
        "b.d": ("string", 1, 0), "E": ("object", 1, 0), "n": ("null", 1, 1), "x.y": ("string", 1, 0), "x": ("object", 1, 0),
        "l": ("array", 1, 0), "l[]": ("object", 1, 0), "l[].k": ("number", 1, 1), "l[].m": ("number", 1, 0)}


def test_messages_decode_without_a_schema(spark):
    good, bad = decode_rows(_landed(spark, MESSAGES[:5] + ['{"a": 4', '{"f": 1.5, "big": 12345678901}']))
    assert bad.count() == 1
    assert sorted(r.a for r in good.collect() if r.a is not None) == [1, 3] and good.count() == 6
    assert good.where("b is not null").selectExpr("get(b.c, 0)", "b.d").collect() == [("1", None), (None, "x"), ("[true]", None)]
    assert {name: dict(good.dtypes)[name] for name in ("a", "big", "f", "E")} == {"a": "bigint", "big": "bigint", "f": "double", "E": "string"}
    with pytest.raises(ValueError):
        message_schema(with_paths(_landed(spark, MESSAGES), "value"), most_paths=3)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_of_payloads(spark, scale):
    """Against a walk over all payloads in plain Python."""
    expected = defaultdict(lambda: [set(), 0, 0])
    payloads = {r.request_id: r.payload for r in spark.read.parquet(f"{data_dir(scale)}/service_requests.parquet").collect()}
    for payload in payloads.values():
        try:
            found = defaultdict(set)

            def walk(path, value):
                if path:
                    found[path].add(type(value))
                for key, inner in value.items() if isinstance(value, dict) else ((None, v) for v in value) if isinstance(value, list) else ():
                    walk(f"{path}[]" if key is None else f"{path}.{key}" if path else key, inner)

            message = json.loads(payload or "")
            walk("", message if isinstance(message, dict) else {})
        except ValueError:
            continue
        for path, types in found.items():
            expected[path][0] |= types
            expected[path][1] += 1
            expected[path][2] += type(None) in types
    names = {int: "number", float: "number", str: "string", bool: "boolean", list: "array", dict: "object"}
    kinds = {path: {names[t] for t in types if t in names} for path, (types, _, _) in expected.items()}
    got = {r.path: tuple(r)[1:] for r in service.run_infer_message_schema(spark, data_dir(scale)).collect()}
    assert got == {path: ("null" if not kinds[path] else min(kinds[path]) if len(kinds[path]) == 1 else "string", n, nulls)
                   for path, (_, n, nulls) in expected.items()}
