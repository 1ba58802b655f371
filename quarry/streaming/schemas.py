"""One schema for JSON messages that don't all have the same fields.

Every message is walked once and gives its distinct paths, which are counted over all messages. Only
the list of paths reaches the driver, and a schema for ``from_json`` is built from it.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, LongType, StringType, StructField, StructType

_KINDS = "array<struct<place:string,kinds:array<string>>>"
FOUND = f"struct<paths:{_KINDS},steps:{_KINDS}>"
# A list or object with more different fields than this is data in the place of names; no table should have such columns.
MOST_PATHS = 20_000


def _refuse(constant: str) -> None:
    raise ValueError(constant)


def _kind(value: object) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int) and -(1 << 63) <= value < 1 << 63:
        return "integer"
    return {int: "number", float: "number", str: "string", dict: "object"}.get(type(value), "array")


def message_paths(text: str | None) -> dict[str, list[tuple[str, list[str]]]] | None:
    """The places of one message and the kinds of value found there; None if it is not one valid JSON object.

    ``paths`` joins the keys from the top by '.', with '[]' for the elements of a list. ``steps`` keeps the
    keys apart, as a JSON list with null for elements.
    """
    try:
        message = json.loads(text or "", parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    if not isinstance(message, dict):
        return None
    paths, places, open_ = defaultdict(set), defaultdict(set), [("", (), message)]
    while open_:
        path, steps, value = open_.pop()
        if steps:
            paths[path].add(_kind(value))
            places[steps].add(_kind(value))
        if isinstance(value, dict):
            open_ += [(f"{path}.{key}" if steps else key, (*steps, key), inner) for key, inner in value.items()]
        elif isinstance(value, list):
            open_ += [(f"{path}[]", (*steps, None), inner) for inner in value]
    return {"paths": [(path, sorted(kinds)) for path, kinds in paths.items()],
            "steps": [(json.dumps(steps), sorted(kinds)) for steps, kinds in places.items()]}


def with_paths(messages: DataFrame, text: str) -> DataFrame:
    """Add ``_paths``, the paths of the message in column ``text``, NULL if it is not one valid JSON object."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([message_paths(t) for t in batch.column(text).to_pylist()], kinds)
            yield batch.append_column("_paths", found)

    listed = pa.list_(pa.struct([("place", pa.string()), ("kinds", pa.list_(pa.string()))]))
    kinds = pa.struct([("paths", listed), ("steps", listed)])
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in messages.schema), f"_paths {FOUND}"])
    return messages.mapInArrow(run, schema)


def path_report(messages: DataFrame) -> DataFrame:
    """(path, type, messages, null_messages) over messages with ``_paths``; each message counts once per path.

    The type is the kind of the non-null values; string if kinds differ, null if there are none.
    """
    # Whole numbers and others are one kind here.
    kinds = F.transform("kinds", lambda k: F.when(k == "integer", "number").otherwise(k))
    return (messages.where("_paths is not null").select(F.inline("_paths.paths")).select("place", F.array_distinct(kinds).alias("kinds"))
            .groupBy(F.col("place").alias("path"))
            .agg(F.array_remove(F.array_distinct(F.flatten(F.collect_set("kinds"))), "null").alias("kinds"), F.count("*").alias("messages"),
                 F.count_if(F.array_contains("kinds", "null")).alias("null_messages"))
            .select("path", F.when(F.size("kinds") == 0, "null").when(F.size("kinds") == 1, F.col("kinds")[0]).otherwise("string").alias("type"),
                    "messages", "null_messages"))


def message_schema(messages: DataFrame, most_paths: int = MOST_PATHS) -> StructType:
    """The schema that all messages with ``_paths`` decode by.

    Whole numbers of 64 bits become bigint, other numbers double. Places whose values differ in kind, are always
    null, or are objects without keys or with keys that differ only in case, are kept as text.
    """
    kinds = (messages.where("_paths is not null").select(F.inline("_paths.steps")).groupBy("place")
             .agg(F.array_distinct(F.flatten(F.collect_set("kinds"))).alias("kinds"))
             .limit(most_paths + 1).collect())
    if len(kinds) > most_paths:
        raise ValueError(f"messages hold more than {most_paths} different paths")
    tree: dict = {}
    for row in kinds:
        place = tree
        for step in json.loads(row["place"]):
            place = place.setdefault(step, {})
        place[0] = set(row["kinds"]) - {"null"}  # no step is a number

    def type_of(place: dict) -> DataType:
        found = place.get(0, set())
        if found == {"object"}:
            fields = fields_of(place)
            return StructType(fields) if fields and len({f.name.lower() for f in fields}) == len(fields) else StringType()
        if found == {"array"}:
            return ArrayType(type_of(place.get(None, {})))
        if found and found <= {"integer", "number"}:
            return LongType() if found == {"integer"} else DoubleType()
        return BooleanType() if found == {"boolean"} else StringType()

    def fields_of(place: dict) -> list[StructField]:
        return [StructField(key, type_of(place[key])) for key in sorted(k for k in place if isinstance(k, str))]

    return StructType(fields_of(tree))
