"""Landing of polled records whose fields are nested and change over time.

No schema is declared. Each record is taken apart into its leaves under dotted names, with
every value as the venue sent it, and each minute's CSV file is headed by the fields that
its own records have.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from json.decoder import WHITESPACE, scanstring

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.partitioning import spread_evenly, spread_for_cpu
from quarry.plans.trades import HOUR_LABEL, MINUTE_LABEL, in_utc
from quarry.session import new_run_dir
from quarry.sources.tables import read_table

RECORD = "venue string, fetched_at timestamp, record int, fields array<struct<field:string,value:string>>"


def json_leaves(text: str, at: int, path: str = "") -> tuple[list[tuple[str, str | None]], int]:
    """Names and values of the leaves of the JSON value that starts at ``at``, and where it ends.

    Strings are unescaped; numbers, true, false and arrays stay as written; null gives None.
    """
    if text[at] == '"':
        value, end = scanstring(text, at + 1)
        return [(path, value)], end
    if text[at] != "{":
        value, end = json.JSONDecoder().raw_decode(text, at)
        return [(path, None if value is None else text[at:end])], end
    found: list[tuple[str, str | None]] = []
    at = WHITESPACE.match(text, at + 1).end()
    while text[at] != "}":
        if text[at] != '"':
            raise ValueError(f"no field name at {at}")
        name, at = scanstring(text, at + 1)
        at = WHITESPACE.match(text, at).end()
        if text[at] != ":":
            raise ValueError(f"no value at {at}")
        inner, at = json_leaves(text, WHITESPACE.match(text, at + 1).end(), f"{path}.{name}" if path else name)
        found += inner
        at = WHITESPACE.match(text, at).end()
        if text[at] == ",":
            at = WHITESPACE.match(text, at + 1).end()
    return found, at + 1


def body_records(body: str) -> list[tuple[int, list[tuple[str, str | None]]]]:
    """Place and leaves of each object in a JSON array; anything but a whole array gives none."""
    found = []
    try:
        at = WHITESPACE.match(body, 0).end()
        if body[at] != "[":
            return []
        at, place = WHITESPACE.match(body, at + 1).end(), 0
        while body[at] != "]":
            is_object = body[at] == "{"
            leaves, at = json_leaves(body, at)
            if is_object:
                found.append((place, leaves))
            place += 1
            at = WHITESPACE.match(body, at).end()
            if body[at] == ",":
                at = WHITESPACE.match(body, at + 1).end()
    except (ValueError, IndexError):
        return []
    return found


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, body in enumerate(batch.column(2)):
            found = body_records(body.as_py() or "")
            if found:
                kind = pa.list_(pa.struct([("field", pa.string()), ("value", pa.string())]))
                fields = [[{"field": name, "value": value} for name, value in leaves] for _, leaves in found]
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch.column(0)[i].as_py()] * len(found), pa.string()),
                    pa.array([batch.column(1)[i].as_py()] * len(found), batch.schema.field(1).type),
                    pa.array([place for place, _ in found], pa.int32()), pa.array(fields, kind),
                ], names=["venue", "fetched_at", "record", "fields"])


def nested_records(responses: DataFrame) -> DataFrame:
    """One row per record of the successful responses, with its ``fields`` in the order sent."""
    return spread_for_cpu(responses.where("status = 200").select("venue", "fetched_at", "body")).mapInArrow(_records, RECORD)


def _csv_line(values: Column) -> Column:
    """Values in quotes and joined by commas; NULL stays an empty place."""
    quoted = F.transform(values, lambda v: F.coalesce(F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"')), F.lit("")))
    return F.array_join(quoted, ",")


def land_nested(records: DataFrame, root: str) -> None:
    """Write one CSV file per venue and minute (UTC) under ``root``, headed by the fields of its records.

    A rerun replaces the minutes that it holds.
    """
    in_utc(records.sparkSession)
    minute = ["venue", "hour", "minute"]
    filled = records.where(F.size("fields") > 0).select(
        "venue", F.date_format("fetched_at", HOUR_LABEL).alias("hour"), F.date_format("fetched_at", MINUTE_LABEL).alias("minute"),
        "fetched_at", "record", "fields",
    )
    names = filled.select(*minute, F.explode("fields.field").alias("field")).groupBy(*minute)
    heads = names.agg(F.sort_array(F.collect_set("field")).alias("head"))
    in_order = F.transform("head", lambda name: F.try_element_at(F.filter("fields", lambda f: f["field"] == name), F.lit(1))["value"])
    lines = filled.join(heads, minute).select(*minute, "fetched_at", "record", _csv_line(in_order).alias("line"))
    lines = lines.unionByName(heads.select(*minute, F.lit(-1).alias("record"), _csv_line(F.col("head")).alias("line")), allowMissingColumns=True)
    # By folder name: a shuffle by the same columns as the join's would be left out, and the join's be merged into few tasks.
    files = spread_evenly(lines, F.concat_ws("/", *minute)).sortWithinPartitions(*minute, F.col("fetched_at").asc_nulls_first(), "record")
    writer = files.select(*minute, "line").write.mode("overwrite").partitionBy(*minute)
    writer = writer.option("partitionOverwriteMode", "dynamic").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    writer.text(root)


def run_land_nested(spark: SparkSession, root: str) -> DataFrame:
    """Land all nested responses in a fresh folder of the session's store, and return every field of every record."""
    in_utc(spark)
    records = nested_records(read_table(spark, root, "feed_nested_responses"))
    land_nested(records, new_run_dir(spark, "nested_landing"))
    return records.select("venue", "fetched_at", "record", F.inline("fields"))
