"""Bulk loads of delimited files into stored tables, all or nothing.

A load reads every source with its declared schema (columns bound by
position, strict parsing) and writes all tables to a fresh incoming folder in
one pass that parses every field of every row; only then are they swapped
into place. A malformed row anywhere fails the load before any stored table
is touched, and the incoming folder this load created is removed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.schemas import CASES_SCHEMA, SHOP_SCHEMAS
from quarry.sources.delimited import MalformedInput, load_csv
from quarry.sources.sinks import incoming_folder, swap_into_place


def load_tables(spark: SparkSession, sources: Mapping[str, str], schemas: Mapping[str, str], target: str,
                header: bool = False, sep: str = ",", line_breaks: bool | None = None) -> DataFrame:
    """Load each delimited source with its schema into ``target/<name>``; all or nothing.

    Returns ``table_name, rows`` read back from the stored tables. Replaced tables are set aside
    as :func:`swap_into_place` says.
    """
    with incoming_folder(spark, target) as incoming:
        for name, path in sources.items():
            df = load_csv(spark, path, schemas[name], header=header, sep=sep, line_breaks=line_breaks)
            try:
                # Writing every column parses every field of every row once; in
                # strict mode the first malformed row aborts the write.
                df.write.parquet(f"{incoming}/{name}")
            except Exception as exc:
                raise MalformedInput(f"{name}: {str(exc).splitlines()[0]}") from exc
        swap_into_place(spark, incoming, target, list(sources))
    counts = [
        spark.read.parquet(f"{target}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in sources
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def load_shop(spark: SparkSession, csv_root: str, target: str) -> DataFrame:
    """Load the seven headerless shop CSV folders ``csv_root/<table>`` into ``target``."""
    sources = {name: f"{csv_root.rstrip('/')}/{name}" for name in SHOP_SCHEMAS}
    return load_tables(spark, sources, SHOP_SCHEMAS, target, header=False)


def shop_listings(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The stored users, products and order statuses in full, to look through after a load."""
    return {name: spark.read.parquet(f"{target.rstrip('/')}/{name}") for name in ("shop_users", "shop_products", "shop_order_status")}


def consolidate_cases(spark: SparkSession, csv_dir: str, target: str, table: str = "cases") -> DataFrame:
    """Stack every case-count CSV under ``csv_dir`` by position under the fourteen fixed names.

    Header rows are skipped whatever their spelling; duplicates are kept; a
    file of another width or with a line break inside a value fails the load and leaves the stored table as it
    was. The stored table is replaced as a whole and returned as stored.
    """
    load_tables(spark, {table: csv_dir}, {table: CASES_SCHEMA}, target, header=True, line_breaks=False)
    return spark.read.parquet(f"{target.rstrip('/')}/{table}")
