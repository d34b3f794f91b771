"""Writers: CSV folders, partitioned Parquet, stored snapshots, JDBC tables, views.

Every writer takes its destination as an argument. Overwrites of partitioned
folders use dynamic partition overwrite, so a rerun replaces only the
partitions present in its input and never touches the rest of the folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.partitioning import spread_evenly
from quarry.session import store_root


# CSV options that keep every value as it is: no trimming of blanks, quotes
# inside quoted fields doubled (RFC 4180), NULL as an empty unquoted field,
# timestamps with all six fraction digits.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> None:
    """Write ``df`` as a CSV folder (header row by default), replacing earlier output; values are kept verbatim."""
    df.write.mode(mode).options(**CSV_OPTIONS).option("header", header).csv(path)


def read_csv(spark: SparkSession, path: str, schema=None, header: bool = True) -> DataFrame:
    """Read a folder written by :func:`write_csv` (values as text unless ``schema`` is given)."""
    reader = spark.read.options(**CSV_OPTIONS).option("header", header).option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_partitions(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    fmt: str = "parquet",
    header: bool = True,
    one_file_per_partition: bool = False,
    sort_within: Sequence[str] = (),
) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it holds.

    By default rows are rebalanced on the partition columns: adaptive
    execution splits a partition value that holds a large share of the rows
    over several tasks (several files) and merges small ones, so a hot value
    never becomes one long write. ``one_file_per_partition`` clusters each
    value into a single task instead, for layouts that promise one file per
    partition, and keeps all cores writing however small the files are. ``sort_within`` orders rows inside each file (after the
    clustering), so Parquet statistics can skip row groups on read.
    """
    clustered = spread_evenly(df, *by) if one_file_per_partition else df.hint("rebalance", *by)
    if sort_within:
        clustered = clustered.sortWithinPartitions(*by, *sort_within)
    # Under dynamic overwrite task outputs go to a staging folder first, so
    # the version-2 committer (tasks move their own files, in parallel)
    # cannot expose partial output; the job commit only swaps partitions.
    writer = (
        clustered.write.mode("overwrite").partitionBy(*by).option("partitionOverwriteMode", "dynamic")
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    )
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).option("header", header).csv(path)
    else:
        writer.format(fmt).save(path)


def _file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and its class of paths."""
    path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path_class(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path_class


@contextmanager
def incoming_folder(spark: SparkSession, target: str) -> Iterator[str]:
    """A new folder beside ``target`` for output that is not complete yet; it is gone afterwards."""
    incoming = f"{target.rstrip('/')}-incoming-{uuid.uuid4().hex[:12]}"
    try:
        yield incoming
    finally:
        fs, path = _file_system(spark, incoming)
        fs.delete(path(incoming), True)


def swap_into_place(spark: SparkSession, incoming: str, target: str, names: Sequence[str]) -> None:
    """Move ``incoming/<name>`` to ``target/<name>`` for every name, or leave ``target`` as it was.

    What stood there before is never deleted: it moves to a new folder
    ``<target>-replaced-<id>``, which its owner may remove.
    """
    fs, path = _file_system(spark, target)
    target = target.rstrip("/")
    aside = f"{target}-replaced-{uuid.uuid4().hex[:12]}"
    moved: list[tuple[str, str]] = []

    def move(source: str, to: str) -> None:
        fs.mkdirs(path(to).getParent())
        if not fs.rename(path(source), path(to)):
            raise OSError(f"could not move {source} to {to}")
        moved.append((source, to))

    try:
        for name in names:
            if fs.exists(path(f"{target}/{name}")):
                move(f"{target}/{name}", f"{aside}/{name}")
            move(f"{incoming}/{name}", f"{target}/{name}")
    except Exception:
        for source, to in reversed(moved):
            fs.rename(path(to), path(source))
        raise


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def store_once(df: DataFrame, path: str, refresh: bool = False) -> None:
    """Write ``df`` to ``path`` unless a completed write is already there.

    A folder left by an interrupted write has no ``_SUCCESS`` marker and is
    replaced, so a lost executor or a killed job never leaves a partial
    snapshot that later runs would serve.
    """
    if refresh or not is_complete(df.sparkSession, path):
        df.write.mode("overwrite").parquet(path)


def materialize(df: DataFrame, path: str, refresh: bool = False) -> DataFrame:
    """Store ``df`` at ``path`` if no completed snapshot is there yet; return what is stored.

    Without ``refresh`` an existing snapshot is served as it is, even if the
    inputs have changed since; ``refresh=True`` recomputes and replaces it.
    """
    store_once(df, path, refresh)
    return df.sparkSession.read.parquet(path)


def source_version(df: DataFrame) -> str:
    """Name of the state of the files behind ``df``: it changes when a file is added, removed or replaced."""
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    state = hashlib.sha1()
    for file in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(file)
        status = path.getFileSystem(conf).getFileStatus(path)
        state.update(f"{file} {status.getLen()} {status.getModificationTime()};".encode())
    return state.hexdigest()[:16]


def snapshot_path(spark: SparkSession, source_root: str, name: str) -> str:
    """Where the snapshot ``name`` of the tables under ``source_root`` is kept."""
    digest = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:16]
    return f"{store_root(spark)}/snapshots/{digest}/{name}"


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Drop and recreate ``table`` at ``url`` with the rows of ``df``."""
    df.write.jdbc(url, table, mode="overwrite", properties=dict(properties or {}))


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each frame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def drop_views(spark: SparkSession, names: Sequence[str]) -> None:
    for name in names:
        spark.catalog.dropTempView(name)
