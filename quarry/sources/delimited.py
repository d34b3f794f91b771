"""Delimited-text sources read with a declared schema.

Columns bind by position to the declared schema (a header row, when present,
is skipped, not used for names), so files from different producers with
differing header spellings load into one table in one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


class MalformedInput(ValueError):
    """A delimited file holds a row of the wrong width or a value of the wrong type."""


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Tab-separated files with a header row and ``\\N`` for NULL.

    Quotes carry no meaning in this format, so a stray ``"`` stays part of its
    field instead of swallowing the next tab.
    """
    return spark.read.csv(path, schema=schema, sep="\t", header=True, nullValue="\\N", quote="")


def load_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    header: bool = False,
    sep: str = ",",
    line_breaks: bool | None = None,
) -> DataFrame:
    """Strict CSV load: every row must have the schema's width and types.

    Rows are bound by position. ``FAILFAST`` raises on the first bad row when
    the data is read. A count or a pruned projection does not parse every
    field, so a load either writes every column (which parses them all) or
    calls :func:`validate_full_width` before it stores anything.

    A file whose quoted text may hold line breaks has to be read by one task.
    ``line_breaks`` says whether that can be; by default it can where the schema has text
    columns. With ``False``, a line break inside a value fails the load.
    """
    if line_breaks is None:
        declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        line_breaks = any(isinstance(field.dataType, StringType) for field in declared)
    return spark.read.csv(
        path,
        schema=schema,
        header=header,
        sep=sep,
        mode="FAILFAST",
        escape='"',
        enforceSchema=True,
        nullValue="",
        multiLine=line_breaks,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def validate_full_width(df: DataFrame) -> int:
    """Read every column of a strict CSV scan once; return the row count or raise.

    ``count()`` alone would prune the columns and miss short rows, so the scan
    is made to parse all fields and the raw line width is checked too.
    """
    try:
        row = df.select(F.count(F.lit(1)).alias("n"), *[F.count(c).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    except Exception as exc:  # the JVM raises a generic error that wraps the parse failure
        raise MalformedInput(str(exc).splitlines()[0]) from exc
    return int(row["n"])


def read_positional(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Every file under ``path`` stacked by position under ``schema``'s names.

    Header rows are skipped whatever their spelling; only empty fields are
    NULL (the text ``NA`` is kept); a file of another width fails the load.
    """
    return load_csv(spark, path, schema, header=True, sep=sep)
