"""Event-table reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table


def daypart(ts: Column) -> Column:
    """'morning' for hours 6-11, 'afternoon' for 12-17, 'night' otherwise; NULL for NULL."""
    h = F.hour(ts)
    return (
        F.when(h.between(6, 11), F.lit("morning"))
        .when(h.between(12, 17), F.lit("afternoon"))
        .when(h.isNotNull(), F.lit("night"))
    )


def events_by_daypart(events: DataFrame, ts: str = "ts") -> DataFrame:
    """Events per part of day, by the hour as stored (no time-zone shift).

    Three groups at most, so the aggregation is almost entirely map-side.
    """
    return (
        events.where(F.col(ts).isNotNull())
        .groupBy(daypart(F.col(ts)).alias("daypart"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


EVENTS_BY_DAYPART_SQL = """
SELECT CASE WHEN hour(ts) BETWEEN 6 AND 11 THEN 'morning'
            WHEN hour(ts) BETWEEN 12 AND 17 THEN 'afternoon'
            ELSE 'night' END AS daypart,
       COUNT(*) AS events
FROM events WHERE ts IS NOT NULL
GROUP BY 1
"""


def run_events_by_daypart(spark: SparkSession, root: str):
    return events_by_daypart(read_table(spark, root, "events"))
