"""Daily case counts per region from the provinces' cumulative reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REPORT_COLUMNS = ["region_code", "province_code", "date", "total_cases"]


def region_trend(reports: DataFrame, days: int = 7) -> DataFrame:
    """One row per region and calendar day: ``total_cases``, ``new_cases`` and their mean over up to ``days`` days.

    ``reports`` holds running totals per province (``region_code, province_code, date, total_cases``); rows with a
    null in any of them are no reports, and of several for one date the highest counts. A province keeps its latest
    total until its next report. Only changes are added up, so no total has to be carried over the days between. Days run from
    a region's first report to the last report of all regions. An empty table gives no rows.
    """
    daily = reports.dropna(subset=REPORT_COLUMNS).groupBy("region_code", "province_code", F.to_date("date").alias("date")).agg(
        F.max("total_cases").alias("total")
    )
    of_province = Window.partitionBy("region_code", "province_code").orderBy("date")
    changes = (
        daily.withColumn("change", F.col("total") - F.lag("total", 1, 0).over(of_province))
        .groupBy("region_code", "date").agg(F.sum("change").alias("change"))
    )
    last_day = daily.select(F.max("date")).scalar()
    calendar = changes.groupBy("region_code").agg(F.min("date").alias("first_day")).select(
        "region_code", F.explode(F.sequence("first_day", last_day)).alias("date")
    )
    of_region = Window.partitionBy("region_code").orderBy("date")
    new_cases = F.coalesce("change", F.lit(0))
    return calendar.join(changes, ["region_code", "date"], "left").select(
        "region_code", "date",
        F.sum(new_cases).over(of_region.rowsBetween(Window.unboundedPreceding, 0)).alias("total_cases"),
        new_cases.alias("new_cases"),
        F.avg(new_cases).over(of_region.rowsBetween(1 - days, 0)).alias("mean_new_cases"),
    )
