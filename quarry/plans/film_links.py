"""Degrees of separation between people who share titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.film import Films
from quarry.session import new_run_dir
from quarry.sources.sinks import materialize


def people_distance(films: Films, folder: str, start: str = "nm000000001") -> DataFrame:
    """``nconst``, ``primaryName`` and ``distance`` of everybody with a credit, counted in shared titles from ``start``.

    The search goes outwards one distance at a time: from the people found last to their titles, and on to whoever
    else those titles name. It moves credits and distinct ids only, never pairs of people, so a title or a person with
    very many credits costs no more than those credits. Each distance is stored under ``folder``, a new folder, before the next begins; what is
    left to do after a lost executor is at most one step. People out of reach have no distance, and neither has anybody if
    ``start`` has no credit.
    """
    spark = films.principals.sparkSession
    credits = materialize(films.principals.select("tconst", "nconst").where("nconst is not null").distinct(), f"{folder}/credits")
    found = f"{folder}/found"
    latest = credits.where(F.col("nconst") == start).select("nconst").distinct()
    distance = 0
    while True:
        latest = materialize(latest, f"{found}/distance={distance}")
        reached = spark.read.schema("nconst string, distance int").parquet(found)
        if latest.isEmpty():
            break
        titles = credits.join(latest, "nconst", "left_semi").select("tconst").distinct()
        named = credits.join(titles, "tconst", "left_semi").select("nconst").distinct()
        latest = named.join(reached, "nconst", "left_anti")
        distance += 1
    names = films.people.select("nconst", "primaryName")
    return (
        credits.select("nconst").distinct().join(names, "nconst", "left").join(reached, "nconst", "left")
        .select("nconst", "primaryName", "distance")
    )


def run_people_distance(spark: SparkSession, root: str) -> DataFrame:
    return people_distance(Films.read(spark, root), new_run_dir(spark, "film_people_distance"))
