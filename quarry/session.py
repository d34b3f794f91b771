"""Session settings and shared storage locations.

Jobs take the caller's ``SparkSession``; this module only offers a builder with
settings that suit the jobs (UTC clock, ANSI arithmetic, adaptive execution with
skew-join splitting) and helpers that find where a job may write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on. ANSI mode makes division by zero raise, as the
# shop's ratio report requires; UTC keeps epoch and trade times stable.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

STORE_CONF = "spark.quarry.store.dir"


def build_session(master: str | None = None, app_name: str = "quarry", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def store_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write when the caller gives no path.

    ``spark.quarry.store.dir`` wins; otherwise a folder beside the cluster's
    checkpoint directory; otherwise the SQL warehouse directory.
    """
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/") + "/quarry-store"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/quarry-store"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the store root for one run of ``job``."""
    return f"{store_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
