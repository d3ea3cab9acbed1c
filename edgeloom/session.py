"""Helpers for building Spark sessions and planning queries with config overrides."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE handle skewed join keys, regardless of the partition count.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Let Spark clean up the stale checkpoints that iterative jobs leave behind.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
}


def build_session(
    app_name: str = "edgeloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with ``settings``, using the recommended defaults for unset keys.

    The library works with any session; this is a convenience for the CLI and tests.
    """
    overrides = list((settings or {}).items())
    # SparkConf only picks up spark-submit options and defaults once the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAppName(app_name).setAll(overrides)
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a clone of ``spark`` with ``settings`` applied, leaving the original unchanged."""
    cloned_session = spark.newSession()
    inherited_conf = cloned_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            cloned_session.conf.set(key, value)
    return cloned_session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind ``df`` to ``spark`` so that it is planned with that session's config."""
    source_session = df.sparkSession
    if source_session is spark:
        return df
    view_name = f"edgeloom_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        source_session.catalog.dropGlobalTempView(view_name)
