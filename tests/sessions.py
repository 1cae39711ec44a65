"""Helpers for creating Spark sessions with isolated configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerlens.session import BROADCAST_BYTES, GRAPH_CHUNK_ROWS, HOT_KEY_ROWS

# Force small inputs through the large-scale code paths, in a time zone with a fractional-hour UTC offset.
STRESS_SETTINGS = {
    BROADCAST_BYTES.key: "0",
    HOT_KEY_ROWS.key: "3",
    GRAPH_CHUNK_ROWS.key: "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def create_session_with_settings(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session
