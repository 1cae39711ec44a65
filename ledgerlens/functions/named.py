"""SQL UDFs for ad-hoc queries: human-readable sizes and counts, short IDs, hex numbers and UTC periods.

They are defined in ``named.sql``, so Spark inlines them into the query plan without starting a Python worker.
``SHOW USER FUNCTIONS`` lists them.
"""

from __future__ import annotations

from importlib import resources
from weakref import WeakSet

from pyspark.sql import SparkSession

_registered_sessions: WeakSet[SparkSession] = WeakSet()


def register_functions(spark: SparkSession) -> None:
    """Register the SQL UDFs once per session."""
    if spark not in _registered_sessions:
        for definition in (
            resources.files(__package__)
            .joinpath("named.sql")
            .read_text("utf-8")
            .split(";\n\n")
        ):
            spark.sql(definition)
        _registered_sessions.add(spark)
