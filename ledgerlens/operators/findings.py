"""Reports on the data quality log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import descending, top_n
from ledgerlens.distributed.sequences import with_row_number
from ledgerlens.functions.numbers import rounded_ratio
from ledgerlens.functions.times import MINUTE, period_start
from ledgerlens.operators.validation import SEPARATOR


def _mean_score() -> Column:
    """Compute the mean quality score, summing integer hundredths so the result does not depend on row order."""
    return rounded_ratio(
        F.expr("sum(bigint(round(quality_score * 100)))"),
        F.expr("100 * count(*)"),
        digits=3,
    )


def overview(log: DataFrame) -> DataFrame:
    """Return the finding count and mean score per source, record type and quality level."""
    group_keys = ["source", "record_type", "quality_level"]
    aggregates = F.count("*").alias("occurrences"), _mean_score().alias(
        "avg_quality_score"
    )
    return log.groupBy(group_keys).agg(*aggregates).orderBy(group_keys)


def trend(log: DataFrame, limit: int = 30) -> DataFrame:
    """Aggregate findings by minute and source, and return the latest ``limit`` groups."""
    per_minute = log.groupBy(
        period_start("detected_at", MINUTE).alias("minute"), "source"
    ).agg(
        F.count("*").alias("quality_events"),
        F.sum("issue_count").alias("total_issues"),
        F.sum("warning_count").alias("total_warnings"),
        _mean_score().alias("avg_score"),
    )
    return top_n(per_minute, limit, by="minute")


def issues_by_rule(log: DataFrame) -> DataFrame:
    """Count and rank failures per source and rule. Each entry in ``issues`` is either 'rule' or 'rule: detail'."""
    entries = log.filter("issue_count > 0").select(
        "source", F.explode(F.split("issues", SEPARATOR)).alias("entry")
    )
    per_rule = (
        entries.select("source", F.substring_index("entry", ":", 1).alias("rule"))
        .filter("rule != ''")
        .groupBy("source", "rule")
        .agg(F.count("*").alias("occurrences"))
    )
    return with_row_number(
        per_rule, descending("occurrences", ["source", "rule"]), "rule_rank"
    )


def recent_issues(log: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest findings with at least one issue."""
    columns = [
        "detected_at",
        "source",
        "record_type",
        "record_id",
        "issues",
        "warnings",
    ]
    return top_n(log.filter("issue_count > 0").select(columns), limit, by="detected_at")
