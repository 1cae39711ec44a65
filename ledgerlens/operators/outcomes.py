"""Success and failure statistics for Solana transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import top_n
from ledgerlens.functions.numbers import (
    rounded_mean,
    rounded_percent,
    rounded_ratio,
    wide_sum,
)
from ledgerlens.functions.times import HOUR, period_start


def _outcome_counts() -> list[Column]:
    return [
        F.expr("count_if(status = 'success') AS successful"),
        F.expr("count_if(status = 'failed') AS failed"),
    ]


def _hourly_outcome_counts(transactions: DataFrame) -> DataFrame:
    hour = period_start("timestamp", HOUR).alias("hour")
    return transactions.groupBy(hour).agg(
        *_outcome_counts(), F.count("*").alias("transactions")
    )


def outcome_profile(transactions: DataFrame) -> DataFrame:
    """Return one row with the success count, failure count and mean fee."""
    return transactions.agg(*_outcome_counts(), rounded_mean("fee").alias("avg_fee"))


def status_share(transactions: DataFrame) -> DataFrame:
    """Return the share of transactions and mean fee for each raw status value, alongside the overall mean fee."""
    statuses = transactions.groupBy("status").agg(
        F.count("*").alias("transactions"),
        wide_sum("fee").alias("fees"),
        F.count("fee").alias("payers"),
    )
    overall = statuses.selectExpr(
        "struct(sum(transactions) AS transactions, sum(fees) AS fees, sum(payers) AS payers)"
    )
    return statuses.withColumn("overall", overall.scalar()).select(
        "status",
        "transactions",
        F.expr("100 * transactions / overall.transactions AS percentage"),
        rounded_ratio("fees", "payers").alias("avg_fee"),
        rounded_ratio("overall.fees", "overall.payers").alias("overall_avg_fee"),
    )


def hourly_success_rate(transactions: DataFrame) -> DataFrame:
    """Return the percentage of successful transactions per hour, oldest first.

    Statuses other than 'success' and 'failed' count only toward the denominator.
    """
    rate = "100 * successful / transactions AS success_rate_percent"
    return (
        _hourly_outcome_counts(transactions)
        .selectExpr("hour", "successful", "failed", rate)
        .orderBy("hour")
    )


def latest_success_rates(transactions: DataFrame, hours: int = 24) -> DataFrame:
    """Return `hourly_success_rate` for the latest hours that have transactions, rounded to 2 decimals."""
    rate = rounded_percent("successful", "transactions").alias("success_rate_percent")
    return top_n(
        _hourly_outcome_counts(transactions).select(
            "hour", "successful", "failed", rate
        ),
        hours,
        by="hour",
    )
