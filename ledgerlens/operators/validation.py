"""Rule-based grading of Bitcoin and Solana records.

An issue makes a record invalid; a warning only marks it as unusual. Grading adds columns and never drops a row. It is
one projection without a shuffle, so it works on streams as well, and a report pays only for the columns it uses.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import ChainFrames, union_all
from ledgerlens.functions.numbers import rounded_percent
from ledgerlens.functions.times import elapsed_seconds, as_timestamp_column, utc_date
from ledgerlens.sources.tables import (
    BITCOIN_BLOCKS,
    BITCOIN_TRANSACTIONS,
    SOLANA_BLOCKS,
    SOLANA_TRANSACTIONS,
    ChainTable,
)

SEPARATOR = "; "
GRADE_COLUMNS = (
    "issues",
    "warnings",
    "is_valid",
    "quality_level",
    "quality_score",
    "completeness",
)

# Hundredths of the score that a finding costs.
ISSUE_PENALTY = 20
WARNING_PENALTY = 5


@dataclass(frozen=True)
class Rules:
    """The checks for one table. ``issues`` and ``warnings`` map a rule's code to its SQL condition, in reporting order.

    A null in any ``required`` column is the first issue, 'missing_fields'. ``measures`` are further columns that come
    with the grade. Conditions and measures may use ``age_seconds``, which is negative for a time in the future.
    ``offenders`` gives, for the rules that have one, the SQL of the value that breaks it.
    """

    required: tuple[str, ...]
    issues: Mapping[str, str]
    warnings: Mapping[str, str]
    offenders: Mapping[str, str]
    measures: Mapping[str, str] = field(default_factory=dict)


def _invalid_hash_condition(column: str) -> str:
    """Not exactly 64 hex digits. Decoding the text is many times faster than matching a pattern."""
    return f"unhex({column}) IS NULL OR octet_length({column}) != 64"


# Null if it passes 64 bits, so that one absurd block cannot stop collection.
_SKIPPED_SLOTS = "try_subtract(try_subtract(slot, nvl(parent_slot, 0)), 1)"
_UTC_TEXT = "string(timestampadd(SECOND, unix_seconds(timestamp), TIMESTAMP_NTZ '1970-01-01 00:00:00'))"

# The protocols' limits and the plausible ranges. A null compares as the default shown, so it can break a second rule.
RULES: Mapping[ChainTable, Rules] = {
    BITCOIN_BLOCKS: Rules(
        required=tuple(
            name
            for name in BITCOIN_BLOCKS.columns
            if name not in ("collected_at", "source")
        ),
        issues={
            "bad_height": "block_height < 0",
            "bad_size": "nvl(size, 0) <= 0",
            "bad_weight": "nvl(weight, 0) <= 0",
            "bad_difficulty": "nvl(difficulty, 0) < 1",
            "future_timestamp": "age_seconds < -2 * 3600",
            "missing_timestamp": "timestamp IS NULL",
            "bad_block_hash": _invalid_hash_condition("block_hash"),
        },
        warnings={
            "large_size": "size > 4000000",
            "large_weight": "weight > 4000000",
            "no_transactions": "nvl(transaction_count, 0) < 1",
            "many_transactions": "transaction_count > 10000",
            "old_timestamp": "age_seconds > 8760 * 3600",
            "bad_merkle_root": _invalid_hash_condition("merkle_root"),
        },
        offenders={
            "bad_height": "block_height",
            **dict.fromkeys(["bad_size", "large_size"], "nvl(size, 0)"),
            **dict.fromkeys(["bad_weight", "large_weight"], "nvl(weight, 0)"),
            "bad_difficulty": "nvl(difficulty, 0)",
            **dict.fromkeys(
                ["no_transactions", "many_transactions"], "nvl(transaction_count, 0)"
            ),
            **dict.fromkeys(["future_timestamp", "old_timestamp"], _UTC_TEXT),
            "bad_block_hash": "left(nvl(block_hash, ''), 20) || '...'",
        },
        measures={"age_hours": "abs(age_seconds) / 3600"},
    ),
    BITCOIN_TRANSACTIONS: Rules(
        required=("tx_hash", "block_height", "fee", "input_count", "output_count"),
        issues={
            "negative_fee": "nvl(fee, -1) < 0",
            "negative_counts": "input_count < 0 OR output_count < 0",
            "no_outputs": "nvl(output_count, 0) = 0",
            "bad_tx_hash": _invalid_hash_condition("tx_hash"),
        },
        warnings={
            "zero_fee": "fee = 0",
            "no_inputs": "nvl(input_count, 0) = 0 AND output_count > 0",
        },
        offenders={
            "negative_fee": "nvl(fee, -1)",
            "negative_counts": "nvl(input_count, 0) || '/' || nvl(output_count, 0)",
        },
    ),
    SOLANA_BLOCKS: Rules(
        required=(
            "slot",
            "block_height",
            "block_hash",
            "timestamp",
            "parent_slot",
            "transaction_count",
        ),
        issues={
            "height_above_slot": "nvl(block_height, 0) > slot",
            "bad_parent_slot": "nvl(parent_slot, 0) >= slot",
            "future_timestamp": "age_seconds < -60",
            "negative_tx_count": "transaction_count < 0",
        },
        warnings={
            "many_skipped_slots": f"nvl({_SKIPPED_SLOTS} > 10, parent_slot < slot)",
            "many_transactions": "transaction_count > 50000",
        },
        offenders={
            "height_above_slot": "nvl(block_height, 0)",
            "bad_parent_slot": "nvl(parent_slot, 0)",
            "future_timestamp": _UTC_TEXT,
            **dict.fromkeys(
                ["negative_tx_count", "many_transactions"], "transaction_count"
            ),
            "many_skipped_slots": _SKIPPED_SLOTS,
        },
        measures={"skipped_slots": _SKIPPED_SLOTS, "age_seconds": "age_seconds"},
    ),
    SOLANA_TRANSACTIONS: Rules(
        required=("signature", "slot", "fee", "status"),
        issues={
            "negative_fee": "nvl(fee, -1) < 0",
            "bad_status": "nvl(status, '') NOT IN ('success', 'failed')",
        },
        warnings={
            "low_fee": "fee > 0 AND fee < 5000",
            "odd_signature_length": "length(nvl(signature, '')) NOT BETWEEN 80 AND 90",
        },
        offenders={
            **dict.fromkeys(["negative_fee", "low_fee"], "nvl(fee, -1)"),
            "bad_status": "nvl(status, '')",
            "odd_signature_length": "length(nvl(signature, ''))",
        },
        measures={"is_failed": "status <=> 'failed'"},
    ),
}

_LEVEL = """
    CASE WHEN issue_count > 2 THEN 'invalid'
         WHEN issue_count > 0 THEN 'low'
         WHEN warning_count > 0 THEN 'medium'
         ELSE 'high' END"""
_SCORE = f"greatest(0, 100 - {ISSUE_PENALTY} * issue_count - {WARNING_PENALTY} * warning_count) / 100"


def _violation_columns(severity: str, rules: Mapping[str, str]) -> dict[str, Column]:
    """How many of the rules a row breaks, and their codes as one text."""
    count = " + ".join(f"if({condition}, 1, 0)" for condition in rules.values())
    codes = ", ".join(
        f"if({condition}, '{code}', NULL)" for code, condition in rules.items()
    )
    return {
        f"{severity}_count": F.expr(count),
        f"{severity}_text": F.expr(f"concat_ws('{SEPARATOR}', {codes})"),
    }


def grade(rows: DataFrame, rules: Rules, as_of: datetime | Column) -> DataFrame:
    """The rows with `GRADE_COLUMNS`, the rules' measures, and the findings' counts and joined codes.

    ``as_of`` is the moment against which timeliness is judged; it may be a column.
    """
    nulls = " + ".join(f"int({name} IS NULL)" for name in rules.required)
    issues = {"missing_fields": f"{nulls} > 0", **rules.issues}
    checked = rows.withColumn(
        "age_seconds", elapsed_seconds("timestamp", as_timestamp_column(as_of))
    ).withColumns(
        _violation_columns("issue", issues)
        | _violation_columns("warning", rules.warnings)
    )
    columns = {
        "issues": f"if(issue_text = '', array(), split(issue_text, '{SEPARATOR}'))",
        "warnings": f"if(warning_text = '', array(), split(warning_text, '{SEPARATOR}'))",
        "is_valid": "issue_count = 0",
        "quality_level": _LEVEL,
        "quality_score": _SCORE,
        "completeness": f"({len(rules.required)} - ({nulls})) / {len(rules.required)}",
        **rules.measures,
    }
    return checked.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def _grade_tables(frames: ChainFrames, as_of: datetime | Column) -> ChainFrames:
    return {table: grade(rows, RULES[table], as_of) for table, rows in frames.items()}


def _source_columns(table: ChainTable) -> list[Column]:
    return [
        F.lit(table.source).alias("source"),
        F.lit(table.record_type).alias("record_type"),
    ]


def build_quality_log(
    frames: ChainFrames, as_of: datetime | Column, *carried: str
) -> DataFrame:
    """A quality log row, dated ``as_of``, for every record with an issue or a warning, and its ``carried`` columns."""
    return union_all(
        graded.filter("issue_count + warning_count > 0").select(
            as_timestamp_column(as_of).alias("detected_at"),
            *_source_columns(table),
            F.expr(f"string({table.record_id}) AS record_id"),
            "quality_level",
            "quality_score",
            "issue_count",
            "warning_count",
            F.expr("issue_text AS issues"),
            F.expr("warning_text AS warnings"),
            *carried,
        )
        for table, graded in _grade_tables(frames, as_of).items()
    )


def finding_details(frames: ChainFrames, as_of: datetime) -> DataFrame:
    """A row for every rule that a record breaks, with the offending ``value`` or the ``missing`` columns."""

    def details(table: ChainTable, graded: DataFrame) -> DataFrame:
        rules = RULES[table]
        nulls = ", ".join(
            f"if({name} IS NULL, '{name}', NULL)"
            for name in table.columns
            if name in rules.required
        )
        values = " ".join(
            f"WHEN '{code}' THEN string({value})"
            for code, value in rules.offenders.items()
        )
        broken = graded.filter("issue_count + warning_count > 0").selectExpr(
            "*", "explode(issues || warnings) AS rule"
        )
        return broken.select(
            *_source_columns(table),
            F.expr(f"string({table.record_id}) AS record_id"),
            F.when(F.col("rule").isin(*rules.warnings), "warning")
            .otherwise("issue")
            .alias("severity"),
            "rule",
            F.expr(
                f"if(rule = 'missing_fields', array_compact(array({nulls})), array()) AS missing"
            ),
            F.expr(f"CASE rule {values} END AS value"),
        )

    return union_all(
        details(table, graded) for table, graded in _grade_tables(frames, as_of).items()
    )


def summary(frames: ChainFrames, as_of: datetime) -> DataFrame:
    """For each table, even an empty one: records that are clean, that have only warnings, and that have issues."""
    counts = union_all(
        graded.agg(
            *_source_columns(table),
            F.expr("count(*) AS total"),
            F.expr("count_if(issue_count = 0 AND warning_count = 0) AS passed"),
            F.expr("count_if(issue_count = 0 AND warning_count > 0) AS with_warnings"),
            F.expr("count_if(issue_count > 0) AS failed"),
        )
        for table, graded in _grade_tables(frames, as_of).items()
    )
    return counts.withColumns(
        {
            "pass_rate": rounded_percent("passed", "total"),
            "fail_rate": rounded_percent("failed", "total"),
        }
    )


def daily_pass_rate(frames: ChainFrames, as_of: datetime) -> DataFrame:
    """The share of records without an issue, per day and chain. Records without a time form a null day."""
    verdicts = union_all(
        graded.select("timestamp", F.lit(table.source).alias("source"), "is_valid")
        for table, graded in _grade_tables(frames, as_of).items()
    )
    return (
        verdicts.groupBy(utc_date("timestamp").alias("day"), "source")
        .agg(
            F.expr("count_if(is_valid) AS passed"),
            F.expr("count_if(NOT is_valid) AS failed"),
        )
        .withColumn("pass_rate_percent", F.expr("100 * passed / (passed + failed)"))
    )
