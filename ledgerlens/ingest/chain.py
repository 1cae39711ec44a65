"""Response processing steps shared by all chains."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.retractions import ORIGIN_COLUMNS
from ledgerlens.sources.tables import ChainTable, Table

SELF_ORIGIN_COLUMNS = "cycle_id, response_id, response_id AS body_id"


class Chain(ABC):
    """Base class for parsing a chain's responses into block and transaction rows.

    `decode` parses each body once. `accept` deduplicates by position, and `block_rows` and `transaction_rows`
    flatten the result. To add a chain, declare its tables and implement the abstract methods.
    """

    responses: Table
    blocks: ChainTable
    transactions: ChainTable
    # Columns from `extract` that downstream steps need.
    contents: tuple[str, ...] = ("block", "listing")
    # Names and types of the decoded columns that the loader persists for later batches.
    remembered: tuple[str, ...] = ()
    # Whether a block is assembled from multiple responses within a cycle.
    spans_responses = False
    # Whether a block's transactions can arrive in a separate response, identified by ``listed_position``.
    has_late_transactions = False

    @property
    def name(self) -> str:
        return self.blocks.source

    @abstractmethod
    def parse(self, responses_df: DataFrame, skim: bool = False) -> DataFrame:
        """Add the typed payloads, a ``failure`` reason, and an ``absent`` flag for unavailable resources.

        With ``skim``, only validate that the payloads are JSON, without extracting them.
        """

    @abstractmethod
    def extract(self, parsed_df: DataFrame) -> DataFrame:
        """Add the `contents` columns (null where unavailable) and any ``fatal_flaw`` or ``minor_flaw`` error.

        ``block`` is a struct of the block table's columns plus `ORIGIN_COLUMNS`. ``listing`` holds or references the
        block's transactions.
        """

    @abstractmethod
    def transaction_rows(
        self, accepted_df: DataFrame, decoded_df: DataFrame, limit: int | None = None
    ) -> DataFrame:
        """Return the transactions of the blocks accepted from ``decoded_df``, including `ORIGIN_COLUMNS`.

        If ``limit`` is set, only the first ``limit`` transactions of each block are considered.
        """

    @abstractmethod
    def tips(self, responses_df: DataFrame) -> DataFrame:
        """Return each response's ``cycle_id`` and reported chain ``tip``, which may be null."""

    def outcomes(self, responses_df: DataFrame) -> DataFrame:
        """Add an ``outcome`` column: 'error', 'absent' (not yet available) or 'ok', in order of precedence."""
        outcome_sql = "CASE WHEN failure IS NOT NULL THEN 'error' WHEN absent THEN 'absent' ELSE 'ok' END AS outcome"
        return self.parse(responses_df, skim=True).selectExpr(
            *self.responses.columns, outcome_sql
        )

    def decode(self, responses_df: DataFrame) -> DataFrame:
        """Decode responses, adding the `contents` columns, any quarantine ``reason`` and a ``fails_cycle`` flag.

        Only quarantined responses retain their body; the rest keep just ``body_bytes``. Failures and fatal validation
        errors fail the cycle, except in single-transaction responses, which are skipped.
        """
        fatal_reason_sql = "coalesce(failure, if(absent, NULL, fatal_flaw))"
        validated_df = self.extract(self.parse(responses_df)).selectExpr(
            *self.responses.columns,
            *self.contents,
            "octet_length(body) AS body_bytes",
            f"coalesce({fatal_reason_sql}, if(absent, NULL, minor_flaw)) AS reason",
            f"kind != 'tx' AND {fatal_reason_sql} IS NOT NULL AS fails_cycle",
        )
        return validated_df.withColumn("body", F.expr("if(reason IS NULL, NULL, body)"))

    def offers(self, decoded_df: DataFrame) -> DataFrame:
        """Return one candidate per valid block response: ``position``, ``response_id``, ``block`` and ``listing``."""
        valid_df = decoded_df.filter("kind = 'block' AND block IS NOT NULL")
        return valid_df.selectExpr(
            f"block.{self.blocks.position} AS position",
            "response_id",
            "block",
            "listing",
        )

    def accept(self, decoded_df: DataFrame) -> DataFrame:
        """Deduplicate by ``position``, keeping the earliest ``block``, earliest ``listing`` and its ``listing_id``.

        Partial aggregation keeps one candidate per position in each task before the shuffle, so repeatedly fetched
        positions do not cause skew.
        """
        return (
            self.offers(decoded_df)
            .groupBy("position")
            .agg(
                F.expr("min_by(block, response_id) AS block"),
                F.expr(
                    "min_by(listing, if(listing IS NULL, NULL, response_id)) AS listing"
                ),
                F.expr("min(if(listing IS NULL, NULL, response_id)) AS listing_id"),
            )
        )

    def block_rows(self, accepted_df: DataFrame) -> DataFrame:
        """Flatten the accepted blocks, including `ORIGIN_COLUMNS`."""
        return accepted_df.select("block.*")

    def normalize_blocks(self, responses_df: DataFrame) -> DataFrame:
        """Return typed block rows, deduplicated by position."""
        return self.block_rows(
            self.accept(self.decode(responses_df.filter("kind != 'tx'")))
        ).drop(*ORIGIN_COLUMNS)

    def normalize_transactions(
        self, responses_df: DataFrame, limit: int | None = None
    ) -> DataFrame:
        """Return typed transaction rows. Skipped transactions still count toward the per-block ``limit``."""
        decoded_df = self.decode(responses_df)
        return self.transaction_rows(self.accept(decoded_df), decoded_df, limit).drop(
            *ORIGIN_COLUMNS
        )


def limit_array(array_expr: str, limit: int | None) -> str:
    """Return SQL for an array's first ``limit`` elements, or the whole array if ``limit`` is None."""
    return array_expr if limit is None else f"slice({array_expr}, 1, {limit})"
