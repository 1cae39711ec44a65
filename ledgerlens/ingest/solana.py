"""Extract Solana blocks and transactions from RPC responses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.functions.times import is_epoch_second, truncate_to_second
from ledgerlens.ingest.chain import SELF_ORIGIN_COLUMNS, limit_array
from ledgerlens.ingest.rpc import RpcChain, parse_rpc_results
from ledgerlens.sources.retractions import ORIGIN_COLUMNS
from ledgerlens.sources.tables import (
    SOLANA_BLOCKS,
    SOLANA_RESPONSES,
    SOLANA_TRANSACTIONS,
)

_HAS_TIME = f"result.blockTime != 0 AND {is_epoch_second('result.blockTime')}"
_BLOCK = f"""struct(
    position AS slot,
    nvl(result.blockHeight, 0) AS block_height,
    nvl(result.blockhash, '') AS block_hash,
    timestamp_seconds(if({_HAS_TIME}, result.blockTime, unix_seconds(fetched_at))) AS timestamp,
    nvl(result.parentSlot, 0) AS parent_slot,
    nvl(result.previousBlockhash, '') AS previous_block_hash,
    nvl(bigint(array_size(result.transactions)), 0) AS transaction_count,
    {truncate_to_second("fetched_at")} AS collected_at,
    {SELF_ORIGIN_COLUMNS}
)"""


class Solana(RpcChain):
    """Solana decoder. Nodes return an RPC error for a skipped slot, so it counts as an absent block, not a failure."""

    responses = SOLANA_RESPONSES
    blocks = SOLANA_BLOCKS
    transactions = SOLANA_TRANSACTIONS
    block_type = (
        "struct<blockHeight:bigint, blockhash:string, blockTime:bigint, parentSlot:bigint, previousBlockhash:string, "
        "transactions:array<struct<meta:struct<fee:bigint, err:string>, transaction:struct<signatures:array<string>>>>>"
    )
    hash_member = "blockhash"
    error_member_fails = False

    def extract(self, parsed: DataFrame) -> DataFrame:
        """Extract blocks, defaulting missing numbers to 0, hashes to '' and block times to the fetch time."""
        return self.with_shape(parsed).selectExpr(
            "*",
            f"if(position IS NOT NULL AND error IS NULL AND is_block, {_BLOCK}, NULL) AS block",
            "nvl(result.transactions, array()) AS listing",
            "string(NULL) AS fatal_flaw",
            """CASE
                WHEN kind != 'block' THEN NULL
                WHEN NOT is_block THEN 'bad_shape'
                WHEN position IS NULL THEN 'missing_field'
                WHEN exists(result.transactions, tx -> tx.meta IS NULL) THEN 'bad_transaction'
            END AS minor_flaw""",
        )

    def transaction_rows(
        self, accepted: DataFrame, decoded: DataFrame, limit: int | None = None
    ) -> DataFrame:
        """Return one row per transaction, skipping those without ``meta`` because their fee and status are unknown."""
        exploded = accepted.selectExpr(
            "block", f"posexplode({limit_array('listing', limit)}) AS (tx_index, tx)"
        )
        return exploded.filter("tx.meta IS NOT NULL").selectExpr(
            "block.slot",
            "tx_index",
            "nvl(get(tx.transaction.signatures, 0), '') AS signature",
            "block.block_hash",
            "nvl(tx.meta.fee, 0) AS fee",
            "if(tx.meta.err IS NULL, 'success', 'failed') AS status",
            "block.timestamp",
            "block.collected_at",
            *(f"block.{name}" for name in ORIGIN_COLUMNS),
        )

    def tips(self, responses: DataFrame) -> DataFrame:
        return parse_rpc_results(responses, "bigint").toDF("cycle_id", "tip")
