"""Ethereum block and transaction ingestion. All numeric fields arrive as hex strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import with_pushdown_barrier
from ledgerlens.functions.hexadecimal import are_quantities, to_bigint, to_decimal_text
from ledgerlens.functions.json_bodies import has_fields
from ledgerlens.functions.times import is_epoch_second, truncate_to_second
from ledgerlens.ingest.chain import SELF_ORIGIN_COLUMNS, limit_array
from ledgerlens.ingest.rpc import RpcChain, parse_rpc_results
from ledgerlens.sources.retractions import ORIGIN_COLUMNS
from ledgerlens.sources.tables import (
    ETHEREUM_BLOCKS,
    ETHEREUM_RESPONSES,
    ETHEREUM_TRANSACTIONS,
)

# Required fields: pass-through values, numbers that must fit in 64 bits, and arbitrary-precision amounts.
BLOCK_FIELDS = ("hash", "parentHash", "miner", "transactions")
BLOCK_NUMBERS = ("number", "timestamp", "difficulty", "size", "gasLimit", "gasUsed")
TRANSACTION_FIELDS = ("hash", "blockHash", "from")
TRANSACTION_NUMBERS = ("blockNumber", "gas", "nonce", "transactionIndex")
TRANSACTION_AMOUNTS = ("value", "gasPrice")

_TOTAL_DIFFICULTY = "nvl(result.totalDifficulty, '0x0')"
_EPOCH_SECOND = to_bigint("result.timestamp")
_HEADER_ERROR = f"""CASE
    WHEN NOT is_block THEN 'bad_shape'
    WHEN NOT {has_fields("result", BLOCK_FIELDS + BLOCK_NUMBERS)} THEN 'missing_field'
    WHEN NOT {are_quantities([f"result.{name}" for name in BLOCK_NUMBERS], [_TOTAL_DIFFICULTY])} THEN 'bad_quantity'
    WHEN NOT {is_epoch_second(_EPOCH_SECOND)} THEN 'bad_quantity'
END"""
_ALL_TRANSACTIONS_VALID = f"""forall(result.transactions, tx ->
    {has_fields("tx", TRANSACTION_FIELDS)}
    AND {are_quantities([f"tx.{name}" for name in TRANSACTION_NUMBERS], [f"tx.{name}" for name in TRANSACTION_AMOUNTS])}
)"""
_BLOCK = f"""struct(
    {to_bigint("result.number")} AS block_number,
    result.hash AS block_hash,
    timestamp_seconds({_EPOCH_SECOND}) AS timestamp,
    result.parentHash AS parent_hash,
    result.miner,
    {to_bigint("result.difficulty")} AS difficulty,
    {_TOTAL_DIFFICULTY} AS total_difficulty,
    {to_bigint("result.size")} AS size,
    {to_bigint("result.gasLimit")} AS gas_limit,
    {to_bigint("result.gasUsed")} AS gas_used,
    bigint(size(result.transactions)) AS transaction_count,
    {truncate_to_second("fetched_at")} AS collected_at,
    {SELF_ORIGIN_COLUMNS}
)"""


class Ethereum(RpcChain):
    """Ethereum JSON-RPC parser. An RPC error is a failure; a null result means the block is not yet available."""

    responses = ETHEREUM_RESPONSES
    blocks = ETHEREUM_BLOCKS
    transactions = ETHEREUM_TRANSACTIONS
    block_type = (
        "struct<number:string, hash:string, timestamp:string, parentHash:string, miner:string, difficulty:string, "
        "totalDifficulty:string, size:string, gasLimit:string, gasUsed:string, "
        "transactions:array<struct<hash:string, blockNumber:string, blockHash:string, `from`:string, `to`:string, "
        "value:string, gas:string, gasPrice:string, nonce:string, transactionIndex:string>>>"
    )
    hash_member = "hash"
    error_member_fails = True
    contents = ("block", "listing", "listed_position")
    remembered = ("listed_position bigint",)
    has_late_transactions = True

    def extract(self, parsed_df: DataFrame) -> DataFrame:
        """Extract and validate blocks and their transactions.

        One invalid transaction rejects all transactions in its response, but not the block. They may then come from
        a later response, so ``listing`` includes its own copy of the block.
        """
        headers_df = with_pushdown_barrier(
            self.with_shape(parsed_df), header_flaw=_HEADER_ERROR
        ).selectExpr(
            "*",
            f"if(failure IS NULL AND header_flaw IS NULL, {_BLOCK}, NULL) AS block",
            f"{_ALL_TRANSACTIONS_VALID} AS all_sound",
        )
        return headers_df.selectExpr(
            "*",
            "if(all_sound, struct(block, result.transactions), NULL) AS listing",
            "if(kind = 'block' AND all_sound, block.block_number, NULL) AS listed_position",
            "if(kind = 'block', coalesce(header_flaw, if(all_sound, NULL, 'bad_transaction')), NULL) AS fatal_flaw",
            "string(NULL) AS minor_flaw",
        )

    def block_rows(self, accepted_df: DataFrame) -> DataFrame:
        return (
            super()
            .block_rows(accepted_df)
            .withColumn("total_difficulty", F.expr(to_decimal_text("total_difficulty")))
        )

    def transaction_rows(
        self, accepted_df: DataFrame, decoded_df: DataFrame, limit: int | None = None
    ) -> DataFrame:
        """Flatten transactions, with amounts as exact decimal strings. ``to_address`` is '' for contract creations."""
        # Unpack the listing in a separate step, otherwise every transaction row would hold a full copy of it.
        transactions_df = accepted_df.selectExpr("inline(array(listing))").selectExpr(
            "block", f"inline({limit_array('transactions', limit)})"
        )
        return transactions_df.selectExpr(
            "hash AS tx_hash",
            f"{to_bigint('blockNumber')} AS block_number",
            "blockHash AS block_hash",
            "`from` AS from_address",
            "nvl(`to`, '') AS to_address",
            f"{to_decimal_text('value')} AS value",
            f"{to_bigint('gas')} AS gas",
            f"{to_decimal_text('gasPrice')} AS gas_price",
            f"{to_bigint('nonce')} AS nonce",
            f"{to_bigint('transactionIndex')} AS transaction_index",
            "block.timestamp",
            "block.collected_at",
            *(f"block.{name}" for name in ORIGIN_COLUMNS),
        )

    def tips(self, responses_df: DataFrame) -> DataFrame:
        valid_df = parse_rpc_results(responses_df, "string").filter(
            are_quantities(["result"])
        )
        return valid_df.selectExpr("cycle_id", f"{to_bigint('result')} AS tip")
