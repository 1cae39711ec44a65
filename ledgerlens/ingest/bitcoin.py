"""Bitcoin REST API ingestion. Each block has a header response, a txid list response and one per transaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.json_bodies import has_fields, parse_body
from ledgerlens.functions.times import is_epoch_second, truncate_to_second
from ledgerlens.ingest.chain import SELF_ORIGIN_COLUMNS, Chain, limit_array
from ledgerlens.sources.retractions import ORIGIN_COLUMNS
from ledgerlens.sources.tables import (
    BITCOIN_BLOCKS,
    BITCOIN_RESPONSES,
    BITCOIN_TRANSACTIONS,
)

# Payload schema for each kind of JSON response. Inputs and outputs are only counted.
PAYLOADS = {
    "block": "struct<id:string, timestamp:bigint, previousblockhash:string, merkle_root:string, "
    "difficulty:decimal(38,18), nonce:bigint, size:bigint, weight:bigint, tx_count:bigint>",
    "txids": "array<string>",
    "tx": "struct<txid:string, size:bigint, weight:bigint, fee:bigint, vin:array<struct<>>, vout:array<struct<>>>",
}
REQUIRED_IN_BLOCK = "id timestamp previousblockhash merkle_root difficulty nonce size weight tx_count".split()
REQUIRED_IN_TRANSACTION = "txid size weight vin vout".split()

_HAS_JSON_BODY = (
    "error IS NULL AND http_status < 400 AND kind IN ('block', 'txids', 'tx')"
)
_FAILURE_REASON = f"""CASE
    WHEN error IS NOT NULL THEN 'transport'
    WHEN http_status = 404 THEN NULL
    WHEN http_status IS NULL OR http_status >= 400 THEN 'http_status'
    WHEN body IS NULL OR ({_HAS_JSON_BODY} AND NOT (fits OR is_other_json)) THEN 'invalid_json'
END"""

_COMPLETE_BLOCK = f"(fits AND {has_fields('block', REQUIRED_IN_BLOCK)})"
_BLOCK_IN_RANGE = f"({is_epoch_second('block.timestamp')} AND try_cast(block.difficulty AS bigint) IS NOT NULL)"
_BLOCK = f"""struct(
    position AS block_height,
    block.id AS block_hash,
    timestamp_seconds(block.timestamp) AS timestamp,
    block.previousblockhash AS previous_block_hash,
    block.merkle_root,
    try_cast(block.difficulty AS bigint) AS difficulty,
    block.nonce,
    block.size,
    block.weight,
    block.tx_count AS transaction_count,
    {truncate_to_second("fetched_at")} AS collected_at,
    {SELF_ORIGIN_COLUMNS}
)"""

_COMPLETE_TRANSACTION = f"(fits AND {has_fields('tx', REQUIRED_IN_TRANSACTION)})"
_TRANSACTION = """struct(
    tx.txid AS tx_hash,
    tx.size,
    tx.weight,
    nvl(tx.fee, 0) AS fee,
    bigint(size(tx.vin)) AS input_count,
    bigint(size(tx.vout)) AS output_count
)"""
_BLOCK_COLUMNS = (
    *(name for name in BITCOIN_BLOCKS.columns if name != "source"),
    *ORIGIN_COLUMNS,
)
_TRANSACTION_COLUMNS = (
    "tx_hash",
    "size",
    "weight",
    "fee",
    "input_count",
    "output_count",
)
_REQUEST_KEY = ["cycle_id", "request"]


def _struct_type(columns: Sequence[str]) -> str:
    column_types = (
        BITCOIN_BLOCKS.types
        | BITCOIN_TRANSACTIONS.types
        | dict.fromkeys(ORIGIN_COLUMNS, "bigint")
    )
    return "struct<{}>".format(
        ",".join(f"{name}:{column_types[name]}" for name in columns)
    )


def _request_key_sql(kind: str, key: str, height: str = "NULL") -> str:
    """Return SQL for a response's request key. Only block headers include the height in the key."""
    return f"CAST(struct({kind}, {key}, {height}) AS struct<kind: string, key: string, height: bigint>) AS request"


def _first_valid_responses(decoded_df: DataFrame) -> DataFrame:
    """Deduplicate to the first valid response (``answer``) per cycle and ``request``, using partial aggregation.

    Headers, txid lists and transaction bodies share this aggregate, so Spark parses and shuffles them once. The
    result grows with the input and must never be broadcast.
    """
    valid_df = decoded_df.filter(
        "kind IN ('block', 'txids', 'tx') AND cycle_id IS NOT NULL AND key IS NOT NULL"
    ).filter("block IS NOT NULL OR listing IS NOT NULL OR tx IS NOT NULL")
    by_request = valid_df.groupBy(
        "cycle_id", F.expr(_request_key_sql("kind", "key", "block.block_height"))
    )
    first_response = F.expr(
        "min_by(struct(response_id, block, listing, tx), response_id) AS answer"
    )
    return by_request.agg(first_response).hint("merge")


class Bitcoin(Chain):
    responses = BITCOIN_RESPONSES
    blocks = BITCOIN_BLOCKS
    transactions = BITCOIN_TRANSACTIONS
    payloads = PAYLOADS
    contents = ("block", "listing", "tx")
    remembered = (
        "kind string",
        "key string",
        f"block {_struct_type(_BLOCK_COLUMNS)}",
        "listing array<string>",
        f"tx {_struct_type(_TRANSACTION_COLUMNS)}",
    )
    spans_responses = True

    def parse(self, responses_df: DataFrame, skim: bool = False) -> DataFrame:
        """Parse responses. HTTP 404 means not yet available; any other status >= 400 or invalid JSON is a failure."""
        typed_df = parse_body(
            responses_df,
            {} if skim else self.payloads,
            f"if({_HAS_JSON_BODY}, kind, NULL)",
            "fits",
        )
        parsed_df = parse_body(
            typed_df,
            {},
            f"if({_HAS_JSON_BODY} AND NOT fits, kind, NULL)",
            "is_other_json",
        )
        return parsed_df.selectExpr(
            "*", f"{_FAILURE_REASON} AS failure", "http_status <=> 404 AS absent"
        )

    def extract(self, parsed_df: DataFrame) -> DataFrame:
        """Extract and validate the payloads, taking the block height from the request.

        A missing fee defaults to 0; any other missing field invalidates its payload.
        """
        return parsed_df.selectExpr(
            "* EXCEPT (block, txids, tx)",
            f"if(position IS NOT NULL AND {_COMPLETE_BLOCK} AND {_BLOCK_IN_RANGE}, {_BLOCK}, NULL) AS block",
            "if(fits, txids, NULL) AS listing",
            f"if({_COMPLETE_TRANSACTION}, {_TRANSACTION}, NULL) AS tx",
            f"""CASE
                WHEN kind != 'block' THEN NULL
                WHEN NOT fits OR block IS NULL THEN 'bad_shape'
                WHEN NOT {_COMPLETE_BLOCK} THEN 'missing_field'
                WHEN NOT {_BLOCK_IN_RANGE} THEN 'bad_quantity'
            END AS fatal_flaw""",
            f"""CASE
                WHEN kind IN ('txids', 'tx') AND (NOT fits OR (txids IS NULL AND tx IS NULL)) THEN 'bad_shape'
                WHEN kind = 'tx' AND NOT {_COMPLETE_TRANSACTION} THEN 'missing_field'
                WHEN kind = 'block' AND position IS NULL THEN 'missing_field'
            END AS minor_flaw""",
        )

    def offers(self, decoded_df: DataFrame) -> DataFrame:
        """Join each header to its txid list (``listing``) from the same cycle, excluding unmatched headers."""
        deduplicated_df = _first_valid_responses(decoded_df)
        txids_key = _request_key_sql("'txids'", "request.key")
        headers_df = deduplicated_df.filter("answer.block IS NOT NULL").selectExpr(
            "cycle_id", txids_key, "answer.block"
        )
        txid_lists_df = deduplicated_df.filter("answer.listing IS NOT NULL").selectExpr(
            *_REQUEST_KEY, "answer.listing"
        )
        joined_df = headers_df.join(txid_lists_df, _REQUEST_KEY)
        return joined_df.selectExpr(
            "block.block_height AS position", "block.response_id", "block", "listing"
        )

    def transaction_rows(
        self, accepted_df: DataFrame, decoded_df: DataFrame, limit: int | None = None
    ) -> DataFrame:
        """Join each txid to its transaction body from the same cycle.

        Unmatched txids are skipped individually. Duplicate txids keep their lowest index.
        """
        block_columns = [
            "block_height",
            "block_hash",
            "timestamp",
            "collected_at",
            "response_id",
        ]
        blocks_df = accepted_df.selectExpr("block.*", "listing")
        txids_df = blocks_df.selectExpr(
            "cycle_id",
            *block_columns,
            f"posexplode({limit_array('listing', limit)}) AS (tx_index, id)",
        )
        tx_responses_df = _first_valid_responses(decoded_df).filter(
            "answer.tx IS NOT NULL"
        )
        bodies_df = tx_responses_df.selectExpr(
            *_REQUEST_KEY, "answer.response_id AS body_id", "answer.tx"
        )
        matched_df = txids_df.selectExpr("*", _request_key_sql("'tx'", "id")).join(
            bodies_df, _REQUEST_KEY
        )
        deduplicated_df = matched_df.groupBy(
            *_REQUEST_KEY, *block_columns, "body_id", "tx"
        ).agg(F.min("tx_index").alias("tx_index"))
        return deduplicated_df.selectExpr(
            "block_height",
            "tx_index",
            "tx.tx_hash",
            "block_hash",
            "tx.* EXCEPT (tx_hash)",
            "timestamp",
            "collected_at",
            *ORIGIN_COLUMNS,
        )

    def tips(self, responses_df: DataFrame) -> DataFrame:
        digits = F.regexp_extract("body", r"\A\s*([0-9]+)\s*\z", 1)
        return responses_df.select("cycle_id", digits.try_cast("bigint").alias("tip"))
