"""Synthetic API responses for tests, built as rows of the response tables."""

from __future__ import annotations

import json
from collections.abc import Iterable

from ledgerlens.ingest import BITCOIN, ETHEREUM, SOLANA
from ledgerlens.plans.defaults import AS_OF
from tests.rows import hex_hash, signature

EPOCH = int(AS_OF.timestamp())
# Sentinel value that omits a field from the response.
MISSING = object()


def apply_overrides(defaults: dict, changes: dict) -> dict:
    return {
        name: value
        for name, value in (defaults | changes).items()
        if value is not MISSING
    }


def assign_response_ids(*cycles: Iterable[dict], first_cycle: int = 1) -> list[dict]:
    """Flatten consecutive cycles into rows, assigning each a cycle ID and a response ID."""
    return [
        {"cycle_id": cycle_id, "response_id": 1000 * cycle_id + index, **response}
        for cycle_id, cycle in enumerate(cycles, first_cycle)
        for index, response in enumerate(cycle)
    ]


def bitcoin_header(height: int, **changes: object) -> dict:
    header = {
        "id": hex_hash(height),
        "height": -1,
        "timestamp": EPOCH,
        "previousblockhash": hex_hash(height - 1),
        "merkle_root": hex_hash("root"),
        "difficulty": 7.9,
        "nonce": 3,
        "size": 1000,
        "weight": 4000,
        "tx_count": 2,
    }
    return {
        "kind": "block",
        "position": height,
        "key": hex_hash(height),
        "body": json.dumps(apply_overrides(header, changes)),
    }


def bitcoin_txids(height: int, names: Iterable[object]) -> dict:
    return {
        "kind": "txids",
        "position": height,
        "key": hex_hash(height),
        "body": json.dumps([*map(hex_hash, names)]),
    }


def bitcoin_transaction(name: object, **changes: object) -> dict:
    body = {
        "txid": hex_hash(name),
        "size": 200,
        "weight": 800,
        "fee": 900,
        "vin": [{"vout": 0}],
        "vout": [{}, {}],
    }
    return {
        "kind": "tx",
        "key": hex_hash(name),
        "body": json.dumps(apply_overrides(body, changes)),
    }


def bitcoin_cycle(
    height: int, names: Iterable[object] = "", **changes: object
) -> list[dict]:
    tip = {"kind": "tip", "body": str(height)}
    return [
        tip,
        bitcoin_header(height, **changes),
        bitcoin_txids(height, names),
        *map(bitcoin_transaction, names),
    ]


def rpc_response(kind: str, position: int | None = None, **fields: object) -> dict:
    return {
        "kind": kind,
        "position": position,
        "body": json.dumps({"jsonrpc": "2.0", **fields}),
    }


def solana_transaction(name: object, **meta: object) -> dict:
    return {
        "meta": apply_overrides({"fee": 5000, "err": None}, meta),
        "transaction": {"signatures": [signature(name), "next"]},
    }


def solana_block(slot: int, names: Iterable[object] = "", **changes: object) -> dict:
    block = {
        "blockHeight": slot - 10,
        "blockhash": hex_hash(slot),
        "blockTime": EPOCH,
        "parentSlot": slot - 1,
        "previousBlockhash": hex_hash(slot - 1),
        "transactions": [*map(solana_transaction, names)],
    }
    return rpc_response("block", slot, result=apply_overrides(block, changes))


def ethereum_transaction(block_number: int, name: object, **changes: object) -> dict:
    transaction = {
        "hash": f"0x{name}",
        "blockNumber": hex(block_number),
        "blockHash": hex_hash(block_number),
        "from": "0xAb",
        "to": "0xcD",
        "value": "0x10",
        "gas": "0x5208",
        "gasPrice": "0x3B9ACA00",
        "nonce": "0x0",
        "transactionIndex": "0x0",
    }
    return apply_overrides(transaction, changes)


def ethereum_block(
    position: int, names: Iterable[object] = "", **changes: object
) -> dict:
    block = {
        "number": hex(position),
        "hash": hex_hash(position),
        "timestamp": hex(EPOCH),
        "parentHash": hex_hash(position - 1),
        "miner": "0xEe",
        "difficulty": "0x0",
        "totalDifficulty": "0xc70d815d562d3cfa955",
        "size": "0x400",
        "gasLimit": "0x1c9c380",
        "gasUsed": "0x5208",
        "transactions": [ethereum_transaction(position, name) for name in names],
    }
    return rpc_response("block", position, result=apply_overrides(block, changes))


_MALFORMED_TRANSACTIONS = [ethereum_transaction(9, "a", value="0x")]
# Cycles that conflict on the same block positions, including invalid data, failed requests and duplicate responses.
CONFLICTING_CYCLES = {
    BITCOIN: [
        [
            *bitcoin_cycle(5, "ab"),
            bitcoin_transaction("a", fee=0),
            bitcoin_txids(5, "b"),
        ],
        [*bitcoin_cycle(5, "abc", size=0, timestamp=10**9), {"http_status": 502}],
        [bitcoin_header(6, nonce=8), *bitcoin_cycle(6, "d")],
    ],
    SOLANA: [
        [rpc_response("tip", result=20), solana_block(20, "ab")],
        [{"body": "<html>"}, solana_block(20, "abc", parentSlot=99, blockTime=10**9)],
        [solana_block(20), solana_block(21, "d")],
    ],
    ETHEREUM: [
        [
            rpc_response("tip", result="0x9"),
            ethereum_block(9, transactions=_MALFORMED_TRANSACTIONS),
        ],
        [ethereum_block(9, "b"), ethereum_block(10)],
        [ethereum_block(9, "cd"), ethereum_block(10, "e")],
    ],
}
