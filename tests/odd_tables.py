"""Small edge-case datasets for all twelve tables: nulls, duplicates, conflicts, boundary values and malformed bodies.

All data is synthetic and deliberately includes invalid records. Generation is deterministic for a given seed.
"""

from __future__ import annotations

import json
from datetime import datetime
from random import Random

from ledgerlens.functions.times import DAY, HOUR
from ledgerlens.sources import tables
from ledgerlens.sources.tables import Table
from tests import responses
from tests.responses import EPOCH, MISSING
from tests.rows import time_after_now, hex_hash, signature

EDGE_CASE_STRINGS = [
    "",
    " ",
    "é𝄞" * 32,
    "￿",
    'say "no"\n',
    hex_hash(1).upper(),
    hex_hash(1) + "\n",
    "f" * 63,
    "x" * 300,
]
EDGE_CASE_NUMBERS = [
    None,
    -7,
    -1,
    0,
    4999,
    10_000,
    10_001,
    50_001,
    4_000_000,
    4_000_001,
    2**40,
]
EDGE_CASE_QUANTITIES = [
    None,
    MISSING,
    "",
    "0x",
    "0xg1",
    "12",
    "0X1",
    "0x1\n",
    "0x00fF",
    hex(2**63),
    hex(2**256 - 1),
]
EDGE_CASE_BODIES = [
    None,
    "",
    "<html>502</html>",
    "null",
    "[]",
    "{}",
    "7",
    '"text"',
    "{} {}",
    "{'result': 1}",
]
EDGE_CASE_RPC_REPLIES = [
    {"result": None},
    {"error": {"code": -32007}},
    {"result": {}},
    {"result": 5},
    {"result": {"other": 1}},
]

_THRESHOLDS = [
    -8760 * HOUR,
    -30 * DAY,
    -DAY,
    -HOUR,
    -600,
    -300,
    -60,
    0,
    60,
    2 * HOUR,
    2 * DAY,
]
_MIN_BLOCK_HEIGHT = 824_970


def generate_edge_case_tables(seed: int = 7) -> dict[Table, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    null_position_rows = responses.assign_response_ids(
        [row | {"position": None} for row in responses.bitcoin_cycle(1)], first_cycle=0
    )
    rows_by_table = {
        tables.BITCOIN_BLOCKS: [generator.bitcoin_block() for _ in range(150)],
        tables.BITCOIN_TRANSACTIONS: [
            generator.bitcoin_transaction() for _ in range(300)
        ],
        tables.SOLANA_BLOCKS: [generator.solana_block() for _ in range(150)],
        tables.SOLANA_TRANSACTIONS: [
            generator.solana_transaction() for _ in range(300)
        ],
        tables.ETHEREUM_BLOCKS: [generator.ethereum_block() for _ in range(80)],
        tables.ETHEREUM_TRANSACTIONS: [
            generator.ethereum_transaction() for _ in range(80)
        ],
        tables.COLLECTION_METRICS: [generator.metric() for _ in range(300)],
        tables.COLLECTION_STATE: [generator.state(seq) for seq in range(120)],
        tables.DATA_QUALITY: [generator.finding() for _ in range(200)],
        tables.BITCOIN_RESPONSES: generator.landed(
            [generator.bitcoin_cycle() for _ in range(70)]
        )
        + null_position_rows,
        tables.SOLANA_RESPONSES: generator.landed(
            [generator.solana_cycle() for _ in range(70)]
        ),
        tables.ETHEREUM_RESPONSES: generator.landed(
            [generator.ethereum_cycle() for _ in range(70)]
        ),
    }
    return {
        table: rows + generator.sample(rows, 15) + rows[:1] * 10
        for table, rows in rows_by_table.items()
    }


class _EdgeCaseGenerator(Random):
    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.12
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def position(self) -> int:
        """Return a skewed block position: about a third of rows share one hot key, and a few are outliers."""
        default = self.mostly(
            _MIN_BLOCK_HEIGHT + self.randrange(60), [-3, 0, 700_000, 800_000], 0.04
        )
        return self.mostly(default, [_MIN_BLOCK_HEIGHT + 20], 0.33)

    def time(self) -> datetime:
        return time_after_now(
            self.mostly(
                -self.randrange(1500),
                [self.choice(_THRESHOLDS) + self.randint(-1, 1)],
                0.4,
            )
        )

    def number(self, upper_bound: int) -> int | None:
        return self.mostly(self.randrange(1, upper_bound), EDGE_CASE_NUMBERS)

    def hash_of(self, name: object, *extra_edge_cases: None) -> str | None:
        return self.mostly(
            hex_hash(name),
            [
                *EDGE_CASE_STRINGS,
                *extra_edge_cases * 3,
                *[hex_hash(f"rival {name}")] * 6,
            ],
        )

    def record(self, position: int, nullable: bool = True) -> dict:
        block_hash = (
            self.hash_of(position, None) if nullable else self.hash_of(position)
        )
        return {
            "block_hash": block_hash,
            "timestamp": self.time(),
            "collected_at": time_after_now(self.choice(_THRESHOLDS)),
        }

    def bitcoin_block(self) -> dict:
        height = self.position()
        return self.record(height) | {
            "block_height": height,
            "timestamp": self.mostly(self.time(), [None]),
            "previous_block_hash": self.hash_of(height - 1, None),
            "merkle_root": self.hash_of(-height, None),
            "difficulty": self.mostly(2**62 + height, EDGE_CASE_NUMBERS),
            "nonce": self.number(9),
            "size": self.number(2_000_000),
            "weight": self.number(4_000_000),
            "transaction_count": self.number(self.choice([4, 200])),
        }

    def bitcoin_transaction(self) -> dict:
        height = self.position()
        return self.record(height) | {
            "tx_hash": self.hash_of(self.randrange(25)),
            "block_height": height,
            "timestamp": self.mostly(self.time(), [None]),
            **{name: self.number(900) for name in ("size", "weight", "fee")},
            **{name: self.number(4) for name in ("input_count", "output_count")},
        }

    def solana_block(self) -> dict:
        slot = self.position()
        parent = self.mostly(
            slot - 1,
            [None, 0, slot, slot + 1, slot - 2, slot - 6, slot - 11, slot - 12],
            0.3,
        )
        return self.record(slot) | {
            "slot": slot,
            "block_height": self.mostly(slot - 5, [None, 0, slot, slot + 1]),
            "parent_slot": parent,
            "previous_block_hash": self.hash_of(parent, None),
            "transaction_count": self.number(5),
        }

    def solana_transaction(self) -> dict:
        slot = self.position()
        return self.record(slot) | {
            "signature": self.mostly(
                signature(self.randrange(70)),
                [*EDGE_CASE_STRINGS, "𝄞" * 80, "s" * 79, "s" * 91],
            ),
            "slot": slot,
            "fee": self.mostly(5000 + self.randrange(3), EDGE_CASE_NUMBERS, 0.3),
            "status": self.mostly(
                self.choice(["success", "failed"]), [None, "", "Success", "failed "]
            ),
        }

    def ethereum_block(self) -> dict:
        block_number = self.position()
        return self.record(block_number, nullable=False) | {
            "block_number": block_number,
            "parent_hash": self.hash_of(block_number - 1),
            "gas_limit": self.choice([0, 30]),
            "gas_used": self.randrange(40),
            "transaction_count": self.randrange(3),
        }

    def ethereum_transaction(self) -> dict:
        block_number = self.position()
        amount = str(self.randrange(10 ** self.choice([3, 22, 23, 44, 78])))
        return self.record(block_number, nullable=False) | {
            "tx_hash": self.hash_of(self.randrange(3)),
            "block_number": block_number,
            "from_address": self.mostly(
                f"0xa{self.randrange(90)}", ["", " 0xa1", "0xA1", "0xÉ"]
            ),
            "to_address": self.mostly(
                f"0xa{self.randrange(90)}", ["", "0xA1", "0xa1", "0xé"], 0.4
            ),
            "value": self.mostly(
                amount, ["", "-1", "1e3", "007", "١٢", "1\n", "9" * 22, "9" * 100], 0.25
            ),
        }

    def source(self) -> str:
        return self.mostly(
            self.choice(["bitcoin", "solana"]), ["", "Bitcoin", "ethereum"]
        )

    def metric(self) -> dict:
        return {
            "metric_time": self.time(),
            "source": self.source(),
            "records_collected": self.choice([0, 0, 26, 51]),
            "collection_duration_ms": self.mostly(
                self.randrange(200, 300), [0, 1000, 1001, 30_000]
            ),
            "error_count": self.mostly(0, [1], 0.3),
            "error_message": self.choice(["", "timeout", "é", "￿", "𝄞"]),
        }

    def state(self, seq: int) -> dict:
        return {
            "id": self.mostly(self.randrange(40), [1], 0.33),
            "seq": seq,
            "is_running": self.random() < 0.6,
            "started_at": self.mostly(self.time(), [None]),
            "stopped_at": self.mostly(self.time(), [None]),
            "total_records": self.mostly(self.randrange(20_000), [-1, 0]),
            "total_size_bytes": self.choice(
                [0, 1023, 1024, 5 * 1024**3 - 1, 5 * 1024**3]
            ),
            "updated_at": time_after_now(self.randrange(3)),
        }

    def finding(self) -> dict:
        issues = [
            "bad_size",
            "bad_size: 0",
            "Bad_size",
            " bad_size",
            ": detail",
            "old: a;b: é",
            "",
        ]
        return {
            "detected_at": self.time(),
            "source": self.source(),
            "record_type": self.choice(["block", "transaction"]),
            "record_id": self.hash_of(self.randrange(9)),
            "quality_level": self.choice(["low", "medium", "invalid"]),
            "quality_score": self.choice(
                [0.0, 0.6000000000000001, 0.75, 0.949999988079071]
            ),
            "issue_count": self.randrange(3),
            "warning_count": self.randrange(3),
            "issues": "; ".join(self.choices(issues, k=self.randrange(3))),
        }

    def members(self, edge_cases: list, *field_names: str) -> dict:
        """Return edge-case overrides for a small random subset of the given fields."""
        return {
            name: self.choice(edge_cases)
            for name in field_names
            if self.random() < 0.03
        }

    def epoch(self) -> int:
        return EPOCH + self.choice(_THRESHOLDS)

    def bitcoin_cycle(self) -> list[dict]:
        height = self.position()
        tx_names = self.choices(range(40), k=self.choice([0, 3, 30]))
        missing_values = [None, MISSING]
        header = {
            "timestamp": self.epoch(),
            "difficulty": self.choice([0.9, -1.5, 8.1e13, 2**53 + 1]),
        }
        header |= self.members(
            missing_values, "id", "timestamp", "merkle_root"
        ) | self.members([None, -1], "size", "tx_count")
        transactions = [
            responses.bitcoin_transaction(
                name, **self.members(missing_values, "txid", "fee", "vin")
            )
            for name in tx_names
        ]
        tip = {
            "kind": "tip",
            "body": self.choice(
                [f" {height + 9}\n", "-1", "٩٩٩٩٩٩", str(2**63), "1e9"]
            ),
        }
        return [
            tip,
            responses.bitcoin_header(height, **header),
            responses.bitcoin_txids(height, tx_names),
            *transactions,
        ]

    def solana_cycle(self) -> list[dict]:
        slot = self.position()
        malformed_transactions = [
            None,
            {},
            {"meta": None},
            {"meta": {}},
            {"meta": {}, "transaction": {"signatures": [None]}},
        ]
        errors = [MISSING, {"Custom": [1]}, {}, "", 0, False]
        transactions = [
            self.mostly(
                responses.solana_transaction(name, err=self.mostly(None, errors, 0.4)),
                malformed_transactions,
            )
            for name in self.choices(range(70), k=self.choice([0, 3, 55]))
        ]
        block = {
            "transactions": transactions,
            "blockTime": self.mostly(self.epoch(), [0, None, MISSING]),
        }
        block |= self.members(
            [None, MISSING], "blockHeight", "blockhash", "parentSlot", "transactions"
        )
        tip = responses.rpc_response("tip", result=self.choice([slot + 9, None, 2**63]))
        return [tip, self.reply(responses.solana_block(slot, **block))]

    def ethereum_cycle(self) -> list[dict]:
        block_number = abs(self.position())
        transactions = []
        for name in range(self.randrange(4)):
            changes = {
                "value": hex(self.getrandbits(self.choice([8, 64, 65, 256]))),
                "to": self.choice([None, "0xA"]),
            }
            changes |= self.members(
                EDGE_CASE_QUANTITIES, "value", "gas", "gasPrice", "nonce", "from"
            )
            transactions.append(
                responses.ethereum_transaction(block_number, name, **changes)
            )
        block = {"transactions": transactions, "timestamp": hex(self.epoch())}
        block |= self.members(
            EDGE_CASE_QUANTITIES,
            "difficulty",
            "totalDifficulty",
            "size",
            "gasUsed",
            "miner",
        )
        tip = responses.rpc_response(
            "tip",
            result=self.choice(
                [hex(block_number + 9), None, "0x", hex(2**63), "999999"]
            ),
        )
        return [tip, self.reply(responses.ethereum_block(block_number, **block))]

    def reply(self, response: dict) -> dict:
        return self.mostly(
            response,
            [response | {"body": json.dumps(reply)} for reply in EDGE_CASE_RPC_REPLIES],
        )

    def landed(self, cycles: list[list[dict]]) -> list[dict]:
        """Flatten the cycles into response rows with IDs and timings, injecting faults into a random subset."""
        rows = []
        for response in responses.assign_response_ids(*cycles):
            body = response["body"]
            faults = [
                {"error": "timeout", "http_status": None, "body": None},
                {"error": ""},
                {"http_status": self.choice([None, 399, 404, 429, 502])},
                {"position": None},
                {"key": None},
                {"kind": response["kind"].upper()},
                {"body": self.choice(EDGE_CASE_BODIES)},
                {
                    "body": self.choice(
                        [body[:-1], body[: len(body) // 2], f"{body}}}", f"\n{body}\n"]
                    )
                },
            ]
            timing = {
                "fetched_at": time_after_now(self.randrange(-90_000, 90_000) / 1000),
                "duration_ms": self.randrange(900),
            }
            rows.append(response | timing | self.mostly({}, faults))
        return rows
