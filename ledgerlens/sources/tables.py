"""Schema and storage layout definitions for every table. Nothing is inferred from files."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Self


@dataclass(frozen=True, kw_only=True)
class Table:
    """The definition of a table in a store.

    ``time_column`` determines a row's month partition; without it the table is not partitioned by month. Rows are
    sorted by ``sort_key`` within each file. A table with a ``key`` is an upsert table: for each key, the row with the
    highest ``version`` is kept. ``source`` is the default value of the ``source`` column. ``split_by`` lists additional
    partition columns. Nested types in ``schema`` must be written without spaces.
    """

    name: str
    schema: str
    sort_key: tuple[str, ...]
    time_column: str | None = None
    source: str | None = None
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    split_by: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def extended(self, fields: str) -> Self:
        """Return a copy of the table definition with any missing ``fields`` appended to its schema.

        Readers using the original definition do not see the new columns, which are null in rows written without them.
        """
        types = (
            self.types
            | dict(field.split() for field in fields.split(", "))
            | self.types
        )
        return replace(
            self, schema=", ".join(f"{name} {dtype}" for name, dtype in types.items())
        )


@dataclass(frozen=True, kw_only=True)
class ChainTable(Table):
    """A block or transaction table for one chain, mapping concepts common to all chains to its column names.

    ``position`` is the block's height, slot or number, and ``hash_column`` is the record's own hash or signature.
    """

    position: str
    hash_column: str
    record_type: str = "transaction"
    time_column: str = "timestamp"

    @property
    def record_id(self) -> str:
        """The column that identifies a record in findings."""
        return self.position if self.record_type == "block" else self.hash_column


@dataclass(frozen=True, kw_only=True)
class BlockTable(ChainTable):
    """A block table. ``parent_position`` (a SQL expression) and ``parent_hash`` (a column) identify the parent."""

    parent_position: str
    parent_hash: str = "previous_block_hash"
    hash_column: str = "block_hash"
    record_type: str = "block"


BITCOIN_BLOCKS = BlockTable(
    name="bitcoin_blocks",
    schema="block_height bigint, block_hash string, timestamp timestamp, previous_block_hash string, "
    "merkle_root string, difficulty bigint, nonce bigint, size bigint, weight bigint, transaction_count bigint, "
    "collected_at timestamp, source string",
    sort_key=("timestamp", "block_height"),
    source="bitcoin",
    position="block_height",
    parent_position="try_subtract(block_height, 1)",
)
BITCOIN_TRANSACTIONS = ChainTable(
    name="bitcoin_transactions",
    schema="tx_hash string, block_height bigint, block_hash string, size bigint, weight bigint, fee bigint, "
    "input_count bigint, output_count bigint, timestamp timestamp, collected_at timestamp, source string",
    sort_key=("timestamp", "block_height"),
    source="bitcoin",
    position="block_height",
    hash_column="tx_hash",
)
SOLANA_BLOCKS = BlockTable(
    name="solana_blocks",
    schema="slot bigint, block_height bigint, block_hash string, timestamp timestamp, parent_slot bigint, "
    "previous_block_hash string, transaction_count bigint, collected_at timestamp, source string",
    sort_key=("timestamp", "slot"),
    source="solana",
    position="slot",
    parent_position="parent_slot",
)
SOLANA_TRANSACTIONS = ChainTable(
    name="solana_transactions",
    schema="signature string, slot bigint, block_hash string, fee bigint, status string, timestamp timestamp, "
    "collected_at timestamp, source string",
    sort_key=("timestamp", "slot"),
    source="solana",
    position="slot",
    hash_column="signature",
)
ETHEREUM_BLOCKS = BlockTable(
    name="ethereum_blocks",
    schema="block_number bigint, block_hash string, timestamp timestamp, parent_hash string, miner string, "
    "difficulty bigint, total_difficulty string, size bigint, gas_limit bigint, gas_used bigint, "
    "transaction_count bigint, collected_at timestamp, source string",
    sort_key=("timestamp", "block_number"),
    source="ethereum",
    position="block_number",
    parent_position="try_subtract(block_number, 1)",
    parent_hash="parent_hash",
)
ETHEREUM_TRANSACTIONS = ChainTable(
    name="ethereum_transactions",
    schema="tx_hash string, block_number bigint, block_hash string, from_address string, to_address string, "
    "value string, gas bigint, gas_price string, nonce bigint, transaction_index bigint, timestamp timestamp, "
    "collected_at timestamp, source string",
    sort_key=("timestamp", "block_number", "transaction_index"),
    source="ethereum",
    position="block_number",
    hash_column="tx_hash",
)

COLLECTION_METRICS = Table(
    name="collection_metrics",
    schema="metric_time timestamp, source string, records_collected bigint, collection_duration_ms bigint, "
    "error_count bigint, error_message string, collected_at timestamp",
    sort_key=("metric_time", "source"),
    time_column="metric_time",
)
COLLECTION_STATE = Table(
    name="collection_state",
    schema="id bigint, is_running boolean, started_at timestamp, stopped_at timestamp, total_records bigint, "
    "total_size_bytes bigint, updated_at timestamp, seq bigint",
    sort_key=("updated_at", "id", "seq"),
)
DATA_QUALITY = Table(
    name="data_quality",
    schema="detected_at timestamp, source string, record_type string, record_id string, quality_level string, "
    "quality_score double, issue_count int, warning_count int, issues string, warnings string, collected_at timestamp",
    sort_key=("detected_at", "source", "record_type"),
    time_column="detected_at",
)
CURRENT_STATE = replace(
    COLLECTION_STATE, name="current_state", key=("id",), version=("updated_at", "seq")
)

# The envelope schema shared by all raw API responses.
BITCOIN_RESPONSES = Table(
    name="bitcoin_responses",
    schema="response_id bigint, source string, kind string, cycle_id bigint, position bigint, key string, "
    "fetched_at timestamp, duration_ms bigint, http_status int, error string, body string",
    sort_key=("fetched_at", "response_id"),
    time_column="fetched_at",
    source="bitcoin",
)
SOLANA_RESPONSES = replace(BITCOIN_RESPONSES, name="solana_responses", source="solana")
ETHEREUM_RESPONSES = replace(
    BITCOIN_RESPONSES, name="ethereum_responses", source="ethereum"
)
QUARANTINE = replace(
    BITCOIN_RESPONSES, name="quarantine", source=None, time_column=None
).extended("reason string")

BLOCK_TABLES = (BITCOIN_BLOCKS, SOLANA_BLOCKS, ETHEREUM_BLOCKS)
TRANSACTION_TABLES = (BITCOIN_TRANSACTIONS, SOLANA_TRANSACTIONS, ETHEREUM_TRANSACTIONS)
CHAIN_TABLES = BLOCK_TABLES + TRANSACTION_TABLES
BITCOIN_AND_SOLANA_TABLES = (
    BITCOIN_BLOCKS,
    BITCOIN_TRANSACTIONS,
    SOLANA_BLOCKS,
    SOLANA_TRANSACTIONS,
)
STORED_TABLES = (*CHAIN_TABLES, COLLECTION_METRICS, COLLECTION_STATE, DATA_QUALITY)
RESPONSE_TABLES = (BITCOIN_RESPONSES, SOLANA_RESPONSES, ETHEREUM_RESPONSES)

# High-cardinality columns that do not benefit from Parquet dictionary encoding.
UNIQUE_TEXT_COLUMNS = (
    "tx_hash",
    "signature",
    "merkle_root",
    "previous_block_hash",
    "parent_hash",
    "body",
)

# Number of transactions kept from the start of each block when a chain is sampled.
SAMPLE_SIZES = {"bitcoin": 25, "solana": 50}
