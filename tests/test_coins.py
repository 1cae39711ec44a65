"""The coin ledger, on transactions that are made up for the test."""

from __future__ import annotations

import pytest

from ledgerlens.ingest import BITCOIN
from ledgerlens.plans.loading import jobs
from ledgerlens.sources.tables import RESPONSE_TABLES
from tests import responses as api
from tests.comparing import assert_matches_sql
from tests.rows import hex_hash, write_tables

NAMES = {hex_hash(name): name for name in "abcde"} | {None: None}


def block(height, **transactions):
    tx_responses = (
        api.bitcoin_transaction(name, **fields) for name, fields in transactions.items()
    )
    return [
        api.bitcoin_header(height),
        api.bitcoin_txids(height, transactions),
        *tx_responses,
    ]


def make_inputs(tx_name, *output_indexes):
    return [{"txid": hex_hash(tx_name), "vout": index} for index in output_indexes]


def collect_ledger(spark, base_dir, *blocks):
    data_dir = write_tables(
        base_dir,
        dict.fromkeys(RESPONSE_TABLES, ())
        | {BITCOIN.responses: api.assign_response_ids(*blocks) * 2},
    )
    ledger_df = jobs.bitcoin_utxo_ledger(spark.newSession(), data_dir)
    assert_matches_sql(ledger_df, "bitcoin_utxo_ledger", data_dir)
    return sorted(
        (NAMES[row[0]], *row[1:6], NAMES[row.spent_by], row.spent_height)
        for row in ledger_df.collect()
    )


def test_output_spend_status_is_independent_of_block_order(spark, tmp_path):
    b, c, d = (
        {"vin": make_inputs("a", *indexes), "vout": []}
        for indexes in ([1], [1, 3, 3], [1, 2, 4, -1])
    )
    a = {
        "vin": make_inputs("e", 0),
        "vout": [{"value": 10 * index} for index in range(4)],
    }
    duplicate_a = {"vin": make_inputs("a", 0), "vout": [{"value": 1}] * 9}
    assert collect_ledger(
        spark, tmp_path, block(9, c=c, a=duplicate_a), block(7, a=a), block(5, d=d, b=b)
    ) == [
        ("a", 0, 7, 0, 0, "unspent", None, None),
        ("a", 1, 7, 10, 3, "conflict", "d", 5),
        ("a", 2, 7, 20, 1, "spent", "d", 5),
        ("a", 3, 7, 30, 2, "conflict", "c", 9),
    ]


def test_output_values_and_indexes_must_be_json_integers(spark, tmp_path):
    outputs = [
        {"value": 2**63 - 1},
        {"value": -1},
        {"value": "5"},
        {"value": 5.0},
        {"value": [5]},
        {},
        None,
    ]
    inputs = make_inputs("a", "0", 1.0, True, None, 2**32)
    inputs += [{"txid": hex_hash("a").upper(), "vout": 0}, {"txid": 1}, None]
    ledger = collect_ledger(
        spark, tmp_path, block(5, a={"vout": outputs}, b={"vin": inputs, "vout": []})
    )
    assert [row[3:5] for row in ledger] == [(2**63 - 1, 0), (-1, 0), *[(None, 0)] * 5]
