"""Test normalization of API responses into table rows. All responses, including malformed ones, are synthetic."""

from __future__ import annotations

import pytest

from ledgerlens.ingest import BITCOIN, ETHEREUM, SOLANA, cycles
from ledgerlens.plans.ingest import jobs
from tests import responses as api
from tests.comparing import assert_matches_sql
from tests.responses import MISSING
from tests.rows import NOW, time_after_now, make_table_df, hex_hash, signature, values

TIMEOUT_RESPONSE = {"error": "timeout", "http_status": None, "body": None}


def landed(spark, chain, *polls):
    return make_table_df(spark, chain.responses, *api.assign_response_ids(*polls))


def test_bitcoin_block_uses_requested_height_and_truncates_difficulty(spark):
    poll = [
        api.bitcoin_header(5) | {"fetched_at": time_after_now(1.9)},
        api.bitcoin_txids(5, ""),
    ]
    assert BITCOIN.normalize_blocks(landed(spark, BITCOIN, poll)).collect() == [
        (
            5,
            hex_hash(5),
            NOW,
            hex_hash(4),
            hex_hash("root"),
            7,
            3,
            1000,
            4000,
            2,
            time_after_now(1),
        )
    ]


def test_bitcoin_block_uses_first_complete_header_with_txid_list(spark):
    responses = landed(
        spark,
        BITCOIN,
        [api.bitcoin_header(5, nonce=1)],
        [api.bitcoin_txids(5, "")],
        api.bitcoin_cycle(5, nonce=2, weight=MISSING),
        api.bitcoin_cycle(5, nonce=3, timestamp=2**62),
        api.bitcoin_cycle(5, nonce=4),
        api.bitcoin_cycle(5, nonce=5),
    )
    assert values(BITCOIN.normalize_blocks(responses), "nonce") == [4]


def test_bitcoin_transaction_without_valid_body_is_skipped_without_affecting_others(
    spark,
):
    poll = [
        api.bitcoin_header(5),
        api.bitcoin_txids(5, "abcdae"),
        api.bitcoin_transaction("a", fee=None, vin=[]),
        api.bitcoin_transaction("b") | {"http_status": 404},
        api.bitcoin_transaction("c", vout=MISSING),
        api.bitcoin_transaction("e", txid="renamed"),
        api.bitcoin_transaction("e", fee=1),
        api.bitcoin_transaction("unlisted"),
    ]
    df = BITCOIN.normalize_transactions(
        landed(spark, BITCOIN, poll, [api.bitcoin_transaction("d")])
    )
    assert values(df, "tx_index", "tx_hash", "fee", "input_count", "output_count") == [
        (0, hex_hash("a"), 0, 0, 2),
        (5, "renamed", 900, 1, 2),
    ]


def test_sampling_does_not_replace_skipped_transactions(spark):
    poll = api.bitcoin_cycle(5, range(30))
    poll[5] |= {"http_status": 404}
    df = BITCOIN.normalize_transactions(landed(spark, BITCOIN, poll), limit=25)
    assert values(df, "tx_index") == [0, 1, *range(3, 25)]


def test_solana_block_falls_back_to_defaults_and_fetch_time(spark):
    responses = landed(
        spark,
        SOLANA,
        [api.solana_block(20, "a", blockTime=0) | {"fetched_at": time_after_now(7.5)}],
        [
            api.rpc_response("block", 21, result={"rewards": []})
            | {"fetched_at": time_after_now(8), "http_status": 502}
        ],
        [api.rpc_response("block", 22, result={})],
        [api.rpc_response("block", 23, error={"code": -32007})],
    )
    assert sorted(SOLANA.normalize_blocks(responses).collect()) == [
        (
            20,
            10,
            hex_hash(20),
            time_after_now(7),
            19,
            hex_hash(19),
            1,
            time_after_now(7),
        ),
        (21, 0, "", time_after_now(8), 0, "", 0, time_after_now(8)),
    ]


def test_any_error_value_marks_solana_transaction_as_failed(spark):
    transactions = [
        api.solana_transaction("a"),
        {"meta": None},
        {
            "meta": {"err": {"InstructionError": [0, "Custom"]}},
            "transaction": {"signatures": []},
        },
        api.solana_transaction("b", err=False),
    ]
    df = SOLANA.normalize_transactions(
        landed(spark, SOLANA, [api.solana_block(20, transactions=transactions)])
    )
    assert values(df, "tx_index", "signature", "fee", "status") == [
        (0, signature("a"), 5000, "success"),
        (2, "", 0, "failed"),
        (3, signature("b"), 5000, "failed"),
    ]


@pytest.mark.parametrize(
    "listed", [None, MISSING, []], ids=["null", "missing", "empty"]
)
def test_solana_block_ignores_transactions_from_later_responses(spark, listed):
    responses = landed(
        spark,
        SOLANA,
        [api.solana_block(20, transactions=listed)],
        [api.solana_block(20, "ab")],
    )
    assert SOLANA.normalize_transactions(responses).isEmpty()


def test_ethereum_amounts_preserve_full_precision(spark):
    contract_creation = api.ethereum_transaction(
        9, "a", to=None, value=hex(2**256 - 1), gasPrice=hex(2**64)
    )
    responses = landed(
        spark,
        ETHEREUM,
        [
            api.ethereum_block(
                9, transactions=[contract_creation], totalDifficulty=MISSING
            )
        ],
    )
    assert values(
        ETHEREUM.normalize_blocks(responses), "block_number", "total_difficulty"
    ) == [(9, "0")]
    assert values(
        ETHEREUM.normalize_transactions(responses),
        "from_address",
        "to_address",
        "value",
        "gas_price",
    ) == [("0xAb", "", str(2**256 - 1), str(2**64))]


def test_invalid_ethereum_transaction_drops_all_transactions_in_response_but_keeps_block(
    spark,
):
    transactions = [
        api.ethereum_transaction(9, "a"),
        api.ethereum_transaction(9, "b", gas=hex(2**63)),
    ]
    responses = landed(
        spark,
        ETHEREUM,
        [api.ethereum_block(9, transactions=transactions)],
        [api.ethereum_block(9, "c") | {"fetched_at": time_after_now(5)}],
    )
    assert values(
        ETHEREUM.normalize_blocks(responses), "transaction_count", "collected_at"
    ) == [(2, NOW)]
    assert values(
        ETHEREUM.normalize_transactions(responses), "tx_hash", "collected_at"
    ) == [("0xc", time_after_now(5))]


# Test cases per chain: (response, expected outcome, quarantine reason, whether it fails the cycle).
VERDICTS = {
    BITCOIN: [
        ({"kind": "tip", "body": "<html>"}, "ok", None, False),
        ({"kind": "hash", "http_status": 404}, "absent", None, False),
        (TIMEOUT_RESPONSE, "error", "transport", True),
        ({"http_status": 429, "body": "slow down"}, "error", "http_status", True),
        ({"body": None}, "error", "invalid_json", True),
        (api.bitcoin_header(1) | {"body": '{"id": '}, "error", "invalid_json", True),
        (api.bitcoin_header(1, nonce=None), "ok", "missing_field", True),
        (api.bitcoin_header(1) | {"position": None}, "ok", "missing_field", False),
        (api.bitcoin_header(1) | {"body": "null"}, "ok", "bad_shape", True),
        (api.bitcoin_transaction("a") | {"body": "[]"}, "ok", "bad_shape", False),
        (api.bitcoin_header(1, difficulty=1e19), "ok", "bad_quantity", True),
        (api.bitcoin_txids(1, "") | {"body": "{}"}, "ok", "bad_shape", False),
        (api.bitcoin_transaction("a", size=MISSING), "ok", "missing_field", False),
        (api.bitcoin_transaction("a") | TIMEOUT_RESPONSE, "error", "transport", False),
    ],
    SOLANA: [
        (api.solana_block(20, "a") | {"http_status": 502}, "ok", None, False),
        (api.rpc_response("block", 20, error={"code": -32007}), "absent", None, False),
        (api.rpc_response("tip", error={"code": 429}), "error", "rpc_error", True),
        ({"body": "[]"}, "error", "invalid_json", True),
        ({"body": "<html>", "http_status": 502}, "error", "http_status", True),
        (api.solana_block(20) | {"position": None}, "ok", "missing_field", False),
        (api.rpc_response("block", 20, result="pruned"), "ok", "bad_shape", False),
        (api.solana_block(20, transactions=[{}]), "ok", "bad_transaction", False),
    ],
    ETHEREUM: [
        (api.ethereum_block(9, "a"), "ok", None, False),
        (api.rpc_response("block", 9, result=None, error=None), "absent", None, False),
        (
            api.rpc_response("block", 9, error={"code": -32000}),
            "error",
            "rpc_error",
            True,
        ),
        (api.rpc_response("block", 9, result={}), "ok", "bad_shape", True),
        (api.ethereum_block(9, miner=MISSING), "ok", "missing_field", True),
        (api.ethereum_block(9, totalDifficulty="0x"), "ok", "bad_quantity", True),
        (api.ethereum_block(9, transactions=[None]), "ok", "bad_transaction", True),
    ],
}


@pytest.mark.parametrize("chain", VERDICTS, ids=lambda chain: chain.name)
def test_responses_are_classified_by_chain_protocol(spark, chain):
    responses = landed(spark, chain, [response for response, *_ in VERDICTS[chain]])
    results = zip(
        chain.outcomes(responses).collect(),
        chain.decode(responses).collect(),
        strict=True,
    )
    assert [
        (classified.outcome, decoded.reason, decoded.fails_cycle)
        for classified, decoded in results
    ] == [tuple(expected) for _, *expected in VERDICTS[chain]]


@pytest.mark.parametrize("chain", VERDICTS, ids=lambda chain: chain.name)
def test_body_with_trailing_content_is_invalid_json(spark, chain):
    # The trailing content is crafted to look like the rest of a JSON object wrapping the body.
    bodies = [
        '{"result":{"blockhash":"x"}},"a":1',
        '{"result":{"blockhash":"y"}},"_ended":true}<html>',
    ]
    responses = landed(
        spark,
        chain,
        [{"kind": "block", "position": 1, "body": body} for body in bodies],
    )
    assert values(chain.outcomes(responses), "outcome") == ["error"] * 2
    assert (
        values(chain.decode(responses), "reason", "block")
        == [("invalid_json", None)] * 2
    )


def test_quarantine_summary_deduplicates_responses(spark):
    responses = landed(
        spark,
        SOLANA,
        [
            TIMEOUT_RESPONSE,
            TIMEOUT_RESPONSE | {"fetched_at": time_after_now(9)},
            {"body": ""},
            api.solana_block(1),
        ],
    )
    assert sorted(
        cycles.summarize_quarantine({SOLANA: responses.union(responses)}).collect()
    ) == [
        ("solana", "tip", "invalid_json", 1, NOW, NOW),
        ("solana", "tip", "transport", 2, NOW, time_after_now(9)),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_cycle_metrics_match_reference_sql_and_include_error_messages(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    metrics = jobs.cycle_metrics(spark, data_dir)
    assert_matches_sql(metrics.drop("error_message"), "cycle_figures", data_dir)
    assert set(values(metrics, "error_count", "error_message != ''")) == {
        (0, False),
        (1, True),
    }


def test_pending_positions_cover_full_backlog_and_start_at_tip_for_new_chain(spark):
    responses = {
        BITCOIN: landed(
            spark,
            BITCOIN,
            [{"body": "250090\n"}],
            [{"body": "999999", "http_status": 502}],
        ),
        SOLANA: landed(spark, SOLANA, [api.rpc_response("tip", result=77)]),
        ETHEREUM: landed(spark, ETHEREUM, [api.rpc_response("tip", result=hex(89))]),
    }
    blocks = {
        chain.blocks: make_table_df(spark, chain.blocks, *[{}] * (chain is not SOLANA))
        for chain in responses
    }
    pending_df = cycles.list_pending_positions(
        cycles.compute_collection_lag(responses, blocks)
    )
    pending_df.createOrReplaceTempView("pending")
    ranges_df = spark.sql(
        "SELECT chain, last_stored, blocks_behind, min(position), max(position), count(DISTINCT position), count(*) "
        "FROM pending GROUP BY ALL"
    )
    assert sorted(ranges_df.collect()) == [
        ("bitcoin", 90, 250_000, 91, 250_090, 250_000, 250_000),
        ("solana", None, 1, 77, 77, 1, 1),
    ]
