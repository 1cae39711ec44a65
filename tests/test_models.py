"""The models outperform simple baselines on held-out data, without label leakage."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest

from ledgerlens import Store
from ledgerlens.models import bitcoin_fees, solana_failures
from ledgerlens.models.block_anomalies import block_anomaly_scores
from ledgerlens.models.spending_patterns import cluster_spending
from ledgerlens.plans.learning import jobs
from ledgerlens.sources.tables import (
    BITCOIN_BLOCKS,
    BITCOIN_TRANSACTIONS,
    SOLANA_BLOCKS,
    SOLANA_TRANSACTIONS,
)
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.rows import NOW, time_after_now, make_table_df, values

FEE_PAYING_TRANSACTIONS_SQL = "FROM bitcoin_transactions WHERE fee > 0 AND weight > 0"
KNOWN_STATUS_TRANSACTIONS_SQL = (
    "FROM solana_transactions WHERE fee >= 0 AND status IN ('success', 'failed')"
)


def test_fee_model_outperforms_median_fee_rate_baseline(spark, large_sample_dir):
    _, [(baseline_error,)] = run_duckdb_query(
        f"SELECT avg(abs(ln(weight * (SELECT median(fee / weight) {FEE_PAYING_TRANSACTIONS_SQL} AND block_height % 5 != 0) / fee))) "
        f"{FEE_PAYING_TRANSACTIONS_SQL} AND block_height % 5 = 0",
        large_sample_dir,
    )
    [model_error] = values(
        jobs.bitcoin_fee_model(spark, large_sample_dir),
        "avg(abs(ln(predicted_fee / fee)))",
    )
    assert model_error <= 0.85 * baseline_error


def test_fee_model_is_robust_to_many_outliers_in_one_block(spark, large_sample_dir):
    transactions, blocks = (
        Store(spark, large_sample_dir)
        .read_each(BITCOIN_TRANSACTIONS, BITCOIN_BLOCKS)
        .values()
    )
    template_df = (
        transactions.where("block_height % 5 != 0 AND fee > 0 AND weight > 0")
        .orderBy("tx_hash")
        .limit(1)
    )
    outliers_df = template_df.selectExpr(
        "* EXCEPT (fee)", "explode(array_repeat(20 * fee, 15000)) AS fee"
    )
    error_expr = "avg(abs(ln(predicted_fee / fee)))"
    [baseline_error] = values(
        bitcoin_fees.held_out_predictions(transactions, blocks), error_expr
    )
    [error_with_outliers] = values(
        bitcoin_fees.held_out_predictions(
            transactions.unionByName(outliers_df), blocks
        ),
        error_expr,
    )
    assert error_with_outliers <= 1.02 * baseline_error


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_failure_model_meets_minimum_roc_auc(request, spark, tables):
    predictions = jobs.solana_failure_model(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    failures = predictions.failed.sum()
    successes = (~predictions.failed).sum()
    mann_whitney_u = (
        predictions.failure_probability.rank()[predictions.failed].sum()
        - failures * (failures + 1) / 2
    )
    assert mann_whitney_u / (failures * successes) >= 0.75


def test_fee_model_learns_synthetic_relationship_despite_invalid_rows(spark):
    rng = Random(6)
    blocks = [
        {"block_height": height, "weight": rng.randrange(1, 4_000_000)}
        for height in range(100)
    ]
    transactions = [
        block
        | {"weight": weight, "fee": int(weight * math.exp(block["weight"] / 10**6))}
        for block in blocks
        for weight in rng.sample(range(400, 4000), 3)
    ]
    invalid_rows = [
        transactions[0] | {"input_count": None, "output_count": -3},
        {"fee": None},
        {"fee": 0},
        {"weight": -1},
    ]
    predictions = bitcoin_fees.held_out_predictions(
        make_table_df(spark, BITCOIN_TRANSACTIONS, *transactions, *invalid_rows),
        make_table_df(spark, BITCOIN_BLOCKS, *blocks, *blocks, {"weight": None}),
    )
    assert values(predictions, "predicted_fee / fee") == pytest.approx(
        [1] * 61, rel=0.02
    )


def test_failure_model_learns_synthetic_relationship_despite_invalid_rows(spark):
    blocks = [
        {"slot": slot, "transaction_count": 3000 if slot % 2 else 5}
        for slot in range(60)
    ]
    transactions = [
        {"slot": slot, "status": "failed" if slot % 2 else "success"}
        for slot in range(60)
    ]
    invalid_rows = [{"fee": None}, {"fee": -1}, {"status": "Failed"}, {"status": None}]
    predictions = solana_failures.held_out_predictions(
        make_table_df(spark, SOLANA_TRANSACTIONS, *transactions, *invalid_rows),
        make_table_df(
            spark,
            SOLANA_BLOCKS,
            *blocks,
            *blocks,
            {"slot": 5, "transaction_count": None},
        ),
    )
    assert (
        values(predictions, "failed", "round(failure_probability, 1)")
        == [(False, 0)] * 6 + [(True, 1)] * 6
    )


def test_fee_model_scores_all_held_out_rows_without_label_leakage(spark, odd_dir):
    transactions, blocks = (
        Store(spark, odd_dir).read_each(BITCOIN_TRANSACTIONS, BITCOIN_BLOCKS).values()
    )
    predictions = bitcoin_fees.held_out_predictions(transactions, blocks)
    _, held_out = run_duckdb_query(
        f"SELECT tx_hash, block_height, fee {FEE_PAYING_TRANSACTIONS_SQL} AND block_height % 5 = 0",
        odd_dir,
    )
    assert_same_rows(predictions.drop("predicted_fee").collect(), held_out)
    fees = values(predictions, "predicted_fee")
    assert 0 < fees[0] <= fees[-1] < math.inf

    relabelled_df = transactions.selectExpr(
        "* EXCEPT (fee)", "if(block_height % 5 = 0, fee * 1000, fee) AS fee"
    )
    assert values(
        bitcoin_fees.held_out_predictions(relabelled_df, blocks), "predicted_fee"
    ) == pytest.approx(fees)


def test_failure_model_scores_all_held_out_rows_without_label_leakage(spark, odd_dir):
    transactions, blocks = (
        Store(spark, odd_dir).read_each(SOLANA_TRANSACTIONS, SOLANA_BLOCKS).values()
    )
    predictions = solana_failures.held_out_predictions(transactions, blocks)
    _, held_out = run_duckdb_query(
        f"SELECT signature, slot, status = 'failed' {KNOWN_STATUS_TRANSACTIONS_SQL} AND slot % 5 = 0",
        odd_dir,
    )
    assert_same_rows(predictions.drop("failure_probability").collect(), held_out)
    probabilities = values(predictions, "failure_probability")
    assert 0 <= probabilities[0] <= probabilities[-1] <= 1

    relabel_expr = "if(slot % 5 = 0 AND status = 'success', 'failed', status) AS status"
    relabelled_predictions = solana_failures.held_out_predictions(
        transactions.selectExpr("* EXCEPT (status)", relabel_expr), blocks
    )
    assert values(relabelled_predictions, "failure_probability") == pytest.approx(
        probabilities
    )


@pytest.mark.parametrize(
    "training", [[], [1], [1, 2]], ids=["no rows", "one row", "identical rows"]
)
def test_predictions_are_valid_with_insufficient_training_data(spark, training):
    fee_predictions = bitcoin_fees.held_out_predictions(
        make_table_df(
            spark, BITCOIN_TRANSACTIONS, {}, *({"block_height": n} for n in training)
        ),
        make_table_df(spark, BITCOIN_BLOCKS),
    )
    assert 0 < fee_predictions.first().predicted_fee < math.inf
    failure_predictions = solana_failures.held_out_predictions(
        make_table_df(spark, SOLANA_TRANSACTIONS, {}, *({"slot": n} for n in training)),
        make_table_df(spark, SOLANA_BLOCKS),
    )
    assert 0 <= failure_predictions.first().failure_probability <= 1


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_spending_clusters_explain_most_of_the_variance(request, spark, tables):
    clusters = jobs.utxo_pattern_clusters(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    points = np.log1p(clusters[["input_count", "output_count"]].to_numpy())
    assigned_centroids = clusters[["centre_inputs", "centre_outputs"]].to_numpy()
    sq_dist_to_assigned = ((points - assigned_centroids) ** 2).sum(axis=1)
    sq_dist_to_centroids = (
        (points[:, None] - np.unique(assigned_centroids, axis=0)) ** 2
    ).sum(axis=2)
    sq_dist_to_mean = (
        (points - np.average(points, axis=0, weights=clusters.transactions)) ** 2
    ).sum(axis=1)
    assert set(clusters.cluster) == {0, 1, 2, 3}
    assert sq_dist_to_assigned == pytest.approx(sq_dist_to_centroids.min(axis=1))
    assert sq_dist_to_assigned @ clusters.transactions <= 0.3 * (
        sq_dist_to_mean @ clusters.transactions
    )


def test_each_point_is_a_centroid_when_fewer_distinct_points_than_clusters(spark):
    df = make_table_df(
        spark,
        BITCOIN_TRANSACTIONS,
        {},
        {},
        {"input_count": 0},
        {"input_count": -1},
        {"output_count": None},
    )
    clusters = values(
        cluster_spending(df),
        "input_count",
        "transactions",
        "cluster",
        "round(expm1(centre_inputs), 9)",
    )
    assert clusters == [(0, 1, 0, 0.0), (1, 2, 1, 1.0)]


def test_block_passing_validation_can_have_highest_anomaly_score(spark):
    rng = Random(5)
    blocks, transactions = [], []
    for height in range(300):
        tx_count = int(math.exp(rng.uniform(1, 8)))
        size = int(tx_count * rng.uniform(250, 330))
        timestamp = time_after_now(600 * (height - 300) + rng.randrange(300))
        block_stats = {"size": size, "weight": 3 * size, "transaction_count": tx_count}
        blocks.append({"block_height": height, "timestamp": timestamp, **block_stats})
        transactions.append({"block_height": height, "fee": rng.randrange(2000, 6000)})
    # Synthetic anomaly: each value is normal on its own, but the block is too large for its transaction count.
    blocks[120] |= {"size": 900_000, "weight": 2_700_000, "transaction_count": 3}
    blocks[121] |= {"size": None, "timestamp": None}
    transactions[200]["fee"] = 100_000

    rows_by_table = {
        BITCOIN_BLOCKS: blocks + blocks[:5],
        BITCOIN_TRANSACTIONS: [*transactions, {"block_height": 999}],
    }
    scores = block_anomaly_scores(
        {
            table: make_table_df(spark, table, *rows)
            for table, rows in rows_by_table.items()
        },
        NOW,
    )
    ranked = scores.orderBy(scores.anomaly_score.desc()).collect()
    assert sorted(row.position for row in ranked) == list(range(300))
    assert [(row.position, row.passes_rules) for row in ranked if row.is_anomaly] == [
        (120, True),
        (200, True),
    ]
    assert ranked[1].main_factor == "fees"


def test_valid_solana_slots_are_flagged_for_anomalous_failure_rate_or_fees(spark):
    rng = Random(6)
    blocks, transactions = [], []
    for slot in range(1000, 1300):
        timestamp = time_after_now(0.4 * (slot - 1300) // 1)
        blocks.append({"slot": slot, "parent_slot": slot - 1, "timestamp": timestamp})
        blocks[-1]["transaction_count"] = rng.randrange(500, 2000)
        # Synthetic anomalies: nearly all transactions fail in one slot, and fees are 100x higher in another.
        failures = 38 if slot == 1100 else rng.randrange(1, 8)
        fee = rng.randrange(5000, 9000) * (100 if slot == 1200 else 1)
        statuses = ["failed"] * failures + ["success"] * (40 - failures)
        transactions += [
            {"slot": slot, "fee": fee, "status": status} for status in statuses
        ]

    rows_by_table = {SOLANA_BLOCKS: blocks, SOLANA_TRANSACTIONS: transactions}
    scores = block_anomaly_scores(
        {
            table: make_table_df(spark, table, *rows)
            for table, rows in rows_by_table.items()
        },
        NOW,
    )
    anomalies = values(
        scores.where("is_anomaly"), "position", "passes_rules", "main_factor"
    )
    assert anomalies == [(1100, True, "failures"), (1200, True, "fees")]
