"""Predict a Bitcoin transaction's fee from its weight, input and output counts, and block congestion.

Fees are priced per unit of weight and vary multiplicatively, so the model is a linear regression on the log fee rate.
It is trained on per-block means, which takes one pass over the transactions and avoids a transaction-level join. Fees
within a block are highly correlated, so a block's sample weight grows only with the log of its transaction count.
"""

from __future__ import annotations

from itertools import compress

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.distributed.joins import lookup_join
from ledgerlens.models.linear import LinearModel, fit_linear, is_held_out, with_features
from ledgerlens.operators.fees import FULL_BLOCK_WEIGHT
from ledgerlens.sources.scratch import create_snapshot

_FULLNESS = f"least(nvl(block_weight, 0) / {FULL_BLOCK_WEIGHT}, 1)"
SHAPE_FEATURES = {
    "log_weight": "ln(weight)",
    "log_inputs": "log1p(greatest(input_count, 0))",
    "log_outputs": "log1p(greatest(output_count, 0))",
}
CONGESTION_FEATURES = {
    "fullness": _FULLNESS,
    "fullness_squared": f"{_FULLNESS} * {_FULLNESS}",
    "fullness_unknown": "block_weight IS NULL",
    "log_block_transactions": "log1p(nvl(block_transactions, 0))",
    "block_transactions_unknown": "block_transactions IS NULL",
}

# Bounds the log rate of any 64-bit fee and weight. Clipping to it keeps predictions positive and finite.
_MAX_LOG_FEE_RATE = 44.0


def train(transactions: DataFrame, blocks: DataFrame) -> LinearModel:
    block_means = (
        _build_transaction_features(transactions)
        .groupBy("block_height")
        .agg(
            *(F.avg(name).alias(name) for name in SHAPE_FEATURES),
            F.expr("avg(ln(fee / weight)) AS label"),
            F.expr("log1p(count(*)) AS evidence"),
        )
    )
    train_df = with_features(
        block_means.join(_aggregate_block_congestion(blocks), "block_height", "left"),
        CONGESTION_FEATURES,
    )
    snapshot = create_snapshot(train_df)
    feature_cols = [*SHAPE_FEATURES, *CONGESTION_FEATURES]
    # Drop near-constant features: standardisation would amplify their rounding noise and produce huge coefficients.
    has_variance = snapshot.rows.selectExpr(
        *(f"max({name}) - min({name}) > 1e-9" for name in feature_cols)
    ).first()
    regression = LinearRegression(solver="normal", weightCol="evidence", regParam=1e-4)
    if selected_cols := list(compress(feature_cols, has_variance)):
        return fit_linear(regression, snapshot, selected_cols)
    return LinearModel(
        snapshot.rows.selectExpr(
            "nvl(sum(label * evidence) / sum(evidence), 0)"
        ).first()[0]
    )


def predict(
    transactions: DataFrame, blocks: DataFrame, model: LinearModel
) -> DataFrame:
    """Add ``predicted_fee`` to transactions with a positive fee and weight, even if their block is missing."""
    joined_df = lookup_join(
        _build_transaction_features(transactions),
        _aggregate_block_congestion(blocks),
        ["block_height"],
        "left",
    )
    scored_df = with_features(joined_df, CONGESTION_FEATURES).withColumn(
        "log_rate", model.column()
    )
    fee_rate_sql = (
        f"exp(greatest(least(log_rate, {_MAX_LOG_FEE_RATE}), -{_MAX_LOG_FEE_RATE}))"
    )
    return scored_df.selectExpr(
        *transactions.columns, f"weight * {fee_rate_sql} AS predicted_fee"
    )


def held_out_predictions(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Train on 80% of blocks and return actual and predicted fees for transactions in the held-out blocks."""
    held_out = is_held_out("block_height")
    model = train(transactions.filter(~held_out), blocks.filter(~held_out))
    predictions = predict(transactions.filter(held_out), blocks.filter(held_out), model)
    return predictions.select("tx_hash", "block_height", "fee", "predicted_fee")


def _build_transaction_features(transactions: DataFrame) -> DataFrame:
    return with_features(transactions.filter("fee > 0 AND weight > 0"), SHAPE_FEATURES)


def _aggregate_block_congestion(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("block_height").agg(
        F.expr("max(if(weight > 0, weight, NULL)) AS block_weight"),
        F.expr(
            "max(if(transaction_count > 0, transaction_count, NULL)) AS block_transactions"
        ),
    )
