"""Predict Solana transaction failures from the fee and slot load.

Transactions that contend for the same accounts pay a priority fee and often fail, especially in busy slots. Features
are discretised, so the table is aggregated once into a few thousand weighted bins and the logistic regression iterates
only over those.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.distributed.joins import lookup_join
from ledgerlens.models.linear import LinearModel, fit_linear, is_held_out, with_features
from ledgerlens.sources.scratch import create_snapshot

LAMPORTS_PER_SIGNATURE = 5000

FEATURES = {
    "log_fee": "rint(log1p(fee) * 10) / 10",
    "pays_priority": f"fee % {LAMPORTS_PER_SIGNATURE} != 0",
    "above_base_fee": f"fee > {LAMPORTS_PER_SIGNATURE}",
    "log_load": "rint(log1p(nvl(slot_load, 0)) * 4) / 4",
    "load_unknown": "slot_load IS NULL",
}


def build_examples(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Filter to transactions with a valid fee and known status, and add the ``failed`` label and `FEATURES`."""
    slot_loads = (
        blocks.filter("transaction_count >= 0")
        .groupBy("slot")
        .agg(F.max("transaction_count").alias("slot_load"))
    )
    valid_df = transactions.filter("fee >= 0 AND status IN ('success', 'failed')")
    labelled_df = lookup_join(valid_df, slot_loads, ["slot"], "left").withColumn(
        "failed", F.expr("status = 'failed'")
    )
    return with_features(labelled_df, FEATURES)


def train(examples: DataFrame) -> LinearModel:
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=1e-3, tol=1e-4
    )
    bin_counts = examples.groupBy(*FEATURES, F.expr("double(failed) AS label")).count()
    return fit_linear(regression, create_snapshot(bin_counts), list(FEATURES))


def predict(examples: DataFrame, model: LinearModel) -> DataFrame:
    return examples.withColumn("failure_probability", 1 / (1 + F.exp(-model.column())))


def held_out_predictions(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Train on 80% of slots and return the label and failure probability for transactions in the held-out slots."""
    examples = build_examples(transactions, blocks)
    held_out = is_held_out("slot")
    predictions = predict(examples.filter(held_out), train(examples.filter(~held_out)))
    return predictions.select("signature", "slot", "failed", "failure_probability")
