"""Inflows, outflows and connected components of Ethereum addresses. Addresses are case-insensitive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.distributed.components import connected_components
from ledgerlens.distributed.joins import lookup_join
from ledgerlens.functions.numbers import total
from ledgerlens.functions.wide_integers import extract_limb, limb_indices, limbs_to_text


def address_flows(transactions: DataFrame) -> DataFrame:
    """Return sent and received transfer counts and wei per address, with wei as arbitrary-precision decimal strings.

    Transactions are deduplicated, and non-numeric values are treated as 0.
    """
    transfers = transactions.selectExpr(
        "lower(tx_hash)",
        "lower(from_address) AS sender",
        "lower(to_address) AS recipient",
        "value",
    ).distinct()
    digits = F.col("digits")
    limb_flows = (
        transfers.withColumn(
            "digits",
            F.when(F.col("value").rlike(r"\A[0-9]+\z"), F.col("value")).otherwise("0"),
        )
        .withColumn("place", F.explode(limb_indices(digits)))
        .withColumn("wei", extract_limb(digits, F.col("place")))
        .selectExpr(
            "place",
            "stack(2, sender, wei, NULL, recipient, NULL, wei) AS (address, sent, received)",
        )
        .filter("address != ''")
    )
    limb_sums = limb_flows.groupBy("address", "place").agg(
        F.count("sent").alias("sent_count"),
        F.count("received").alias("received_count"),
        total("sent").alias("sent"),
        total("received").alias("received"),
    )
    # Every value has a limb at index 0, so the maximum count across limbs is the full transfer count.
    address_totals = limb_sums.groupBy("address").agg(
        F.max("sent_count").alias("sent_count"),
        F.max("received_count").alias("received_count"),
        F.expr(
            "sort_array(collect_list(struct(place, sent, received, received - sent AS net))) AS limbs"
        ),
    )
    amounts = {
        f"{name}_wei": limbs_to_text(F.col(f"limbs.{name}"))
        for name in ("sent", "received", "net")
    }
    return address_totals.withColumns(amounts).drop("limbs")


def address_groups(transactions: DataFrame) -> DataFrame:
    """Return each address with the ID (minimum address) and size of its connected component in the transfer graph."""
    endpoints = transactions.selectExpr(
        "nullif(lower(from_address), '') AS a", "nullif(lower(to_address), '') AS b"
    )
    edges = endpoints.selectExpr("coalesce(a, b) AS a", "coalesce(b, a) AS b").filter(
        "a IS NOT NULL"
    )
    components = connected_components(edges).toDF("address", "group_id")
    component_sizes = components.groupBy("group_id").agg(
        F.count("*").alias("group_size")
    )
    joined_df = lookup_join(
        components, component_sizes, ["group_id"], counted_in="group_size"
    )
    return joined_df.select("address", "group_id", "group_size")
