"""Bucket sizing tests. One task holds a whole bucket, so it must stay small at any table size or compression ratio."""

from __future__ import annotations

import pyarrow.parquet as pq

from ledgerlens import Store
from ledgerlens.plans.quality.jobs import transaction_audit
from ledgerlens.sources.buckets import write_bucketed_by_id
from ledgerlens.sources.tables import SOLANA_TRANSACTIONS
from tests.comparing import assert_matches_sql
from tests.rows import make_table_df
from tests.sessions import create_session_with_settings


def test_highly_compressed_table_is_split_into_small_buckets(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    # 100 MB of synthetic block hashes that compress to almost nothing.
    ids_df = spark.range(50_000).selectExpr(
        "string(id) AS signature", "repeat('a', 2000) AS block_hash"
    )
    transactions_df = ids_df.crossJoin(
        make_table_df(spark, SOLANA_TRANSACTIONS, {}).drop(*ids_df.columns)
    )
    store.append("wide", {SOLANA_TRANSACTIONS: transactions_df})
    assert store.size(SOLANA_TRANSACTIONS) < 1024**2

    write_bucketed_by_id(store, SOLANA_TRANSACTIONS, str(tmp_path / "buckets"))
    buckets = [pq.read_table(file) for file in tmp_path.glob("buckets/*.parquet")]
    assert sum(bucket.num_rows for bucket in buckets) == 50_000
    assert max(bucket.nbytes for bucket in buckets) < 64 * 1024**2


def test_audit_result_is_independent_of_bucket_size(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    session = create_session_with_settings(
        spark, {"spark.ledgerlens.bucketBytes": "1024"}
    )
    assert_matches_sql(
        transaction_audit(session, odd_dir, str(tmp_path)), "transaction_audit", odd_dir
    )
    assert len(list(tmp_path.glob("buckets/solana_transactions-*/*.parquet"))) > 1


def test_table_without_batches_produces_empty_buckets(store, tmp_path):
    store.create([SOLANA_TRANSACTIONS])
    assert (
        write_bucketed_by_id(
            store, SOLANA_TRANSACTIONS, str(tmp_path / "buckets")
        ).count()
        == 0
    )
