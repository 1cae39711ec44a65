from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from ledgerlens.llm import jobs
from ledgerlens.llm.mixing import Mixture
from ledgerlens.sources.scratch import create_snapshot
from tests.comparing import get_query_plan
from tests.llm import corpora
from tests.rows import values

NATIVE_JOBS = [
    jobs.url_verdicts,
    jobs.shard_assignment,
    jobs.benchmark_leaks,
    jobs.exact_duplicate_groups,
]
OTHER_JOBS = [
    jobs.mixture_schedule,
    jobs.archive_round_trip,
    jobs.rule_verdicts,
    jobs.document_languages,
    jobs.near_duplicate_groups,
    jobs.license_labels,
    jobs.quality_scores,
    jobs.whitened_embeddings,
    jobs.tokenizer_alignment,
    corpus_pipeline.run,
]


def test_each_stage_drops_exactly_the_expected_rows(spark, tmp_path):
    benchmark_text = corpora.generate_prose(20, "item")
    clean_rows = [
        (n, corpora.generate_prose(80 + n, n), None, "hot" if n < 200 else None)
        for n in range(220)
    ]
    bad_rows_by_stage = {
        "quality_classifier": [
            (300 + n, corpora.generate_corrupted_text(80, n), "en", "hot")
            for n in range(12)
        ],
        "near_dedup": [
            (400, clean_rows[5][1]),
            (401, f"{clean_rows[6][1]} more"),
            clean_rows[7],
        ],
        "decontamination": [
            (500, f"{corpora.generate_prose(90, 'leak')} {benchmark_text}", "en", "hot")
        ],
    }
    rows = [
        *clean_rows,
        *(row for bad_rows in bad_rows_by_stage.values() for row in bad_rows),
    ]
    labels = [
        (doc_id, int(doc_id < 300)) for doc_id in (*range(0, 220, 3), *range(300, 309))
    ]
    data_dir = corpora.write_corpus(
        tmp_path, labels=labels, benchmark=[(1, benchmark_text)]
    )
    docs_df = corpora.with_clashing_columns(
        corpora.table(spark, "documents", rows)
    ).selectExpr("*", "7 AS kept")
    columns = docs_df.columns
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == [*bad_rows_by_stage, "source_mixing", "sharding"]

    for name, bad_rows in bad_rows_by_stage.items():
        input_df = docs_df
        docs_df = create_snapshot(stages[name](spark, docs_df, data_dir)).rows
        assert Counter(values(input_df, "doc_id")) - Counter(
            values(docs_df, "doc_id")
        ) == Counter(row[0] for row in bad_rows)
        assert docs_df.columns == columns
    balanced_df = stages["source_mixing"](
        spark, docs_df, data_dir, Mixture({None: 1, "hot": 1})
    )
    assert Counter(values(balanced_df, "source")) == {None: 20, "hot": 20}
    docs_df = create_snapshot(stages["source_mixing"](spark, docs_df, data_dir)).rows
    assert Counter(values(docs_df, "source")) == {
        None: 20,
        "hot": pytest.approx(100, abs=6),
    }
    sharded_df = stages["sharding"](spark, docs_df, data_dir)
    assert sharded_df.columns == [*columns, "shard", "slot"]
    assert values(sharded_df, "doc_id", "text", "kept") == values(
        docs_df, "doc_id", "text", "7"
    )
    assert set(values(sharded_df, "shard")) == set(range(24))
    corpora.assert_clashing_columns_kept(sharded_df.collect())


def test_edge_case_rows_pass_through_when_no_filter_applies(spark, tmp_path):
    rows = [
        *enumerate(corpora.EDGE_CASE_TEXTS),
        (None, None),
        (None, corpora.generate_prose(200_000, "long")),
    ]
    result_df = corpus_pipeline.run(
        spark, corpora.write_corpus(tmp_path, documents=rows)
    )
    assert Counter(values(result_df, "doc_id", "text")) == Counter(rows)


@pytest.mark.parametrize(
    "job", [*NATIVE_JOBS, *OTHER_JOBS], ids=lambda job: job.__name__
)
def test_empty_tables_give_an_empty_result(spark, tmp_path, job):
    assert job(spark, corpora.write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=lambda job: job.__name__)
def test_native_job_plans_have_no_python_udfs_or_cross_joins(spark, sample_dir, job):
    plan = get_query_plan(job(spark, sample_dir), "simple")
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
