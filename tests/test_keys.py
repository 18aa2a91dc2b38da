"""Every run job keeps one row per run and key, on the small and the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from notice_lake.plans import jobs

RUN_JOBS = [
    jobs.collect_tenders_job, jobs.collect_awards_job, jobs.collect_contracts_job, jobs.collect_prespecs_job,
    jobs.collect_programs_job, jobs.collect_subsidies_job, jobs.collect_startups_job,
    jobs.collect_ministry_notices_job, jobs.collect_boards_job, jobs.union_notices_job,
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("job", RUN_JOBS, ids=[j.__name__ for j in RUN_JOBS])
def test_one_row_per_run_and_key(spark, folder, job):
    df = job(spark, folder)
    dupes = df.groupBy("run_id", "bid_no").count().filter(F.col("count") > 1)
    assert dupes.count() == 0


def test_batch_job_is_the_union_of_the_run_jobs(spark, folder):
    batch = jobs.build_notices_job(spark, folder).select("run_id", "bid_no", "title")
    parts = jobs.union_notices_job(spark, folder).unionByName(jobs.collect_boards_job(spark, folder))
    assert sorted(batch.collect()) == sorted(parts.select("run_id", "bid_no", "title").collect())


def test_summary_counts_match_notices(spark, folder):
    summary = {r.run_id: r for r in jobs.run_summary_job(spark, folder).collect()}
    kept = {r.run_id: r["count"] for r in jobs.union_notices_job(spark, folder).groupBy("run_id").count().collect()}
    for run_id, s in summary.items():
        assert s.total_after_dedup == kept.get(run_id, 0), run_id
        assert s.total_fetched >= s.total_after_dedup
        assert s.is_partial == (len(s.errors) > 0 or s.collected_at is None)
