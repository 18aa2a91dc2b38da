"""Published results of reruns, and the stream against the batch job."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import  run
from notice_lake.plans import jobs
from notice_lake.plans.outputs import publish, published

NOTICE_KEY = ["run_id", "feed", "source", "bid_no"]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*NOTICE_KEY, "title", "budget", "status").collect())


def _tables(spark, folder):
    return [spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("raw_pages", "runs", "sites")]


def test_uncommitted_attempt_is_never_seen(spark):
    out = tempfile.mkdtemp(prefix="outputs-")
    runs = spark.createDataFrame([("a",)], "run_id string")
    rows = spark.createDataFrame([("a", 1)], "run_id string, n int")
    publish(out, runs, {"notices": rows})
    # An attempt that ended before its commit.
    rows.withColumns({"n": F.lit(9), "attempt": F.lit("half")}).write.mode("append").partitionBy("attempt", "run_id").parquet(f"{out}/notices")
    assert published(spark, out, "notices").collect() == rows.collect()


@pytest.mark.parametrize(("job", "feed"), [(jobs.collect_tenders_job, "tender"), (jobs.collect_programs_job, "program")])
def test_run_job_returns_what_it_found(spark, small_dir, job, feed):
    found = jobs.run_notices(spark, small_dir, feed)
    got = job(spark, small_dir)
    assert got.columns == found.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, found.collect()))
