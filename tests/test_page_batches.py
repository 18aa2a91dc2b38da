"""Landed pages pass through tasks a few at a time, however many a file or a task holds."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from builders import RAW_PAGES, page
from pyspark.sql import functions as F

from notice_lake.schemas import PAGE_KEY
from notice_lake.session import PAGE_BATCHES, durable
from notice_lake.sources.batches import by_bytes
from notice_lake.sources.pages import without_older_copies

MB = 1 << 20


def test_slices_hold_every_row_once_and_few_bytes():
    bodies = [b"a" * 3, None, b"b" * 9, b"", b"c" * 30, b"d" * 4, b"e"]
    slices = [s["body"].to_pylist() for s in by_bytes([pa.record_batch({"body": bodies})], "body", 10)]
    assert [body for s in slices for body in s] == bodies
    assert all(len(s) == 1 or sum(len(body or b"") for body in s[1:]) < 10 for s in slices)
    assert len(slices) > 2
    assert [s.num_rows for s in by_bytes([pa.record_batch({"body": pa.array([], pa.binary())})], "body")] == [0]


def test_durable_sends_python_few_megabytes_and_writes_small_row_groups(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows], "body": [batch["body"][0].as_py()]})

    before = {key: spark.conf.get(key, None) for key in PAGE_BATCHES}
    pages = spark.range(0, 60, 1, 1).select(F.repeat(F.col("id").cast("string"), MB // 2).alias("body"))
    seen = durable(pages.mapInArrow(sizes, "rows long, body string"))
    counts = [row.rows for row in seen.select("rows").collect()]
    assert sum(counts) == 60
    assert max(counts) < 40
    assert {key: spark.conf.get(key, None) for key in PAGE_BATCHES} == before

    numbers = random.Random(1)
    written = durable(spark.createDataFrame([(numbers.randbytes(60_000),) for _ in range(300)], "body binary").coalesce(1))
    groups = [pq.ParquetFile(path.removeprefix("file://")).metadata.num_row_groups for path in written.inputFiles()]
    assert max(groups) > 1


def test_pages_landed_once_are_not_shuffled(spark, tmp_path, capsys):
    numbers = random.Random(2)
    landed = [page(f"run-{n % 300}", "tender", n % 300 + 1, numbers.randbytes(3_000), minute=n) for n in range(302)]
    spark.createDataFrame(landed, RAW_PAGES).write.parquet(str(tmp_path / "pages"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # Far below the size of the pages, and enough for the list of the two that landed twice.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
        latest = without_older_copies(spark.read.parquet(str(tmp_path / "pages")), PAGE_KEY)
        latest.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" not in plan
        assert plan.count("BroadcastHashJoin") == 2
        assert latest.count() == 300
        assert sorted(row.page_no for row in latest.where("fetched_at >= '2026-05-01 05:00:00'").collect()) == [1, 2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
