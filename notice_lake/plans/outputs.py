"""Published results of runs: tables in a folder, and the commits that say which of their files count.

Every job run writes its tables under an attempt of its own and then commits the runs that it covered. Readers
take each run's rows from the last attempt committed for it. So a rerun replaces everything that an earlier attempt
wrote for its runs, also where it has no rows left to write; an attempt that fails half-way is never seen; and no
file is ever deleted or overwritten.

    folder/<table>/attempt=<id>/run_id=<run>/...    rows of runs
    folder/<table>/attempt=<id>/...                 tables without runs
    folder/commits/...                              run_id, attempt, committed_at, tables and their schemas
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import NOTICE_COLUMNS
from ..session import checkpoint_dir
from .boards import BoardRuns
from .collect import FeedRuns


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder for published results under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def publish(folder: str, runs: DataFrame, by_run: dict[str, DataFrame], whole: dict[str, DataFrame] | None = None, folders: bool = True) -> str:
    """Write the tables ``by_run`` (with ``run_id``) and ``whole`` and commit them; returns the attempt's name.

    ``runs`` names every run that the job covered, also those without a row in any table. Each run gets a folder
    of its own in every table, unless ``folders`` is off, as it should be for very many small runs.
    """
    spark = runs.sparkSession
    now = dt.datetime.now(dt.timezone.utc)
    attempt = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    schemas = {}
    for name, df in [*by_run.items(), *(whole or {}).items()]:
        schemas[name] = df.schema.json()
        parts = ["attempt", "run_id"] if name in by_run and folders else ["attempt"]
        # Rows of one run share files; a run with very many of them is split.
        rows = df.hint("rebalance", "run_id") if len(parts) == 2 else df
        rows.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy(*parts).parquet(f"{folder}/{name}")
    stamp = [F.lit(attempt).alias("attempt"), F.lit(now.isoformat()).cast("timestamp").alias("committed_at")]
    tables = lambda names: F.create_map(*[F.lit(x) for n in names for x in (n, schemas[n])]).cast("map<string,string>").alias("tables")
    commits = runs.select(F.col("run_id").cast("string").alias("run_id")).distinct().select("run_id", *stamp, tables(by_run))
    if whole:
        commits = commits.unionByName(spark.range(1).select(F.lit(None).cast("string").alias("run_id"), *stamp, tables(whole)))
    commits.write.mode("append").parquet(f"{folder}/commits")
    return attempt


def publish_runs(folder: str, runs: DataFrame, found: FeedRuns | BoardRuns) -> str:
    """Publish the notices, rejects and summaries that a run job found for ``runs``."""
    notices = found.notices.select("run_id", *NOTICE_COLUMNS)
    return publish(folder, runs, {"notices": notices, "rejects": found.rejects, "run_summary": found.summary})


def published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` as it stands after every commit in ``folder``."""
    commits = spark.read.parquet(f"{folder}/commits").where(F.col("tables").getItem(name).isNotNull())
    last = F.max_by(F.struct("attempt", F.col("tables").getItem(name).alias("schema")), F.struct("committed_at", "attempt")).alias("last")
    newest = commits.agg(last).first()["last"]
    if newest is None:
        raise ValueError(f"no attempt in {folder} has committed a table {name!r}")
    schema = T.StructType.fromJson(json.loads(newest["schema"]))
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("attempt", T.StringType())])).parquet(f"{folder}/{name}")
    if commits.where("run_id is not null").isEmpty():
        return rows.where(F.col("attempt") == newest["attempt"]).drop("attempt")
    standing = commits.groupBy("run_id").agg(last).select("run_id", "last.attempt")
    return rows.join(standing, ["run_id", "attempt"], "left_semi").select(*schema.names)
