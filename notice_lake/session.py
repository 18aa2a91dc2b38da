"""Session helpers: a local session for command-line use and tests, shipping the
package to Python workers, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "notice_lake") -> SparkSession:
    """A local session with AQE on, the UI off and UTC as the session time zone."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("NOTICE_LAKE_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in Python workers, whatever their working directory.

    Python stages (page parsing, markup cleanup, board extraction) run functions of this
    package inside tasks; the package is zipped once per application and added with
    ``addPyFile`` so executors on other machines can import it. Without a session the
    active one is used; with none active, nothing is shipped yet.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="notice_lake-pkg-")
    archive = os.path.join(folder, "notice_lake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("notice_lake", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs cut long lineages by writing to this folder. When the session names none, which
    only happens in local runs and tests, a fresh folder is made and set.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    folder = tempfile.mkdtemp(prefix="notice_lake-checkpoint-")
    sc.setCheckpointDir(folder)
    return folder


#: Landed pages are large rows: Spark's own limits of 4,096 rows read and 10,000 rows sent to Python at once would be gigabytes.
PAGE_BATCHES = {"spark.sql.parquet.columnarReaderBatchSize": "128", "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
#: Compressed size of the row groups of written pages; a reader's batch never spans two of them.
ROW_GROUP_BYTES = 1 << 20


@contextmanager
def page_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside hold few landed pages in memory at once, however many a file or a task has."""
    before = {key: spark.conf.get(key, None) for key in PAGE_BATCHES}
    try:
        for key, value in PAGE_BATCHES.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as Parquet to the shared checkpoint folder and read back.

    Later branches read only the columns they need, and a lost executor recomputes nothing upstream. Rows may be
    whole pages: they are read and written a few at a time.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{uuid.uuid4().hex}"
    with page_batches(spark):
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
