"""Reading the engine's input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ["raw_pages", "runs", "sites", "notice_snapshot", "keywords"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``{folder}/{name}.parquet`` as a DataFrame."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
