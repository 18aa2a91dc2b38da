"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from notice_lake.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as Parquet to the session's checkpoint folder and read back.

    Later steps read only the columns they need, and a lost executor repeats nothing before
    this point. Files lie under the folder of this session's checkpoints and go with it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
