"""Nearest vectors by inner product, for a set of queries against all rows.

Queries and rows are dealt into blocks of bounded size, and every query block meets every row
block in a task of its own. A task keeps the best few rows per query, and those lists are merged.
The result is exact, and no task or driver holds a whole table.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from notice_lake.session import ship_package

QUERY_BLOCK, ROW_BLOCK = 4096, 8192
#: Queries scored at a time within a task.
STRIPE = 128


def _usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _width(table: pa.Table) -> int:
    return int(np.diff(table["vector"].combine_chunks().offsets.to_numpy()).max(initial=0))


def best_of_block(queries: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    """The best ``count`` of ``rows`` (id, vector) for each of ``queries``, ties to the smaller id."""
    width = max(_width(queries), _width(rows))
    left, right = _matrix(queries["vector"], width), _matrix(rows["vector"], width)
    own, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for start in range(0, len(own), STRIPE):
        scores = left[start : start + STRIPE] @ right.T
        scores[own[start : start + STRIPE, None] == ids] = -math.inf
        least = np.partition(scores, -count, axis=1)[:, -count] if len(ids) > count else np.full(len(scores), -math.inf)
        for n, (line, cut) in enumerate(zip(scores, least, strict=True), start):
            # Products are summed anew in one fixed order, so that equal vectors tie exactly.
            near = np.flatnonzero((line >= cut - 1e-9 * max(1.0, abs(cut))) & (line > -math.inf)) if cut > -math.inf else np.flatnonzero(line > -math.inf)
            exact = (right[near] * left[n]).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:count]
            found.append((np.full(len(order), own[n]), ids[near][order], exact[order]))
    columns = zip(*found, strict=True) if found else ([np.empty(0)],) * 3
    return pa.table([pa.array(np.concatenate(list(c)), kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                    names=["query_id", "id", "score"])


def nearest_rows(vectors: DataFrame, is_query: Column, count: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score) of the ``count`` rows with the largest inner product for each query.

    Queries are the rows where ``is_query`` holds. A row is never its own neighbour. Rows without a
    key, and vectors that are null, zero or hold null or non-finite components, take no part. Repeated
    rows are repeated neighbours. With fewer candidates than ``count``, all are returned.
    """
    ship_package(vectors.sparkSession)
    usable = vectors.where(F.col(f"`{key}`").isNotNull() & _usable(F.col(f"`{vector}`")))
    columns = [F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector")]
    queries, rows = usable.where(is_query).select(*columns).distinct(), usable.select(*columns)
    sizes = usable.agg(F.count_if(is_query).alias("queries"), F.count("*").alias("rows")).first()
    down, across = (max(1, -(-n // block)) for n, block in ((sizes["queries"], QUERY_BLOCK), (sizes["rows"], ROW_BLOCK)))
    blocks = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = queries.select("*", deal(down).alias("q"), blocks(across).alias("r"))
    right = rows.select("*", deal(across).alias("r")).select("*", blocks(down).alias("q"))
    best = left.groupBy("q", "r").cogroup(right.groupBy("q", "r")).applyInArrow(
        lambda a, b: best_of_block(a, b, count), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_rows(vectors, F.col("vec_id") % 20 == 0).withColumnRenamed("id", "vec_id")
