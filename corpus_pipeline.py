"""A training corpus from raw documents, in five stages.

Toxic documents go, then all but one document of each group of near copies, then passages that occur
earlier in the corpus, then documents that hold benchmark passages. What is left is encoded to token ids.
Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notice_lake.llm.byte_pieces import default_rank_file, encode_decode
from notice_lake.llm.contamination import drop_contaminated as without_benchmark
from notice_lake.llm.near_copies import keep_one
from notice_lake.llm.repeats import remove_repeats
from notice_lake.llm.shared import stored
from notice_lake.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.5; the models learn from the labelled ones."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where("toxicity < 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without words of passages that occur earlier; untouched ones keep their white space."""
    # Other columns travel in a struct, where they can't clash with the operator's own.
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = remove_repeats(docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("others")))
    changed = F.col("n_removed") > 0
    values = {c: F.col("others").getField(c) for c in others} | {"doc_id": F.col("doc_id"), "text": F.when(changed, F.col("kept_text")).otherwise(F.col("text"))}
    if "n_chars" in others:
        values["n_chars"] = F.when(changed, F.length("kept_text")).otherwise(values["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return cut.select(*[values[c].alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a telling share of benchmark passages."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as token ids, with the text decoded from them."""
    coded = encode_decode(docs, default_rank_file())
    return coded.withColumn("decoded", F.col("decoded").cast("string")).withColumnRenamed("decoded", "text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeats", cut_repeats),
    ("contamination", drop_contaminated),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus made from the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
