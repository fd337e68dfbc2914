"""From raw documents to token files, stage by stage.

Low-quality documents go first, then all but one of each group of near copies, then documents that
quote the evaluation set. What is left is mixed to the sources' target weights and written as token ids.

Each stage takes ``(spark, docs, source_dir)`` and returns documents with the same columns; the last
one returns where each document lies in the token files. Results are written and read again between
stages, so a later failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import corpus_jobs, decontamination, mixing, near_dedup, quality
from tillroll.llm.shared import settled


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose quality score is 0.5 or more, by a model learned from all labels."""
    model = quality.learn(docs, spark.read.parquet(f"{source_dir}/labels.parquet"), F.lit(False))
    return docs.where(quality.score(F.col("text"), model) >= 0.5)


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles that overlap by 80 per cent."""
    copies = near_dedup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that quote no item of the evaluation set."""
    found = decontamination.find_quotations(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where each document lies in the token files written from them."""
    return corpus_jobs.token_index(spark, docs)


STAGES = [
    ("quality", good_documents),
    ("near copies", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("mixing", mixed_documents),
    ("token files", token_files),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``source_dir``."""
    docs = corpus_jobs.documents(spark, source_dir)
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, source_dir), f"stage-{name.replace(' ', '-')}")
    return docs
