"""The corpus operators as jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder holding ``documents.parquet`` (and
``labels.parquet`` or ``benchmark.parquet`` where it needs them) and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination, exact_dedup, language_id, license_scan, mixing, near_dedup, packing, personal_data, quality, scoring, token_files,
)
from tillroll.llm.shared import bucket_of, run_folder

# Ends every document in the token files, and in packed sequences.
END_ID = 2
PACKED_END_ID = 0


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words taken of every document so that the sources meet their target weights."""
    return mixing.mixture(documents(spark, source_dir)).drop("source")


def find_exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of identical texts and the document that stays of each."""
    return exact_dedup.exact_copies(spark, f"{source_dir}/documents.parquet", run_folder(spark, "copies"))


def find_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose word pairs overlap by 80 per cent or more."""
    return near_dedup.near_duplicates(documents(spark, source_dir), words=2)


def score_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every text, learned from six of seven documents."""
    return scoring.score_texts(documents(spark, source_dir), bucket_of(F.col("doc_id"), 7) == 2)


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every text, learned from four of five documents."""
    return language_id.identify_languages(documents(spark, source_dir), bucket_of(F.col("doc_id"), 5) == 0)


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score of every text, learned from the labels of two of three documents."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return quality.score_quality(documents(spark, source_dir), labels, bucket_of(F.col("doc_id"), 3) == 1)


def find_benchmark_quotations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that quote items of the evaluation set, within a tenth of edits."""
    return decontamination.find_quotations(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def find_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices quoted in documents."""
    return license_scan.find_licenses(documents(spark, source_dir))


def write_and_read_tokens(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every text written to files and read back: where each document lies and its checksum.

    ``tokenizer`` is a file of the tokenizers library, by default the 49k word vocabulary in ``TOKENIZER_DIR``.
    """
    return token_index(spark, documents(spark, source_dir), tokenizer)


def token_index(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    path = run_folder(spark, "token-files")
    token_files.write_token_files(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)
    return token_files.read_token_index(spark, path)


def pack_sequences(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens: where each piece lies and its checksum.

    ``tokenizer`` is a byte-level file of the tokenizers library, by default the 50k vocabulary in ``TOKENIZER_DIR``.
    """
    file = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(documents(spark, source_dir), file, PACKED_END_ID)


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data and revealing terms in every text: counts, spans, their digest and the text without them."""
    found = personal_data.personal_data(documents(spark, source_dir))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    values = F.filter("found", lambda s: s["kind"] != personal_data.TERM)
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(written(values), 256).alias("base_sha256"), written(F.col("found")).alias("spans"), "sanitised",
    )
