"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)``, works on everything the stage before
kept, and returns documents with their columns unchanged; the last returns packed
token pieces. ``run`` writes every stage's result and reads it back for the next, so
a lost executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeforge.llm import line_dedup, line_quality, packing, phrase_index, simhash
from rangeforge.llm.common import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the line model finds likelier bad than good."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
    quality = line_quality.quality_of(line_quality.train(docs, labels))
    return docs.where(quality(F.coalesce("text", F.lit(""))) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep each repeated line only in its first document; ``n_chars`` follows the text."""
    joined = docs.join(line_dedup.keep_bitmaps(docs), "doc_id", "left")
    text = F.when(F.col("keep_bitmap").isNull(), F.col("text")).otherwise(line_dedup.kept_lines("text", "keep_bitmap"))
    n_chars = F.when(F.col("keep_bitmap").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long"))
    return joined.withColumn("text", text).withColumn("n_chars", n_chars).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    groups = simhash.near_duplicate_groups(simhash.fingerprints(docs))
    return docs.join(stored(groups.where("doc_id != component_id").select("doc_id"), "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    report = phrase_index.overlap_report(phrase_index.find_passages(docs, benchmark))
    return docs.join(stored(report.where("n_hit > 0").select("doc_id"), "contaminated"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of at most 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
