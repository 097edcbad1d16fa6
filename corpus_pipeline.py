"""Preparation of a document corpus for training, stage by stage.

``run`` applies the stages to the documents table.  Every stage but the last returns
documents with the columns it got; the last one returns packed token pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from denialkit.llm.columns import spare_name
from denialkit.llm.jaccard import keep_one_of_group, ngram_jaccard_join
from denialkit.llm.jobs import documents, tokenizer_file
from denialkit.llm.leaks import benchmark_leaks
from denialkit.llm.packing import pack_documents
from denialkit.llm.passages import drop_repeated_passages, repeated_passages
from denialkit.llm.quality import SPACES, check_lines
from denialkit.session import cut_lineage
from denialkit.sources.tables import table_path


def _with_text(docs: DataFrame, text: F.Column) -> DataFrame:
    """``docs`` with another text, and its length where a column states it."""
    docs = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that fail a rule, and documents that fail or lose too much."""
    verdict = spare_name(docs, "quality")
    checked = check_lines(docs, result=verdict).where(F.col(verdict)["kept"])
    return _with_text(checked, F.col(verdict)["cleaned"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_group(docs, ngram_jaccard_join(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents left without words go."""
    left = drop_repeated_passages(docs, repeated_passages(docs))
    return _with_text(left, F.col("text")).where(F.btrim("text", F.lit(SPACES)) != "")


def drop_leaked_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    leaks = benchmark_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    key = spare_name(docs, "row_key")
    return (docs.withColumn(key, F.xxhash64("doc_id", "text"))
            .join(leaks.select(F.col("row_key").alias(key)).distinct(), key, "left_anti").select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_leaked_questions),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each result stored before the next stage."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
