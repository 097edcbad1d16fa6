"""The corpus operators applied to a folder of tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from denialkit.llm.alignment import align_tokenizers
from denialkit.llm.jaccard import ngram_jaccard_join
from denialkit.llm.leaks import benchmark_leaks
from denialkit.llm.licenses import license_notices
from denialkit.llm.mixing import mix_documents, share_out, word_count
from denialkit.llm.packing import pack_documents
from denialkit.llm.pages import main_texts
from denialkit.llm.passages import cluster_passages, repeated_passages
from denialkit.llm.quality import check_lines
from denialkit.llm.scoring import score_documents
from denialkit.llm.search import rank_documents
from denialkit.llm.sharding import assign_shards
from denialkit.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies: nine tenths of all three-word shingles shared."""
    found = ngram_jaccard_join(documents(spark, data_dir), words=3, similarity=(9, 10))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has already, and their clusters."""
    found = cluster_passages(repeated_passages(documents(spark, data_dir)))
    return found.select(F.col("id").alias("doc_id"), "start", "stop", "n_words",
                        F.col("kept_id").alias("kept_doc_id"), "cluster")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 2048."""
    found = pack_documents(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))
    return found.withColumnRenamed("id", "doc_id")


def leaked_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, and which."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return benchmark_leaks(documents(spark, data_dir), benchmark).drop("row_key").withColumnRenamed("id", "doc_id")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a subword model of the corpus."""
    found = score_documents(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))
    return found.withColumnRenamed("id", "doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-based quality verdict of every document, with its counts."""
    checked = check_lines(documents(spark, data_dir))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return checked.select("doc_id", *[f"quality.{c}" for c in counts])


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 equal shards, and its shard if there were 25."""
    placed = assign_shards(documents(spark, data_dir), [1.0] * 24)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"),
                         "shard", "slot", "grown_shard")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(spark.read.parquet(table_path(data_dir, "pages"))).withColumnRenamed("id", "page_id")


def licenses_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(documents(spark, data_dir)).withColumnRenamed("id", "doc_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents mixed to one and a half times the corpus, with more of the preferred sources.

    Sources in order of their names (null last) weigh 5, 2, 1 and so on again; none is
    taken more than twice."""
    docs = documents(spark, data_dir)
    sizes = {r.source: r.size for r in docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("size")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets = share_out(sizes, weights, total=1.5 * sum(sizes.values()), most=2)
    mixed = mix_documents(docs, {"source": targets}, most=2)
    known = spark.createDataFrame([(s, sizes[s], targets[s]) for s in order],
                                  "source string, source_size long, target double").withColumnRenamed("source", "name")
    return (mixed.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name")))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "copies"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = rank_documents(documents(spark, data_dir), items)
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def token_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How byte-level BPE tokens and sentencepiece tokens correspond in every document."""
    found = align_tokenizers(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken"),
                             tokenizer_file("piece_bpe_32k.model"))
    return found.withColumnRenamed("id", "doc_id")
