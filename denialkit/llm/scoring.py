"""Scores of documents under a subword language model learned from the corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from denialkit.llm.lattice import Lattice, rank_scores, vocabulary
from denialkit.llm.words import find_words, signed, slices
from denialkit.session import cut_lineage

# Counts of words with this share of all tokens or more go to every task; the others are
# joined.  By their share, there are two million such words at most.
COMMON_SHARE = 1 / (1 << 21)
FOLD_WORDS = 3_000_000
SMOOTHING = 0.1
# Times the pieces' scores are fitted anew.
ROUNDS = 2


def piece_scores(used: np.ndarray) -> np.ndarray:
    """Natural log probabilities of pieces from how often they are used."""
    return np.log((used + SMOOTHING) / (used + SMOOTHING).sum())


def held_out(id_column: str) -> Column:
    """One document in ten, by its id; a null id is held out."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % 10 == 0


def _count_words(texts: DataFrame) -> DataFrame:
    """How often each lower-cased word occurs: ``key`` (its fingerprint), ``word``, ``n``."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def fold() -> pa.Table:
            return pa.concat_tables(held).group_by(["key", "word"]).aggregate([("n", "sum")]).rename_columns(
                ["key", "word", "n"])

        for batch in slices(batches):
            words = find_words(batch.column("text"), lower=True)
            key, first, n = np.unique(words.key, return_index=True, return_counts=True)
            raw = words.data.tobytes()
            word = pa.array([raw[a:b].lower() for a, b in zip(words.start[first].tolist(), words.end[first].tolist())],
                            pa.binary())
            held.append(pa.table({"key": signed(key), "word": word, "n": n.astype(np.int64)}))
            if sum(len(t) for t in held) > FOLD_WORDS:
                yield from fold().to_batches()
                held = []
        if held:
            yield from fold().to_batches()
    return (texts.select("text").mapInArrow(count, "key long, word binary, n long")
            .groupBy("key", "word").agg(F.sum("n").alias("n")))


def _fit_pieces(words: DataFrame, vocabulary_path: str) -> np.ndarray:
    """Log probabilities of the pieces, from how words that occur once in the corpus use them."""
    once = words.where("n = 1").select(F.col("word").cast("string").alias("text"))
    size = len(vocabulary(vocabulary_path))
    scores = rank_scores(size)
    for _ in range(ROUNDS):
        given = words.sparkSession.sparkContext.broadcast(scores)

        def use(batches: Iterable[pa.RecordBatch], given=given) -> Iterator[pa.RecordBatch]:
            lattice = Lattice(vocabulary(vocabulary_path), given.value)
            used = np.zeros(size)
            for batch in slices(batches):
                found = find_words(batch.column("text"))
                used += lattice.expected_pieces(found, np.arange(len(found.start)), np.ones(len(found.start)))
            yield pa.record_batch({"piece": np.flatnonzero(used).astype(np.int32), "n": used[used > 0]})

        pieces = once.mapInArrow(use, "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        used = np.zeros(size)
        used[pieces["piece"].to_numpy(dtype=np.int64)] = pieces["n"]
        scores = piece_scores(used)
    return scores


def score_documents(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Log10 probability of each whole text, lower-cased, as words and one end.

    Returns ``id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (smoothed frequencies of whole words) and ``score``.  The nine in ten
    documents not held out are learned from.

    ``score`` sums, for each word, over all its segmentations into the vocabulary's
    pieces; a word seen in training is one more piece of its own.  Known words give up
    part of their counts (absolute discounting), which weighs the other segmentations.
    A piece's first score falls with its rank; the final one is how often words that occur
    once in all training texts, which new words resemble, use it.  Every byte is a piece, so every text has a
    probability.  A null or empty text is one end.  Repeated rows score alike.

    Word counts are joined to the documents' words; counts of the most frequent words
    are sent to the tasks instead.
    """
    texts = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
             .withColumn("held_out", held_out("id")))
    training = texts.where(~F.col("held_out"))
    counts = cut_lineage(_count_words(training), "counts")
    words = counts.select("key", F.col("n").cast("double").alias("n"))
    ends = training.count()
    seen = words.agg(F.count("*").alias("types"), F.coalesce(F.sum("n"), F.lit(0.0)).alias("n"),
                     F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).first()
    total = seen["n"] + ends
    whole = total + SMOOTHING * (seen["types"] + (ends > 0) + 1)
    discount = (seen["once"] + SMOOTHING) / (seen["once"] + 2 * seen["twice"] + 2 * SMOOTHING)
    mass = max(1.0, total)
    new = (discount * seen["types"] + SMOOTHING) / mass
    common = words.where(F.col("n") >= total * COMMON_SHARE).toPandas().sort_values("key")
    known = docs.sparkSession.sparkContext.broadcast(
        (common["key"].to_numpy(np.int64), common["n"].to_numpy(float), _fit_pieces(counts, vocabulary_path)))
    end_base = float(np.log10((ends + SMOOTHING) / whole))
    end_score = float(np.log10((ends + SMOOTHING) / (mass + SMOOTHING)))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times, scores = known.value
        lattice = Lattice(vocabulary(vocabulary_path), scores)
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            words = find_words(batch.column("text"), lower=True)
            key, first, word = np.unique(words.key, return_index=True, return_inverse=True)
            key = signed(key)
            spelled = lattice.score_words(words, first) / np.log(10)
            at = np.minimum(np.searchsorted(keys, key), max(0, len(keys) - 1))
            there = keys[at] == key if len(keys) else np.zeros(len(key), dtype=bool)
            base, own = np.zeros(len(key)), np.zeros(len(key))
            count = times[at[there]]
            base[there] = np.log10((count + SMOOTHING) / whole)
            own[there] = np.log10((count - discount) / mass + new * 10 ** spelled[there])
            n, of = batch.num_rows, words.row_of_word()
            rare = ~there[word]
            yield pa.record_batch({
                "row": np.arange(row, row + n), "id": batch.column("id"), "held_out": batch.column("held_out"),
                "n_words": np.diff(words.first), "n_common": np.bincount(of[~rare], minlength=n),
                "common": np.bincount(of, base[word], n), "score": np.bincount(of, own[word], n) + end_score,
                "rare": pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(np.bincount(of[rare], minlength=n))).astype(np.int32),
                    pa.StructArray.from_arrays([key[word[rare]], spelled[word[rare]].astype(np.float32)],
                                               ["key", "spelled"]))})
            row += n

    kind = texts.schema["id"].dataType.simpleString()
    scored = cut_lineage(texts.mapInArrow(
        score, f"row long, id {kind}, held_out boolean, n_words long, n_common long, common double, score double, "
               "rare array<struct<key: long, spelled: float>>"), "scores")
    n = F.coalesce("n", F.lit(0.0))
    # Adding logs keeps words of tiny probability from becoming zero.
    spelled = F.col("spelled") + float(np.log10(new))
    own = F.when(n > 0, F.log10((n - discount) / mass + F.pow(F.lit(10.0), spelled))).otherwise(spelled)
    rare = (scored.select("row", F.inline("rare")).join(words, "key", "left")
            .groupBy("row").agg(F.count("n").alias("n_rare"), F.sum(own).alias("rare_own"),
                                F.sum(F.log10((n + SMOOTHING) / F.lit(whole))).alias("rare_base")))
    return (scored.drop("rare").join(rare, "row", "left")
            .select("id", "held_out", (F.col("n_words") + 1).alias("n_tokens"),
                    (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
                    F.lit(int(total)).cast("long").alias("train_tokens"),
                    (F.col("common") + F.coalesce("rare_base", F.lit(0.0)) + end_base).alias("base_score"),
                    (F.col("score") + F.coalesce("rare_own", F.lit(0.0))).alias("score")))
