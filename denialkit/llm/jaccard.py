"""Join of documents whose word n-grams overlap."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from denialkit.llm.columns import spare_name
from denialkit.llm.linking import KEY_SCHEMA, components, fold_keys, key_links, link_similar
from denialkit.llm.membership import bitmap_of, holds
from denialkit.llm.words import combine, find_words, mix, shingle_sets, signed, slices
from denialkit.session import cut_lineage, free_shuffle_files

# Up to this many differing shingles, keys are pairs of a set's smallest shingles.
SMALL_DIFFERENCE = 9
# Chance to miss a pair at the very threshold that the parts of larger sets may leave.
MISSED = 1e-9
# Parts of larger sets have about so many shingles or more; those with fewer than the
# second number make no key.
PART_SHINGLES = 7
PART_LEAST = 3
# Keys of a set in one size band, unless more shingles than that may differ.
MOST_KEYS = 160


def set_key(values: np.ndarray) -> int:
    """Fingerprint of a set of shingles; 0 for the empty set."""
    return int(combine(np.array([mix(values).sum(dtype=np.uint64), len(values)], dtype=np.uint64), 2)[0]) \
        if len(values) else 0


def _difference(total: int, num: int, den: int) -> int:
    """Most elements by which two sets of ``total`` elements together may differ."""
    return total * (den - num) // (den + num)


def _bands(num: int, den: int, to: int) -> Iterator[int]:
    """Upper size limits of the size bands that reach ``to``.  The first band holds
    all sizes at which few shingles may differ."""
    limit = 1
    while _difference(2 * (limit + 1), num, den) <= SMALL_DIFFERENCE:
        limit += 1
    yield limit
    while limit < to:
        limit = limit * 13 // 10
        yield limit


@lru_cache(maxsize=None)
def _dealing(low: int, limit: int, num: int, den: int) -> tuple[int, int, int]:
    """How often sets of ``low`` to ``limit`` shingles are dealt into parts, into how many,
    and how many shingles a part needs to make a key.

    With one part more than shingles may differ, some part is always equal, but small parts
    are often equal by chance.  So parts are as large as they can be while similar sets have
    an equal one but for a chance of ``MISSED``.  Smaller sets are dealt several times, since
    they need more such parts.
    """
    def missed(times: int, parts: int) -> float:
        worst = 0.0
        for size in (low, limit):
            differ = _difference(2 * size, num, den)
            common = size - (differ + 1) // 2
            few = sum(math.comb(common, k) * (parts - 1.0) ** -k for k in range(PART_LEAST)) * (1 - 1 / parts) ** common
            worst = max(worst, (1 - (1 - 1 / parts) ** differ * (1 - few)) ** (times * parts))
        return worst

    most = _difference(2 * limit, num, den) + 1
    best = 1, most, 1
    for times in range(1, MOST_KEYS):
        parts = next((p for p in range(2, most) if missed(times, p) <= MISSED), None)
        if parts is not None:
            if times * parts > max(most, MOST_KEYS):
                break
            best = times, parts, PART_LEAST
        if limit >= PART_SHINGLES * best[1]:
            break
    return best


def blocking_keys(values: np.ndarray, num: int, den: int) -> np.ndarray:
    """Keys of which two different sets of similarity ``num / den`` or more share one.

    Small sets: two such sets have two shingles in common among the smallest of each,
    so every pair of those is a key.  Larger sets: shingles are dealt into parts, of which
    some are equal in both (see ``_dealing``), and a part's content is a key.  A set has the
    keys of its own size band and, near the upper limit, of the next.
    """
    n = len(values)
    partner = n * den // num
    if not n or _difference(n + partner, num, den) == 0:
        return np.zeros(0, dtype=np.uint64)
    keys, low = [], 0
    for limit in _bands(num, den, partner):
        if low < partner and n <= limit:
            if low == 0:
                head = mix(values[:n - -(-n * num // den) + 2])
                i, j = np.triu_indices(len(head), 1)
                keys.append(mix(head[i] * np.uint64(3) + head[j]))
            else:
                times, parts, least = _dealing(low * num // den, limit, num, den)
                time = np.repeat(np.arange(times, dtype=np.uint64), n)
                every = mix(np.tile(values, times) + time)
                part = (every >> np.uint64(20)) % np.uint64(parts) + time * np.uint64(parts)
                order = np.argsort(part, kind="stable")
                part = part[order]
                cut = np.flatnonzero(np.diff(part, prepend=np.uint64(times * parts)))
                sums = np.add.reduceat(mix(every[order]), cut)
                own = mix(sums + part[cut] * np.uint64(0x9E3779B1) + np.uint64(limit))
                keys.append(own[np.diff(cut, append=len(every)) >= least])
        low = limit
    return np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64)


def _sets(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in slices(batches):
        yield batch, list(shingle_sets(find_words(batch.column("text"), lower=True), words))


def ngram_jaccard_join(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       words: int = 5, similarity: tuple[int, int] = (4, 5)) -> DataFrame:
    """Group documents linked by equal or similar sets of lower-cased word n-grams.

    Two documents link when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``similarity``, a fraction (numerator, denominator).  Returns a
    row per input row: ``id``, ``row_key`` (hash of id and text), ``n_shingles``,
    ``component_id``, the smallest id reachable by links, its own included, and
    ``group_key``, which tells groups apart even if ids repeat.

    A text of fewer words has its whole sequence as one shingle.  A null, empty or blank
    text has none and links with nothing.  Repeated rows link like any equal texts.  A
    null id is passed over as smallest id unless the group has no other.

    Equal sets are folded into one.  Blocking keys that similar sets must share gather
    candidates, each block is searched with a signature tree, and groups are the
    connected components of the verified links.
    """
    num, den = similarity
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, words):
            yield pa.record_batch({
                "id": batch.column("id"), "row_key": batch.column("row_key"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "node": signed(np.array([set_key(s) for s in sets], dtype=np.uint64))})

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for _, sets in _sets(batches, words):
                own = [blocking_keys(s, num, den) for s in sets]
                node = np.array([set_key(s) for s in sets], dtype=np.uint64)
                yield np.concatenate(own), np.repeat(node, [len(k) for k in own])
        return fold_keys(parts())

    kind = texts.schema["id"].dataType.simpleString()
    rows = cut_lineage(texts.withColumn("row_key", F.xxhash64("id", "text"))
                       .mapInArrow(digest, f"id {kind}, row_key long, n_shingles long, node long"), "digests")
    blocks = components(key_links(texts.select("text").mapInArrow(keys, KEY_SCHEMA)))
    # The keys are by far the largest shuffle, and the sets are about to follow.
    free_shuffle_files(docs.sparkSession)
    wanted = bitmap_of(blocks, "node")

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches, words):
            node = np.array([set_key(s) for s in sets], dtype=np.uint64)
            _, first = np.unique(node, return_index=True)
            use = first[holds(wanted.value, node[first])]
            yield pa.record_batch({"node": signed(node[use]),
                                   "shingles": pa.array([signed(sets[i]) for i in use], pa.list_(pa.int64()))})

    sets = (texts.select("text").mapInArrow(candidates, "node long, shingles array<long>")
            .join(blocks.withColumnRenamed("component", "block"), "node"))
    groups = components(link_similar(sets, num, den))
    rows = (rows.join(groups, "node", "left")
            .withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))))
    least = rows.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    return (rows.join(least, "component", "left")
            .select("id", "row_key", "n_shingles", F.coalesce("least", "id").alias("component_id"),
                    F.col("component").alias("group_key")))


def keep_one_of_group(docs: DataFrame, groups: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each of the ``groups`` found in them.
    Documents without words are in no group and stay."""
    key, fate = spare_name(docs, "row_key"), spare_name(docs, "fate")
    row = F.struct("id", "row_key")
    first = groups.where("group_key is not null").groupBy("group_key").agg(F.min(row).alias("first"), F.count("*").alias("n"))
    many = groups.join(first.where("n > 1"), "group_key")
    # A row that repeats the kept one can't be told from it by its key.
    kept = F.max(row.eqNullSafe(F.col("first")))
    fates = many.groupBy(F.col("row_key").alias(key)).agg(
        F.when(~kept, "drop").when(F.count("*") > 1, "once").otherwise("keep").alias(fate))
    marked = docs.withColumn(key, F.xxhash64(id_column, text_column)).join(fates.where(F.col(fate) != "keep"), key, "left")
    once = marked.where(F.col(fate) == "once").dropDuplicates([key])
    return marked.where(F.col(fate).isNull()).union(once).select(docs.columns)
