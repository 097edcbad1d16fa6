"""Ranked lexical search of documents for a set of queries."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from denialkit.llm.words import find_words, slices
from denialkit.session import cut_lineage

# Queries searched in one pass over the documents, by bytes of their texts.
QUERY_BYTES = 16 << 20
# Lists are short while they have together at most this share of a block's documents.
SHORT_SHARE = 0.5
# Documents in the first stretch of a traversal; each later one is four times as long.
FIRST_STRETCH = 256
PART_SCALE = 1_000_000_000

# A term is a run of ASCII letters and digits and of all other characters beyond ASCII.
_GAPS = np.ones(256, dtype=bool)
_GAPS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

BLOCK_COLUMNS = ("ids array<bigint>, n_terms array<bigint>, term array<int>, df array<bigint>, docs binary, tf binary")


@dataclass
class Queries:
    """Queries as numbers into one sorted vocabulary of term fingerprints."""

    ids: list[int]
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def _read_queries(rows: list[tuple[int, str]]) -> Queries:
    words = find_words(pa.array([t for _, t in rows], pa.string()), lower=True, gaps=_GAPS)
    vocabulary, number = np.unique(words.key, return_inverse=True)
    found = [np.unique(number[a:b], return_counts=True) for a, b in zip(words.first[:-1], words.first[1:])]
    return Queries([i for i, _ in rows], vocabulary, [t for t, _ in found], [n.astype(np.int64) for _, n in found])


def _query_blocks(queries: DataFrame, id_column: str, text_column: str) -> Iterator[Queries]:
    rows, size = [], 0
    wanted = queries.where(F.col(text_column).isNotNull()).select(F.col(id_column).cast("long"), text_column)
    for row in wanted.toLocalIterator():
        rows.append(tuple(row))
        size += len(row[1])
        if size > QUERY_BYTES:
            yield _read_queries(rows)
            rows, size = [], 0
    if rows:
        yield _read_queries(rows)


def _index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Posting lists of the vocabulary's terms, one row per block of documents.

    Within a block documents have the numbers of their places in ``ids``, by rising id.
    ``term`` and ``df`` give the lists' terms and lengths; ``docs`` and ``tf`` hold all lists in turn.
    """
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.take(pa.compute.sort_indices(batch, [("id", "ascending")]))
            n = batch.num_rows
            words = find_words(batch.column("text"), lower=True, gaps=_GAPS)
            spot = np.minimum(np.searchsorted(vocabulary, words.key), len(vocabulary) - 1)
            hit = vocabulary[spot] == words.key
            posting, tf = np.unique(spot[hit] * n + words.row_of_word()[hit], return_counts=True)
            term, df = np.unique(posting // n, return_counts=True)
            yield pa.record_batch({
                "ids": pa.array([batch.column("id")], pa.list_(pa.int64())),
                "n_terms": pa.array([np.diff(words.first)], pa.list_(pa.int64())),
                "term": pa.array([term], pa.list_(pa.int32())), "df": pa.array([df], pa.list_(pa.int64())),
                "docs": pa.array([(posting % n).astype("<u4").tobytes()], pa.binary()),
                "tf": pa.array([tf.astype("<u4").tobytes()], pa.binary())})

    return docs.mapInArrow(build, BLOCK_COLUMNS)


@dataclass
class Postings:
    """Lists of one block for the terms of one query: documents and what each adds to the score."""

    docs: list[np.ndarray]
    score: list[np.ndarray]


def top_of_block(lists: Postings, n_docs: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``k`` best of all, and their scores.

    ``floor`` is the score that ``k`` documents seen before reach.  The short lists are summed
    term by term into accumulators.  These then act as a single list, whose bound is the
    largest sum, beside the long lists: documents are visited in order over the lists that can
    lift a document over the floor alone, the other lists are only probed for documents
    that can still reach it, and the floor rises after each stretch.
    """
    order = np.argsort([len(d) for d in lists.docs], kind="stable")
    total = np.cumsum([len(lists.docs[i]) for i in order])
    n_short = max(1, int(np.searchsorted(total, SHORT_SHARE * n_docs, "right")))
    sums = np.zeros(n_docs, dtype=np.int64)
    for i in order[:n_short]:
        sums[lists.docs[i]] += lists.score[i]
    gathered = np.flatnonzero(sums)
    docs = [gathered, *[lists.docs[i] for i in order[n_short:]]]
    score = [sums[gathered], *[lists.score[i] for i in order[n_short:]]]

    bound = np.array([int(s.max(initial=0)) for s in score])
    by_bound = np.argsort(bound, kind="stable")
    reach = np.cumsum(bound[by_bound])
    best_docs, best = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    at, width = 0, FIRST_STRETCH
    while at < n_docs:
        to = min(n_docs, at + width)
        # Lists before this place can't reach the floor even together.
        first = int(np.searchsorted(reach, max(floor, 1), "left"))
        part = np.zeros(to - at, dtype=np.int64)
        for i in by_bound[first:]:
            lo, hi = np.searchsorted(docs[i], (at, to))
            part[docs[i][lo:hi] - at] += score[i][lo:hi]
        open_docs = np.flatnonzero(part)
        for j in range(first - 1, -1, -1):
            open_docs = open_docs[part[open_docs] + reach[j] >= floor]
            if not len(open_docs):
                break
            i = by_bound[j]
            spot = np.searchsorted(docs[i], open_docs + at)
            spot[spot == len(docs[i])] = 0
            hit = docs[i][spot] == open_docs + at if len(docs[i]) else np.zeros(len(open_docs), dtype=bool)
            part[open_docs[hit]] += score[i][spot[hit]]
        open_docs = open_docs[part[open_docs] >= max(floor, 1)]
        best_docs, best = np.append(best_docs, open_docs + at), np.append(best, part[open_docs])
        if len(best) >= k:
            keep = np.lexsort((best_docs, -best))[:k]
            best_docs, best = best_docs[keep], best[keep]
            floor = max(floor, int(best[-1]))
        at, width = to, width * 4
    return best_docs, best


def _search(blocks: DataFrame, queries: Queries, weight: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of each task for every query."""
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = [np.zeros(0, dtype=np.int64)] * len(queries.ids)
        scores = [np.zeros(0, dtype=np.int64)] * len(queries.ids)
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                doc_ids, length, term, df = (np.asarray(block[c].values) for c in ("ids", "n_terms", "term", "df"))
                docs = np.frombuffer(block["docs"].as_buffer(), dtype="<u4").astype(np.int64)
                tf = np.frombuffer(block["tf"].as_buffer(), dtype="<u4").astype(np.int64)
                norm = 100 - 75 + (75 * length * n_docs) // max(n_terms, 1)
                part = (PART_SCALE * tf) // (1000 * tf + 8 * norm[docs])
                ends = np.append(0, np.cumsum(df))
                place = np.full(len(weight), -1)
                place[term] = np.arange(len(term))
                for q, (terms, repeats) in enumerate(zip(queries.terms, queries.repeats)):
                    there = (place[terms] >= 0) & (weight[terms] > 0)
                    if not there.any():
                        continue
                    spots, factor = place[terms[there]], (weight[terms] * repeats)[there]
                    lists = Postings([docs[ends[s]:ends[s + 1]] for s in spots],
                                     [part[ends[s]:ends[s + 1]] * f for s, f in zip(spots, factor)])
                    floor = int(scores[q][-1]) if len(scores[q]) == k else 0
                    found, score = top_of_block(lists, len(doc_ids), k, floor)
                    both, all_scores = np.append(ids[q], doc_ids[found]), np.append(scores[q], score)
                    keep = np.lexsort((both, -all_scores))[:k]
                    ids[q], scores[q] = both[keep], all_scores[keep]
        sizes = [len(x) for x in ids]
        if sum(sizes):
            yield pa.record_batch({"query_id": pa.array(np.repeat(np.array(queries.ids, dtype=np.int64), sizes)),
                                   "id": pa.array(np.concatenate(ids)), "score": pa.array(np.concatenate(scores))})

    return blocks.mapInArrow(search, "query_id long, id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id",
                   text_column: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents that match each query best.

    Scores add up, over the query's terms with repeats, the term's rarity times its damped
    frequency in the document, less for long documents; they are whole numbers, so
    results don't depend on the order of sums.  Terms are runs of letters and digits, A-Z
    in lower case; all characters beyond ASCII count as letters.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``, only scores above 0; equal
    scores rank by id.  Ids are whole numbers.  Null texts, and texts without terms, match
    nothing.  A repeated row takes a rank of its own.  Each query needs its own id.  Queries are
    read in blocks of bounded size; the documents are read once for each block.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = docs.sparkSession.createDataFrame([], "query_id long, id long, score long")
    for block in _query_blocks(queries, query_id, query_text):
        if not len(block.vocabulary):
            continue
        blocks = cut_lineage(_index(texts, block.vocabulary), "search_blocks")
        n_docs, n_terms = blocks.select(F.explode("n_terms").alias("n")).agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        counts = blocks.select(F.explode(F.arrays_zip("term", "df")).alias("t")).groupBy("t.term").agg(F.sum("t.df")).collect()
        weight = np.zeros(len(block.vocabulary), dtype=np.int64)
        for term, df in counts:
            weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        found = found.unionByName(_search(blocks, block, weight, n_docs, n_terms or 0, k))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
