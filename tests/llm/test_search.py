"""Ranked search against a plain Python version that scores every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from denialkit.llm import search
from denialkit.llm.search import Postings, rank_documents, top_of_block
from tests.llm.texts import SCHEMA, odd_documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def score_all(docs, queries, k):
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n_docs, n_terms = sum(n > 0 for n in sizes), sum(sizes)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for query, text in queries:
        found = []
        for (i, c), n in zip(counts, sizes):
            norm = 25 + 75 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in terms_of(text) if c[t])
            if score > 0:
                found.append((-score, i))
        out += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("partitions, slice_bytes", [(1, 8 << 20), (7, 500)])
def test_ranks_equal_scoring_every_document(spark, monkeypatch, partitions, slice_bytes):
    monkeypatch.setattr(search, "slices", lambda batches: _cut(batches, slice_bytes))
    rows = odd_documents(long=3000)
    queries = [(1, prose(30, 3)), (2, "CAFÉ naïve 北京 word word"), (3, None), (4, "?!"), (5, "unheard-of"), (6, prose(4, 5) + " a a a")]
    got = rank_documents(spark.createDataFrame(rows, SCHEMA).repartition(partitions),
                         spark.createDataFrame(queries, "item_id long, text string"), k=10)
    assert sorted(map(tuple, got.collect())) == score_all([r[:2] for r in rows], queries, 10)


def _cut(batches, size):
    from denialkit.llm.words import slices
    return slices(batches, max_bytes=size)


def test_queries_are_read_in_blocks(spark, monkeypatch):
    docs = spark.createDataFrame(odd_documents(long=200), SCHEMA)
    queries = spark.createDataFrame([(i, prose(10, i)) for i in range(9)], "item_id long, text string")
    whole = sorted(map(tuple, rank_documents(docs, queries).collect()))
    monkeypatch.setattr(search, "QUERY_BYTES", 60)
    assert sorted(map(tuple, rank_documents(docs, queries).collect())) == whole


def test_empty_tables(spark):
    docs = spark.createDataFrame(odd_documents(long=200), SCHEMA)
    queries = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert rank_documents(docs.limit(0), queries).count() == 0
    assert rank_documents(docs, queries.limit(0)).count() == 0


def test_skipping_loses_no_document():
    rng = np.random.default_rng(4)
    for n_docs in (1, 40, 3000):
        for _ in range(20):
            docs = [np.flatnonzero(rng.random(n_docs) < share) for share in (.002, .01, .1, .5, .9)]
            score = [rng.integers(1, 50, len(d)) for d in docs]
            total = np.zeros(n_docs, dtype=np.int64)
            for d, s in zip(docs, score):
                total[d] += s
            found, best = top_of_block(Postings(docs, score), n_docs, 10, 0)
            want = [i for i in np.lexsort((np.arange(n_docs), -total))[:10] if total[i] > 0]
            assert found[np.lexsort((found, -best))].tolist() == want
            assert best.tolist() == total[found].tolist()
