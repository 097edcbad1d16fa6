"""Packing of tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from denialkit.llm.token_ids import encoder
from denialkit.llm.words import SLICE_BYTES, slices
from denialkit.session import cut_lineage


class _Stock:
    """Pieces left by length, and the sums of two lengths that are both in stock."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64).copy()
        self.there = self.left > 0
        n = len(counts)
        self.pairs = np.zeros(2 * n, dtype=np.int64)
        for a in np.flatnonzero(self.there):
            self.pairs[a:a + n] += self.there

    def take(self, length: int, times: int) -> None:
        self.left[length] -= times
        if not self.left[length]:
            n = len(self.left)
            self.pairs[length:length + n] -= 2 * self.there
            self.pairs[2 * length] += 1
            self.there[length] = False

    def exact(self, gap: int) -> list[int]:
        """One, two or three lengths in stock that fill ``gap`` exactly, if there are any."""
        if self.there[gap]:
            return [gap]
        if self.pairs[gap] and (pair := self._pair(gap)):
            return pair
        for a in (np.flatnonzero(self.there[1:gap] & (self.pairs[gap - 1:0:-1] > 0)) + 1)[::-1].tolist():
            if pair := self._pair(gap - a, a):
                return [a, *pair]
        return []

    def _pair(self, gap: int, taken: int = 0) -> list[int]:
        """Two lengths that fill ``gap``, once a piece of the length ``taken`` is gone."""
        a = np.flatnonzero(self.there[1:gap] & self.there[gap - 1:0:-1]) + 1
        enough = self.left[a] - (a == taken) > (2 * a == gap)
        a = a[enough & (self.left[gap - a] > (gap - a == taken))]
        return [int(a[-1]), gap - int(a[-1])] if len(a) else []


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Which lengths go together: patterns of lengths and how many sequences use each.

    The longest piece left opens a sequence.  Its gap is filled exactly by one, two or
    three lengths in stock; if none do, the longest piece that fits goes in and the rest
    of the gap is tried again.  A pattern is used as often as its stock lasts, so the
    work depends on the number of lengths, not of pieces.
    """
    stock = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        stock[length] = n
    stock = _Stock(stock)
    plan = []
    while stock.there.any():
        pattern: list[int] = []
        gap = capacity
        # Pieces are set aside while the pattern grows, so that each is counted once.
        while gap:
            fit = stock.exact(gap) if pattern else []
            if not fit:
                below = np.flatnonzero(stock.there[:gap + 1])
                if not len(below):
                    break
                fit = [int(below[-1])]
            for length in fit:
                stock.take(length, 1)
            pattern += fit
            gap -= sum(fit)
        more = min(int(stock.left[x]) // pattern.count(x) for x in set(pattern))
        for length in set(pattern) if more else ():
            stock.take(length, more * pattern.count(length))
        plan.append((pattern, more + 1))
    return plan


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of at most ``capacity``.

    Rows: ``id``, ``piece``, ``start``, ``length``, ``ids_crc32`` of the unsigned 32-bit
    little-endian ids, and the piece's ``rank`` among those of its length made by ``task``.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_path)
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in slices(batches, max_bytes=SLICE_BYTES // 2):
            ids, first = tokens.encode(batch.column("text"))
            size = np.diff(first) + 1
            parts = -(-size // capacity)
            row = np.repeat(np.arange(len(size)), parts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
            start = piece * capacity
            length = np.minimum(size[row] - start, capacity)
            closed = np.insert(ids.astype("<u4"), first[1:], end_id)
            begin = first[row] + row + start
            raw = memoryview(closed).cast("B")
            crc = [zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(begin.tolist(), length.tolist())]
            order = np.argsort(length, kind="stable")
            of, at, n = np.unique(length, return_index=False, return_inverse=True, return_counts=True)
            rank = np.empty(len(row), dtype=np.int64)
            rank[order] = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            rank += seen[length]
            seen[of] += n
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(row)), "piece": piece.astype(np.int32), "start": start,
                "length": length, "ids_crc32": pa.array(crc, pa.int64()), "rank": rank,
                "task": np.full(len(row), TaskContext.get().partitionId(), dtype=np.int32)})

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(pieces, f"id {kind}, piece int, start long, length long, ids_crc32 long, "
                                    "rank long, task int")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place all documents in few sequences of at most ``capacity`` tokens.

    Returns the rows of ``token_pieces`` with ``sequence_id`` and ``offset``.  Only longer
    documents are cut.  A null or empty text is one end token.  Repeated rows are packed
    like any others; an empty table gives no rows.

    Only the count of pieces by length (``capacity`` numbers at most) reaches the Spark
    driver, which plans patterns of lengths.  The n-th piece of a length then takes the
    n-th place the plan has for it.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer_path, capacity, end_id, id_column, text_column), "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places, sequence = [], 0
    taken = dict.fromkeys(counts, 0)
    for pattern, times in plan_sequences(counts, capacity):
        offset = 0
        for length in pattern:
            places.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(places), dtype=np.int64).reshape(-1, 4)
    plan = docs.sparkSession.sparkContext.broadcast(table)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, begin, sequence, offset = plan.value.T
        key = (length << 48) + begin
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(key, (batch.column("length").to_numpy() << 48) + rank, "right") - 1
            columns = {c: batch.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")}
            yield pa.record_batch(columns | {"sequence_id": sequence[at] + rank - begin[at], "offset": offset[at]})

    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    kind = pieces.schema["id"].dataType.simpleString()
    return (pieces.join(by_task.select("task", "length", before.alias("before")), ["task", "length"])
            .withColumn("rank", F.col("rank") + F.col("before")).drop("before", "task")
            .mapInArrow(place, f"id {kind}, piece int, start long, length long, ids_crc32 long, "
                               "sequence_id long, offset long"))
