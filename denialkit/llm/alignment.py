"""Alignment of two tokenizers' tokens over the same texts."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from denialkit.llm.words import slices, text_buffer
from denialkit.session import cut_lineage

# How byte-level BPE cuts a text before merging: contractions, words, numbers, other signs, white space.
BYTE_BPE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Tokens after which a long text goes on as another stretch, beginning where both tokenizers cut.
STRETCH = 512
# Text bytes aligned at once.
PART_BYTES = 1 << 20

_VOCABULARIES: dict[str, Vocabulary] = {}


class Vocabulary:
    """A tokenizer whose tokens are known as bytes.

    Reads byte-level BPE rank files (``.tiktoken``) and sentencepiece models (``.model``).
    Names of special tokens inside a text are plain text.
    """

    def __init__(self, path: str):
        if path.endswith(".model"):
            self.pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            raw = []
            for i in range(self.pieces.vocab_size()):
                piece = self.pieces.id_to_piece(i)
                raw.append(bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i)
                           else piece.replace("▁", " ").encode())
        else:
            with open(path, "rb") as f:
                ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
            self.pieces = None
            self.ranks = tiktoken.Encoding("ranks", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={})
            raw = [b""] * (max(ranks.values()) + 1)
            for token, rank in ranks.items():
                raw[rank] = token
        self.token_bytes = pa.array(raw, pa.large_binary())
        self.size = np.array([len(x) for x in raw], dtype=np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in turn, a space before each, and how many each has."""
        if self.pieces is None:
            lists = [self.ranks.encode_ordinary(" " + t) for t in texts]
        else:
            lists = self.pieces.encode(texts, num_threads=1)
        count = np.array([len(x) for x in lists], dtype=np.int64)
        return np.fromiter((i for x in lists for i in x), dtype=np.int64, count=int(count.sum())), count


def vocabulary(path: str) -> Vocabulary:
    """The worker's vocabulary for a file, kept between tasks."""
    if path not in _VOCABULARIES:
        _VOCABULARIES[path] = Vocabulary(path)
    return _VOCABULARIES[path]


@dataclass
class Tokens:
    """Tokens of a batch: ``first[i]:first[i + 1]`` are text ``i``'s, ``end`` their last bytes' ends."""

    ids: np.ndarray
    end: np.ndarray
    first: np.ndarray


def _tokens(ids: np.ndarray, count: np.ndarray, size: np.ndarray) -> Tokens:
    return Tokens(ids, np.cumsum(size[ids]), np.append(0, np.cumsum(count)))


def _encode_both(texts: pa.Array, a: Vocabulary, b: Vocabulary) -> tuple[Tokens, Tokens]:
    """Tokens of all texts; a text that either tokenizer changes has none."""
    data, offsets = text_buffer(texts)
    full = np.flatnonzero(np.diff(offsets))
    plain = texts.take(pa.array(full)).to_pylist()
    same, found = np.ones(len(full), dtype=bool), []
    for vocab in (a, b):
        ids, count = vocab.encode(plain)
        joined = vocab.token_bytes.take(pa.array(ids))
        raw = np.frombuffer(joined.buffers()[2], dtype=np.uint8) if len(ids) else np.zeros(0, np.uint8)
        ends = np.append(0, np.cumsum(vocab.size[ids]))[np.append(0, np.cumsum(count))]
        for i, row in enumerate(full.tolist()):
            text = data[offsets[row]:offsets[row + 1]]
            token = raw[ends[i]:ends[i + 1]]
            same[i] &= len(token) == len(text) + 1 and token[0] == 32 and np.array_equal(token[1:], text)
        found.append((ids, count))
    out = []
    for vocab, (ids, count) in zip((a, b), found):
        all_counts = np.zeros(len(texts), dtype=np.int64)
        all_counts[full] = np.where(same, count, 0)
        out.append(_tokens(ids[np.repeat(same, count)], all_counts, vocab.size))
    return out[0], out[1]


def _stretches(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Where the merge begins: at each text, and in long texts at further common cuts."""
    count = np.diff(a.first)
    texts = np.flatnonzero(count)
    more = np.maximum(count[texts] // STRETCH - 1, 0)
    step = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    at = np.repeat(a.first[texts], more) + step * STRETCH - 1
    # Move every start on, all at once, until a token of both ends there.
    moving = np.arange(len(at))
    while len(moving):
        end = a.end[at[moving]]
        moving = moving[b.end[np.searchsorted(b.end, end)] != end]
        at[moving] += 1
    start_a = np.unique(np.concatenate([a.first[texts], at + 1]))
    start_a = start_a[start_a < len(a.ids)]
    before = np.append(0, a.end)[start_a]
    return start_a, np.searchsorted(b.end, before, "right")


def merge_tokens(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens in text order, and after which pairs both tokens end.

    One state, a place in A and one in B for every stretch of text, moves on in lockstep:
    each step links the two current tokens and passes the one that ends first, or both.
    Finished stretches leave the state.
    """
    at_a, at_b = _stretches(a, b)
    stop = np.append(at_a[1:], len(a.ids))
    # Both places only grow, so their sum gives each link a place of its own.
    total = len(a.ids) + len(b.ids)
    link_a, link_b = np.full(total, -1, dtype=np.int64), np.zeros(total, dtype=np.int64)
    cut = np.zeros(total, dtype=bool)
    while len(at_a):
        place = at_a + at_b
        link_a[place], link_b[place] = at_a, at_b
        end_a, end_b = a.end[at_a], b.end[at_b]
        cut[place] = end_a == end_b
        at_a, at_b = at_a + (end_a <= end_b), at_b + (end_b <= end_a)
        left = at_a < stop
        if not left.all():
            at_a, at_b, stop = at_a[left], at_b[left], stop[left]
    there = link_a >= 0
    return link_a[there], link_b[there], cut[there]


def _group_digests(a: Tokens, b: Tokens, cut_a: np.ndarray, cut_b: np.ndarray) -> list[str]:
    """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2``; empty without tokens."""
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    size_b, size_a = np.bincount(group_b), np.bincount(group_a)
    place_a = np.arange(len(a.ids)) + (np.cumsum(size_b) - size_b)[group_a]
    place_b = np.arange(len(b.ids)) + np.cumsum(size_a)[group_b]
    # Each token is written as its number and the sign after it.
    top = int(max(a.ids.max(initial=0), b.ids.max(initial=0))) + 1
    table = pa.array([f"{i}{sign}" for sign in ",|;" for i in range(top)], pa.large_string())
    written = np.zeros(len(a.ids) + len(b.ids), dtype=np.int64)
    written[place_a] = a.ids + top * cut_a
    written[place_b] = b.ids + 2 * top * cut_b
    data, offsets = text_buffer(table.take(pa.array(written)))
    begin = offsets[a.first + b.first]
    return [hashlib.sha256(data[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(begin.tolist(), begin[1:].tolist())]


BLOCK = ("ids array<{id}>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, "
         "digest array<string>, pair array<bigint>, times array<bigint>, size binary, number binary, repeats binary")


def _align_texts(texts: pa.Array, a_vocab: Vocabulary, b_vocab: Vocabulary) -> dict[str, np.ndarray]:
    """Figures per text, the distinct id pairs, and ``size[i]`` entries of text ``i`` that say
    which pairs (``number``) it has how often (``repeats``)."""
    a, b = _encode_both(texts, a_vocab, b_vocab)
    link_a, link_b, cut = merge_tokens(a, b)
    cut_a, cut_b = np.zeros(len(a.ids), dtype=bool), np.zeros(len(b.ids), dtype=bool)
    cut_a[link_a[cut]], cut_b[link_b[cut]] = True, True
    links = np.searchsorted(link_a, a.first)
    text = np.repeat(np.arange(len(texts)), np.diff(links))
    pair, number = np.unique(a.ids[link_a] * len(b_vocab.size) + b.ids[link_b], return_inverse=True)
    seen, repeats = np.unique(text * max(len(pair), 1) + number, return_counts=True)
    text, number = np.divmod(seen, max(len(pair), 1))
    return {"n_a": np.diff(a.first), "n_b": np.diff(b.first), "n_groups": np.diff(np.append(0, np.cumsum(cut_a))[a.first]),
            "n_links": np.diff(links), "digest": np.array(_group_digests(a, b, cut_a, cut_b), dtype=object), "pair": pair,
            "size": np.bincount(text, minlength=len(texts)).astype("<u4"), "number": number.astype("<u4"),
            "repeats": repeats.astype("<u4")}


def _align_blocks(docs: DataFrame, first: str, second: str) -> DataFrame:
    """One row per block of texts: figures per text, and the block's distinct id pairs with their links."""
    id_type = docs.schema["id"].dataType.simpleString()

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_vocab, b_vocab = vocabulary(first), vocabulary(second)
        for batch in slices(batches):
            # Tokens need many times their text's memory, so few texts are aligned at once.
            parts = [_align_texts(part.column("text"), a_vocab, b_vocab) for part in slices([batch], max_bytes=PART_BYTES)]
            pair, place = np.unique(np.concatenate([p["pair"] for p in parts]), return_inverse=True)
            at = np.cumsum([0, *(len(p["pair"]) for p in parts)])
            for part, start in zip(parts, at):
                part["number"] = place[start + part["number"]].astype("<u4")
            whole = {c: np.concatenate([p[c] for p in parts]) for c in parts[0] if c != "pair"}
            times = np.zeros(len(pair), dtype=np.int64)
            np.add.at(times, whole["number"], whole["repeats"])
            longs = {c: pa.array([whole[c]], pa.list_(pa.int64())) for c in ("n_a", "n_b", "n_groups", "n_links")}
            row = {"ids": pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("id")), **longs,
                   "digest": pa.array([whole["digest"]], pa.list_(pa.string())),
                   "pair": pa.array([pair], pa.list_(pa.int64())), "times": pa.array([times], pa.list_(pa.int64())),
                   **{c: pa.array([whole[c].tobytes()], pa.binary()) for c in ("size", "number", "repeats")}}
            yield pa.record_batch(row)

    return docs.mapInArrow(align, BLOCK.format(id=id_type)).withColumn("block", F.monotonically_increasing_id())


def _add_corpus_counts(blocks: DataFrame, id_type: str) -> DataFrame:
    """One row per text from blocks that carry the corpus-wide counts of their pairs."""
    kept = ("n_a", "n_b", "n_groups", "n_links")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {name: batch.column(name)[row] for name in batch.schema.names}
                size, number, repeats = (np.frombuffer(value[c].as_buffer() or b"", dtype="<u4").astype(np.int64)
                                         for c in ("size", "number", "repeats"))
                found = value["counts"].values
                known = np.asarray(value["pair"].values)
                total, best = np.zeros(len(known), dtype=np.int64), np.zeros(len(known), dtype=np.int64)
                if found is not None and len(found):
                    at = np.searchsorted(known, np.asarray(found.field("pair")))
                    total[at], best[at] = np.asarray(found.field("total")), np.asarray(found.field("best"))
                ends = np.append(0, np.cumsum(size))
                sums = [np.diff(np.append(0, np.cumsum(repeats * x[number]))[ends]) for x in (total, best)]
                yield pa.record_batch({"id": value["ids"].values, **{c: value[c].values for c in kept},
                                       "n_best": pa.array(sums[1]), "count_sum": pa.array(sums[0]),
                                       "groups_sha256": value["digest"].values})

    return blocks.mapInArrow(count, f"id {id_type}, {', '.join(f'{c} long' for c in kept)}, n_best long, count_sum long, "
                                    "groups_sha256 string")


def align_tokenizers(docs: DataFrame, first: str, second: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """How the tokens of two tokenizers, A and B, correspond in every text and in the corpus.

    Tokens are linked where their bytes overlap.  Byte positions where both tokenizers end a
    token cut a text into groups, the smallest units that translate into each other.  A pair
    of ids counts its links in the whole corpus.

    Returns per row ``id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best``
    (links of the pair most frequent for their B id, ties included), ``count_sum`` (the
    pairs' counts, summed over links) and ``groups_sha256``, the digest of the groups' ids.
    Both tokenizers see a space before the text.  A null or empty text, or one that a
    tokenizer can't give back byte for byte, has no tokens: zeros and an empty digest.
    Repeated rows count each time.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    width = len(vocabulary(second).size)
    blocks = cut_lineage(_align_blocks(rows, first, second), "token_links")
    pairs = blocks.select("block", F.explode(F.arrays_zip("pair", "times")).alias("p")).select("block", "p.*")
    totals = pairs.groupBy("pair").agg(F.sum("times").alias("total")).withColumn("b", F.col("pair") % width)
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    # Stored, so that a pair in very many blocks can be split when it is joined back.
    totals = cut_lineage(totals.join(highest, "b").select(
        "pair", "total", (F.col("total") == F.col("highest")).cast("long").alias("best")), "pair_totals")
    counts = (pairs.select("block", "pair").join(totals, "pair").groupBy("block")
              .agg(F.collect_list(F.struct("pair", "total", "best")).alias("counts")))
    return _add_corpus_counts(blocks.drop("times").join(counts, "block", "left"), rows.schema["id"].dataType.simpleString())
