"""Removal of passages that repeat across documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from denialkit.llm.columns import spare_name
from denialkit.llm.linking import components
from denialkit.llm.membership import bitmap_of, holds
from denialkit.llm.words import Words, combine, find_words, mix, signed, slices
from denialkit.session import briefly_stored, cut_lineage, free_shuffle_files

SHINGLE = 5
# Candidates are windows of 25 words, one beginning at every word.  Passages of 50 words or
# more that share four fifths of their shingles always have such a window in common without
# a change, whose bands are all equal.
WINDOW = 25
BANDS = 2
# A band has two MinHash values of the window's shingles, which tell a passage made of phrases
# that are older than itself from those phrases.
ROWS = 2
# Up to so many places that share a band are all compared with each other.  Those of a more
# common band are compared with its first place only, which may lie in another passage around
# the same phrase.  Texts with such a band are therefore matched again by windows as long as
# the shortest passage, in which a phrase seldom decides all values of a band.
FEW_PLACES = 8
WIDE_WINDOW = 50
WIDE_BANDS = 6
WIDE_ROWS = 3
# Places are compared in buckets by their key, one for so many bytes of text (some 250,000 places).
BUCKET_BYTES = 4 << 20
# Of a key with more places than this in one slice of the texts, only the first ones go to its bucket.
CROWD = 64
# Bits of the filter of texts with common bands: 16 MB.
TEXT_BITS = 1 << 27
# Collisions this close in the kept copy (as a power of two) and equally far apart count once.
NEAR_BITS = 5
# Kept copies are fetched in blocks of 64 words, from one before a match to two after it.
BLOCK_BITS = 6
# A match goes on over so many differing words at most; what follows a longer difference
# is a passage of its own.
GAP = 8
# Passages that cover the same 16 words of a text belong to one cluster.
PART_WORDS = 16
# Matches looked at together, to bound a task's memory.
MATCHES = 1 << 14
_PLACE = np.uint64(63)


def _slide(values: np.ndarray, n: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``n`` consecutive values."""
    width = 1
    while width < n:
        step = min(width, n - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def band_keys(words: Words, window: int = WINDOW, bands: int = BANDS,
              rows: int = ROWS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, position in the text and key of the bands of all windows.

    Windows in a row that take a band's values from the same shingles give one key; its
    position is that of the first value's shingle.
    """
    row = words.row_of_word()
    n = len(row) - window + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    shingles = combine(words.key, SHINGLE)
    place = np.arange(len(row)) - words.first[row]
    # The last bits of a value tell where in the window its shingle is.
    last = place[:len(shingles)].astype(np.uint64) & _PLACE
    whole = row[:n] == row[window - 1:]
    found = []
    for band in range(bands):
        least = [_slide(mix(shingles + np.uint64(rows * band + i)) & ~_PLACE | last, window - SHINGLE + 1, np.minimum)
                 for i in range(rows)]
        new = np.append(True, ~whole[:-1])
        for values in least:
            new[1:] |= values[1:] != values[:-1]
        at = np.flatnonzero(new & whole)
        values = np.stack([x[at] for x in least], 1)
        begin = place[at]
        found.append((row[at], begin + ((values[:, 0] - begin.astype(np.uint64)) & _PLACE).astype(np.int64),
                      combine((values | _PLACE).ravel(), rows)[::rows] + np.uint64(band)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _short_keys(words: Words) -> np.ndarray:
    """Half of each word's fingerprint, never 0."""
    return (words.key >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two texts share from their beginnings on."""
    n, at, size = min(len(a), len(b)), 0, 64
    while at < n:
        differ = a[at:min(n, at + size)] != b[at:min(n, at + size)]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, size = at + size, size * 4
    return n


def _next_equal(a: np.ndarray, b: np.ndarray) -> tuple[int, int] | None:
    """The nearest places, after ``GAP`` words at most, from which a shingle is equal."""
    same = a[:GAP + SHINGLE, None] == b[None, :GAP + SHINGLE]
    n, m = same.shape[0] - SHINGLE + 1, same.shape[1] - SHINGLE + 1
    if n < 1 or m < 1 or np.count_nonzero(same) < SHINGLE:
        return None
    found = same[:n, :m].copy()
    for k in range(1, SHINGLE):
        found &= same[k:n + k, k:m + k]
    x, y = np.nonzero(found)
    if not len(x):
        return None
    best = int((x + y).argmin())
    return int(x[best]), int(y[best])


def _runs_from(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs of equal words, from the beginnings on: place in ``a``, place in ``b``, length."""
    runs, i, j = [], 0, 0
    while True:
        n = _equal_words(a[i:], b[j:])
        runs.append((i, j, n))
        i, j = i + n, j + n
        gap = _next_equal(a[i:i + GAP + SHINGLE], b[j:j + GAP + SHINGLE])
        if gap is None:
            return runs
        i, j = i + gap[0], j + gap[1]


def align(text: np.ndarray, kept: np.ndarray, at: int, start: int) -> np.ndarray:
    """Runs of equal words around ``text[at]`` and ``kept[start]``, in order."""
    right = _runs_from(text[at:], kept[start:])
    left = _runs_from(text[:at][::-1], kept[:start][::-1])
    n = left[0][2]
    runs = [(at - i - k, start - j - k, k) for i, j, k in left[:0:-1]]
    runs.append((at - n, start - n, n + right[0][2]))
    runs += [(at + i, start + j, k) for i, j, k in right[1:]]
    return np.array(runs, dtype=np.int64)


def similar_spans(runs: np.ndarray, num: int, den: int, min_words: int) -> list[tuple[int, int]]:
    """Spans of ``min_words`` words or more, from a run's beginning to a run's end, whose
    shingles are similar to the kept copy's."""
    if runs[-1, 0] + runs[-1, 2] - runs[0, 0] < min_words:
        return []
    first, other, n = runs.T
    if len(runs) == 1:
        return [(int(first[0]), int(first[0] + n[0]))]
    shared = np.cumsum(np.maximum(0, n - SHINGLE + 1))
    spans: list[tuple[int, int]] = []
    for i in range(len(runs)):
        size = (first + n)[i:] - first[i]
        both = shared[i:] - (shared[i - 1] if i else 0)
        every = size + (other + n)[i:] - other[i] - 2 * (SHINGLE - 1) - both
        good = np.flatnonzero((size >= min_words) & (den * both >= num * every))
        if len(good):
            spans.append((int(first[i]), int(first[i] + size[good[-1]])))
            if good[-1] == len(size) - 1:
                break
    return spans


def _heads(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    head = np.ones(len(columns[0]), dtype=bool)
    head[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return head


def _join_blocks(apart: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All blocks in one array, and where each begins and ends.  Zeros part those that are
    ``apart`` from the block before."""
    words = words.cast(pa.large_binary())
    ends = np.frombuffer(words.buffers()[1], dtype=np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], dtype=np.uint8)[ends[0]:ends[-1]].view(np.uint32)
    size = np.diff(ends) // 4
    before = np.cumsum(apart) * (2 * GAP + SHINGLE)
    joined = np.zeros(len(data) + before[-1], dtype=np.uint32)
    joined[np.arange(len(data)) + np.repeat(before, size)] = data
    begin = np.cumsum(size) - size + before
    return joined, begin, begin + size


def _words_from(words: np.ndarray, at: np.ndarray, step: int, size: int, begin: np.ndarray, end: np.ndarray,
                none: int) -> np.ndarray:
    """``size`` words from each place on, or back from it; ``none`` outside its text."""
    place = at[:, None] + step * np.arange(size)
    inside = (place >= begin[:, None]) & (place < end[:, None])
    return np.where(inside, words[np.clip(place, 0, len(words) - 1)], np.uint32(none))


def _may_repeat(text: tuple[np.ndarray, ...], kept: tuple[np.ndarray, ...], min_words: int) -> np.ndarray:
    """Whether a match is more than one run of fewer than ``min_words`` equal words.

    ``text`` and ``kept`` have the words of all texts and, for each match, its place and
    where its text begins and ends.
    """
    total, more = np.zeros(len(text[1]), dtype=np.int64), np.zeros(len(text[1]), dtype=bool)
    for step in (1, -1):
        sides = [(words, at - (step < 0), begin, end, none) for (words, at, begin, end), none in ((text, 2), (kept, 0))]
        a, b = (_words_from(words, at, step, 64, begin, end, none) for words, at, begin, end, none in sides)
        differ = a != b
        run = np.where(differ.any(1), differ.argmax(1), 64)
        total += run
        a, b = (_words_from(words, at + step * run, step, GAP + SHINGLE, begin, end, none)
                for words, at, begin, end, none in sides)
        same = a[:, :, None] == b[:, None, :]
        shingle = same[:, :GAP + 1, :GAP + 1].copy()
        for k in range(1, SHINGLE):
            shingle &= same[:, k:GAP + 1 + k, k:GAP + 1 + k]
        more |= (run == 64) | shingle.any((1, 2))
    return more | (total >= min_words)


def _spans_of_source(text: np.ndarray, kept: np.ndarray, links: list[tuple[int, int, int]], own: bool,
                     num: int, den: int, min_words: int) -> list[tuple[int, int, int]]:
    """Spans of a text that repeat one kept text, and how far behind the kept copy each is.

    ``links`` are the places at which they match: in the text, in the kept one and in the
    blocks ``kept`` of it."""
    spans: list[tuple[int, int, int]] = []
    ends: dict[int, int] = {}
    longest = (0, 0)
    for at, start, here in links:
        shift = at - start
        if at < ends.get(shift, 0):
            continue
        end, beyond = longest[1], here + longest[1] - at
        if longest[0] <= at < end and (end == len(text) or beyond >= len(kept) or text[end] != kept[beyond]):
            # The words are in a repeated span that this match would not carry on.
            continue
        runs = align(text, kept, at, here)
        runs[:, 1] += start - here
        for i, j, n in runs.tolist():
            ends[i - j] = max(ends.get(i - j, 0), i + n)
        for a, b in similar_spans(runs, num, den, min_words):
            if own:
                # Where a text goes on repeating itself, the first words stay.
                a += max(0, min_words - shift)
            if a < b:
                spans.append((a, b, shift))
                longest = max(longest, (a, b), key=lambda s: s[1])
    return spans


def _lists(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _dealt_places(texts: DataFrame, buckets: int, window: int, bands: int, rows: int,
                  only: Broadcast | None = None) -> DataFrame:
    """Where each band of the windows of all texts lies, or of texts whose ``row_key`` the filter
    ``only`` holds, in lists by ``bucket`` of the key.

    Places beyond the first of a key that is frequent in a slice get buckets below 0, so that
    no bucket grows with its most frequent key.
    """
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            if only is not None:
                batch = batch.filter(pa.array(holds(only.value, batch.column("row_key").to_numpy().view(np.uint64))))
            if not batch.num_rows:
                continue
            batch = batch.take(pa.compute.sort_indices(batch.select(["id", "row_key"]), null_placement="at_start", sort_keys=[
                ("id", "ascending"), ("row_key", "ascending")]))
            row, at, key = band_keys(find_words(batch.column("text"), lower=True), window, bands, rows)
            if not len(key):
                continue
            order = np.argsort(key, kind="stable")
            row, at, key = row[order], at[order], key[order]
            head = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            n = np.diff(np.append(head, len(key)))
            bucket = ((key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            crowd = np.repeat(n > CROWD, n) & (np.arange(len(key)) - np.repeat(head, n) > FEW_PLACES)
            bucket[crowd] = -1 - int(key[0] & np.uint64((1 << 30) - 1))
            order = np.argsort(bucket, kind="stable")
            row, at, key, bucket = row[order], at[order], key[order], bucket[order]
            head = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            ends, of = np.append(head, len(key)), pa.array(row)
            yield pa.record_batch({
                "bucket": bucket[head].astype(np.int32), "key": _lists(ends, pa.array(signed(key))),
                "id": _lists(ends, batch.column("id").take(of)), "row_key": _lists(ends, batch.column("row_key").take(of)),
                "at": _lists(ends, pa.array(at.astype(np.int32)))})

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(deal, f"bucket int, key array<long>, id array<{kind}>, row_key array<long>, at array<int>")


def _link_places(table: pa.Table) -> pa.Table:
    """Links from the places of a bucket to earlier ones with the same key: to all of them if
    ``FEW_PLACES`` or fewer share it, else to the first.

    The latter have the common ``key``, and the first place has a link to itself.  Places of a
    bucket below 0 are returned with their key alone.
    """
    key, ids, row_key, at = (table[c].combine_chunks().flatten() for c in ("key", "id", "row_key", "at"))
    if table["bucket"][0].as_py() < 0:
        none = pa.nulls(len(key), pa.int64())
        return pa.table({"row_key": row_key, "at": at, "source": none, "start": none.cast(pa.int32()),
                         "kept_id": none.cast(ids.type), "key": key})
    key, row_key, at = key.to_numpy(), row_key.to_numpy(), at.to_numpy()
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    order = order[np.append(same, False) | np.append(False, same)]
    rank = pa.compute.rank(ids.take(pa.array(order)), null_placement="at_start", tiebreaker="dense").to_numpy()
    order = order[np.lexsort((at[order], row_key[order], rank, key[order]))]
    ids, key, row_key, at = ids.take(pa.array(order)), key[order], row_key[order], at[order]
    head = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    n = np.diff(np.append(head, len(key)))
    first, many = np.repeat(head, n), np.repeat(n > FEW_PLACES, n)
    number = np.arange(len(key)) - first
    later = [np.flatnonzero(~many & (number >= back)) for back in range(1, FEW_PLACES)]
    place = np.concatenate([np.flatnonzero(many), *later])
    kept = np.concatenate([first[many], *(x - i for i, x in enumerate(later, 1))])
    # A key can be found at its first place more than once.
    use = many[place] | (kept != first[place]) | (row_key[place] != row_key[kept]) | (at[place] != at[kept])
    place, kept = place[use], kept[use]
    return pa.table({"row_key": row_key[place], "at": at[place], "source": row_key[kept], "start": at[kept],
                     "kept_id": ids.take(pa.array(kept)), "key": pa.array(key[place], mask=~many[place])})


def _nearby_once(links: DataFrame) -> DataFrame:
    """One of the links that lead close to each other."""
    return (links.groupBy("row_key", "source", (F.col("at") - F.col("start")).alias("shift"),
                          F.shiftright("start", NEAR_BITS).alias("near"))
            .agg(F.min("at").alias("at"), F.min("kept_id").alias("kept_id"))
            .select("row_key", "source", "at", (F.col("at") - F.col("shift")).alias("start"), "kept_id"))


def _link_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_link_places`` for each bucket of a task, whose lists follow each other."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket = batch.column("bucket").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
        for a, b in zip(cuts, cuts[1:]):
            if held and bucket[a] != last:
                yield from _link_places(pa.Table.from_batches(held)).to_batches()
                held = []
            held.append(batch.slice(a, b - a))
            last = bucket[a]
    if held:
        yield from _link_places(pa.Table.from_batches(held)).to_batches()


def _band_links(places: DataFrame) -> tuple[DataFrame, Broadcast]:
    """Stored links between the places that share a key, and a filter with the ``row_key`` of
    the texts that share common ones."""
    kind = places.schema["id"].dataType.elementType.simpleString()
    with briefly_stored(places.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
            _link_buckets, f"row_key long, at int, source long, start int, kept_id {kind}, key long"), "places") as found:
        free_shuffle_files(places.sparkSession)
        itself = F.col("key").isNotNull() & (F.col("row_key") == F.col("source")) & (F.col("at") == F.col("start"))
        first = found.where(itself).select("key", "source", "start", "kept_id").dropDuplicates(["key"])
        crowd = (found.where("source is null").select("key", "row_key", "at").join(first, "key")
                 .where("row_key <> source or at <> start"))
        links = found.where(F.col("source").isNotNull() & ~itself).drop("key").unionByName(crowd.drop("key"))
        common = found.where(F.col("key").isNotNull() & ~F.coalesce(itself, F.lit(False)))
        return (cut_lineage(_nearby_once(links), "band_links"),
                bitmap_of(common.select(F.explode(F.array("row_key", "source")).alias("row_key")), "row_key", TEXT_BITS))


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      similarity: tuple[int, int] = (4, 5), min_words: int = 50) -> DataFrame:
    """Passages that occurred before, in another document or earlier in the same one.

    Returns a row per passage to remove: ``id`` and ``row_key`` (hash of id and text) of
    its document, ``start`` and ``stop`` (byte offsets in the UTF-8 text), ``n_words``,
    ``kept_id``, a document with an earlier copy (by id), and where the words lie:
    ``first_word``, ``kept_key`` (the copy's ``row_key``) and ``kept_word``.

    Overlapping word windows are banded by MinHash, and those that share a band are joined:
    a few with each other, many with the first of them, and then again by longer windows.
    From there both texts are compared word by word in both directions, also past a few
    differing words.  A span counts if it has ``min_words`` words and its five-word shingles
    have the given exact Jaccard similarity to the earlier copy's; all of it goes.
    Overlapping passages are joined.

    Null, empty and short texts have no passages.  Rows equal in id and text count as one.
    """
    num, den = similarity
    texts = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
             .withColumn("row_key", F.xxhash64("id", "text")))
    kind = texts.schema["id"].dataType.simpleString()

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    narrow, with_common = _band_links(_dealt_places(texts, buckets, WINDOW, BANDS, ROWS))
    wide, _ = _band_links(_dealt_places(texts, buckets, WIDE_WINDOW, WIDE_BANDS, WIDE_ROWS, with_common))
    free_shuffle_files(docs.sparkSession)
    links = cut_lineage(_nearby_once(narrow.unionByName(wide)), "links")
    free_shuffle_files(docs.sparkSession)
    block = F.shiftright("start", BLOCK_BITS)
    needs = cut_lineage(
        links.select("row_key", "source", block.alias("block")).distinct()
        .select("row_key", "source", F.explode(F.sequence(F.greatest(F.col("block") - 1, F.lit(0)), F.col("block") + 2))
                .alias("block")).distinct(), "needed_blocks")
    wanted = bitmap_of(needs.select(F.col("source").bitwiseXOR(F.col("block").cast("long")).alias("spot")), "spot")

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"), lower=True)
            keys, size = _short_keys(words), 1 << BLOCK_BITS
            n = -(-np.diff(words.first) // size)
            row = np.repeat(np.arange(len(n)), n)
            number = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            source = batch.column("row_key").to_numpy()[row]
            use = holds(wanted.value, (source ^ number).view(np.uint64))
            begin = words.first[row] + number * size
            end = np.minimum(begin + size, words.first[row + 1])
            found = [keys[a:b].tobytes() for a, b in zip(begin[use].tolist(), end[use].tolist())]
            yield pa.record_batch({"source": source[use], "block": number[use].astype(np.int32),
                                   "words": pa.array(found, pa.binary())})

    copies = (texts.select("row_key", "text").mapInArrow(blocks, "source long, block int, words binary")
              .dropDuplicates(["source", "block"]))
    matched = (links.groupBy("row_key").agg(F.collect_list(F.struct("source", "at", "start", "kept_id")).alias("links"))
               .join(needs.join(copies, ["source", "block"]).groupBy("row_key")
                     .agg(F.collect_list(F.struct("source", "block", "words")).alias("blocks")), "row_key"))

    def passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"), lower=True)
            keys = _short_keys(words)
            offset = np.append(0, np.cumsum(_sizes(batch.column("text"))))
            row_key = batch.column("row_key").to_numpy()
            links, link_row = _fields(batch.column("links"))
            blocks, block_row = _fields(batch.column("blocks"))
            source, at, start = (links.field(c).to_numpy() for c in ("source", "at", "start"))
            block_source, number = (blocks.field(c).to_numpy() for c in ("source", "block"))
            # Both are sorted by text and source, whose pairs are the same in both.
            order = np.lexsort((number, block_source, block_row))
            number = number[order]
            head = _heads(block_row[order], block_source[order])
            apart = head | np.append(True, np.diff(number) != 1)
            kept, begin, end = _join_blocks(apart, blocks.field("words").take(pa.array(order)))
            pair = np.cumsum(head) - 1
            low, high = begin[head], end[np.append(head[1:], True)]
            order = np.lexsort((at, source, link_row))
            of = np.cumsum(_heads(link_row[order], source[order])) - 1
            block = np.searchsorted(pair << 32 | number, of << 32 | start[order] >> BLOCK_BITS)
            here = begin[block] + (start[order] & (1 << BLOCK_BITS) - 1)
            first, last = words.first[link_row[order]], words.first[link_row[order] + 1]
            use = np.concatenate([_may_repeat(
                (keys, (first + at[order])[i:i + MATCHES], first[i:i + MATCHES], last[i:i + MATCHES]),
                (kept, here[i:i + MATCHES], low[of[i:i + MATCHES]], high[of[i:i + MATCHES]]), min_words)
                for i in range(0, len(order), MATCHES)])
            order, of, here = order[use], of[use], here[use]
            heads = np.flatnonzero(_heads(of)).tolist()
            spans = []
            for a, b in zip(heads, [*heads[1:], len(order)]):
                mine, link, pair = order[a:b], int(order[a]), of[a]
                row = int(link_row[link])
                spans += [(row, x, y, link, x - shift) for x, y, shift in _spans_of_source(
                    keys[words.first[row]:words.first[row + 1]], kept[low[pair]:high[pair]],
                    list(zip(at[mine].tolist(), start[mine].tolist(), (here[a:b] - low[pair]).tolist())),
                    source[link] == row_key[row], num, den, min_words)]
            out: list[tuple[int, int, int, int, int]] = []
            for span in sorted(spans):
                if out and span[0] == out[-1][0] and span[1] < out[-1][2]:
                    out[-1] = (*out[-1][:2], max(out[-1][2], span[2]), *out[-1][3:])
                else:
                    out.append(span)
            row, first, last, link, copy = np.array(out, dtype=np.int64).reshape(-1, 5).T
            begin = words.first[row]
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(row)), "row_key": row_key[row],
                "start": words.start[begin + first] - offset[row], "stop": words.end[begin + last - 1] - offset[row],
                "n_words": last - first, "kept_id": links.field("kept_id").take(pa.array(link)),
                "first_word": first, "kept_key": source[link], "kept_word": copy})

    return (texts.join(matched, "row_key").select("id", "row_key", "text", "links", "blocks")
            .mapInArrow(passages, f"id {kind}, row_key long, start long, stop long, n_words long, kept_id {kind}, "
                                  "first_word long, kept_key long, kept_word long")
            .dropDuplicates(["row_key", "start"]))


def cluster_passages(passages: DataFrame) -> DataFrame:
    """``passages`` with their ``cluster``: all copies of one passage, also those that only
    resemble each other through further copies, have the same number.

    A passage is linked with the parts of its own text and of the kept copy that it covers;
    clusters are the connected components.  No passages give no rows.
    """
    def parts(key: str, word: str) -> Column:
        begin = F.ceil(F.greatest(F.col(word), F.lit(0)) / PART_WORDS)
        end = F.greatest(begin, F.floor((F.col(word) + F.col("n_words")) / PART_WORDS) - 1)
        return F.transform(F.sequence(begin, end), lambda part: F.struct(F.col(key).alias("key"), part.alias("part")))

    first = F.ceil(F.greatest(F.col("first_word"), F.lit(0)) / PART_WORDS)
    passages = cut_lineage(passages.withColumn("node", F.xxhash64("row_key", first)), "passages")
    free_shuffle_files(passages.sparkSession)
    # Parts are hashed once they are rows of their own, not all of them again for each row.
    links = (passages.select("node", F.explode(F.concat(parts("row_key", "first_word"), parts("kept_key", "kept_word"))).alias("of"))
             .select(F.col("node").alias("a"), F.xxhash64("of.key", "of.part").alias("b")))
    found = passages.join(components(links), "node", "left")
    return found.withColumn("cluster", F.coalesce("component", "node")).drop("node", "component")


def _fields(lists: pa.Array) -> tuple[pa.StructArray, np.ndarray]:
    """The structs of all lists, and the number of each one's list."""
    return lists.flatten(), np.repeat(np.arange(len(lists)), pa.compute.list_value_length(lists).to_numpy())


def _sizes(texts: pa.Array) -> np.ndarray:
    return pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def without(text: Column, spans: Column) -> Column:
    """``text`` without the byte ranges ``spans`` (sorted structs of start and stop)."""
    data = text.cast("binary")
    size = F.octet_length(text).cast("long")
    ends = F.concat(spans["start"], F.array(size))
    begins = F.concat(F.array(F.lit(0).cast("long")), spans["stop"])
    pieces = F.zip_with(begins, ends, lambda a, b: F.struct(a.alias("a"), (b - a).alias("n")))
    return F.aggregate(pieces, F.lit(b""), lambda out, p: F.concat(
        out, F.substring(data, (p["a"] + 1).cast("int"), p["n"].cast("int")))).cast("string")


def drop_repeated_passages(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """``docs`` with the ``passages`` found in them cut out of the text."""
    key, cut = spare_name(docs, "row_key"), spare_name(docs, "spans")
    spans = (passages.groupBy(F.col("row_key").alias(key))
             .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(cut)))
    text = F.when(F.col(cut).isNull(), F.col(text_column)).otherwise(without(F.col(text_column), F.col(cut)))
    return (docs.withColumn(key, F.xxhash64(id_column, text_column)).join(spans, key, "left")
            .withColumn(text_column, text).select(docs.columns))
