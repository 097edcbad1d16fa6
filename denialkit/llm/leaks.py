"""Search for benchmark questions in documents, re-parameterised ones included."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from denialkit.llm.membership import bitmap_of, holds
from denialkit.llm.words import combine, find_words, mix, signed, slices
from denialkit.session import cut_lineage

WINDOW = 8
# Placeholders alone say little: so many words of a window must be literal.
LITERALS = 5
# An excerpt of so many windows counts, however long the item is.
EXCERPT = 43
# Shorter items say too little to be looked for.
SHORTEST = 3

NUMBER = re.compile(r"[-+]?[$€£]?\d[\d.,:/]*(%|st|nd|rd|th)?")
NUMBER_WORDS = frozenset("zero one two three four five six seven eight nine ten eleven twelve twenty thirty forty "
                         "fifty sixty seventy eighty ninety hundred thousand million".split())
UNITS = frozenset("mm cm m km in ft yd mi mg g kg lb oz ml l s sec min h hr hours hour minutes minute seconds second "
                  "days day weeks week months month years year meters metres kilometers miles feet inches grams "
                  "kilograms pounds liters litres dollars euros cents percent degrees".split())
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in "$%+-") + "…«»“”„‘’¿¡"

_LITERAL, _NUMBER, _UNIT, _CAPITAL, _NOTHING = range(5)
_PLACEHOLDER = mix(np.arange(1, 6, dtype=np.uint64))


def _describe(word: str) -> tuple[int, str, bool]:
    """Kind, bare lower-case form and whether a sentence ends with the word."""
    bare = word.strip(EDGES)
    low = bare.lower()
    ends = word.rstrip("\"')]”’»").endswith((".", "!", "?", ":", "…"))
    if not bare:
        kind = _NOTHING
    elif NUMBER.fullmatch(bare) or low in NUMBER_WORDS:
        kind = _NUMBER
    elif low in UNITS:
        kind = _UNIT
    else:
        kind = _CAPITAL if bare[0].isupper() else _LITERAL
    return kind, low, ends


def _read(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, fingerprint without case or punctuation, and kind of each word."""
    words = find_words(texts)
    _, first, word = np.unique(words.key, return_index=True, return_inverse=True)
    raw = words.data.tobytes()
    known = [_describe(raw[a:b].decode()) for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
    own = find_words(pa.array([low.replace(" ", "_") or "-" for _, low, _ in known]))
    key = own.key[own.first[:-1]] if known else own.key
    kind = np.array([k for k, _, _ in known], dtype=np.int64)[word]
    ends = np.array([e for _, _, e in known], dtype=bool)[word]
    key, row = key[word], words.row_of_word()

    use = kind != _NOTHING
    begins = np.ones(len(row), dtype=bool)
    begins[1:] = ends[:-1] | (row[1:] != row[:-1])
    kind, key, row, begins = kind[use], key[use], row[use], begins[use]
    kind[(kind == _CAPITAL) & begins] = _LITERAL
    counted = np.zeros(len(kind), dtype=bool)
    counted[1:] = (kind[:-1] == _NUMBER) & (row[1:] == row[:-1])
    kind[(kind == _UNIT) & ~counted] = _LITERAL
    return row, key, kind


Windows = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _template_windows(row: np.ndarray, key: np.ndarray, kind: np.ndarray) -> Windows:
    """Windows of eight template words: text number, position, fingerprint, slot values.

    Numbers, units after a number, and capitalised words within a sentence become typed
    placeholders.  A slot value is the fingerprint of the replaced word, 0 for a literal.
    """
    slot = kind != _LITERAL
    windows = combine(np.where(slot, _PLACEHOLDER[kind], key), WINDOW)
    n = len(windows)
    slots = np.append(0, np.cumsum(slot))
    good = (row[:n] == row[WINDOW - 1:]) & (slots[WINDOW:] - slots[:-WINDOW] <= WINDOW - LITERALS) if n else np.zeros(0, bool)
    at = np.flatnonzero(good)
    values = np.where(slot, key | np.uint64(1), np.uint64(0))
    return row[at], at - np.searchsorted(row, row[at]), windows[at], values[at[:, None] + np.arange(WINDOW)]


def _literal_windows(row: np.ndarray, key: np.ndarray, size: int) -> Windows:
    """Windows of ``size`` words as they stand, in the same form."""
    windows = mix(combine(key, size) + np.uint64(1))
    at = np.flatnonzero(row[:len(windows)] == row[size - 1:]) if len(windows) else np.zeros(0, np.int64)
    return row[at], at - np.searchsorted(row, row[at]), windows[at], np.zeros((len(at), WINDOW), dtype=np.uint64)


def _join_windows(parts: list[Windows]) -> Windows:
    return tuple(np.concatenate(x) for x in zip(*parts))


def item_windows(texts: pa.Array) -> tuple[Windows, np.ndarray]:
    """The windows by which items are found, and how many words each has, 0 for templates.

    Items too short for a template window, or with too few literal words in more than three
    quarters of them, are found word for word."""
    row, key, kind = _read(texts)
    templates = _template_windows(row, key, kind)
    words = np.bincount(row, minlength=len(texts))
    plain = words * (4 * np.bincount(templates[0], minlength=len(texts)) < np.maximum(1, words - WINDOW + 1))
    templates = tuple(x[plain[templates[0]] == 0] for x in templates)
    parts, sizes = [templates], [np.zeros(len(templates[0]), np.int32)]
    for size in range(SHORTEST, WINDOW + 1):
        use = ((plain == size) | (plain > WINDOW) & (size == WINDOW))[row]
        parts.append(_literal_windows(row[use], key[use], size))
        sizes.append(np.full(len(parts[-1][0]), size, np.int32))
    return _join_windows(parts), np.concatenate(sizes)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, perhaps with other
    numbers, names or units.

    Returns ``id``, ``row_key`` (hash of id and text), ``item_id``, ``n_windows`` found,
    ``coverage`` (their share of the item's), and ``reworded``: whether some slot differs.

    A pair counts if half of the item's template windows are in the document, or an
    excerpt of 50 words, and if slots are filled consistently: four fifths of them must
    put the same word wherever the item repeats one.  Where a window occurs several times,
    the place in line with most other windows counts.  Items with few template windows (short
    questions, sums, lists of names) must stand in the document word for word, but for case
    and punctuation.  Items under three words, null texts and null items match nothing.
    Long texts are read whole.  Repeated rows give one result for each id and text.

    A document that has that many windows of an item has one of the item's rarest; only
    those are joined first, so windows shared by many items don't multiply.
    """
    items = (benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text"))
             .where("item_id is not null and text is not null"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    slots = "window long, place int, slots array<long>"

    def rows_of(batch: pa.RecordBatch, columns: tuple[str, ...], windows: Windows) -> dict[str, pa.Array | np.ndarray]:
        row, place, window, values = windows
        lists = pa.FixedSizeListArray.from_arrays(pa.array(signed(values).ravel()), WINDOW).cast(pa.list_(pa.int64()))
        at = pa.array(row)
        return ({c: batch.column(c).take(at) for c in columns}
                | {"window": signed(window), "place": place.astype(np.int32), "slots": lists})

    def of_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            windows, size = item_windows(batch.column("text"))
            yield pa.record_batch(rows_of(batch, ("item_id",), windows) | {"size": size})

    item_kind, kind = (x.schema[c].dataType.simpleString() for x, c in ((items, "item_id"), (texts, "id")))
    known = cut_lineage(items.mapInArrow(of_items, f"item_id {item_kind}, {slots}, size int")
                        .groupBy("item_id", "window", "size").agg(F.min(F.struct("place", "slots")).alias("at"))
                        .select("item_id", "window", "size", "at.*"), "item_windows")
    wanted = bitmap_of(known, "window")
    # At most one row for each length from three to eight words.
    lengths = [r["size"] for r in known.where("size > 0").select("size").distinct().collect()]

    def found_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, key, word_kind = _read(batch.column("text"))
            parts = []
            for n in [0, *lengths]:
                windows = _literal_windows(row, key, n) if n else _template_windows(row, key, word_kind)
                use = holds(wanted.value, windows[2])
                parts.append(tuple(x[use] for x in windows))
            yield pa.record_batch(rows_of(batch, ("id", "row_key"), _join_windows(parts)))

    found = cut_lineage(texts.withColumn("row_key", F.xxhash64("id", "text"))
                        .mapInArrow(found_windows, f"id {kind}, row_key long, {slots}")
                        .join(known.select("window").distinct(), "window", "left_semi")
                        .dropDuplicates(["row_key", "window", "place"]), "found_windows")
    sizes = (known.groupBy("item_id").agg(F.count("*").alias("n"), F.max("size").alias("size"))
             .withColumn("need", F.when(F.col("size") > 0, F.col("n")).otherwise(F.least(F.ceil(F.col("n") / 2), F.lit(EXCERPT))))
             .drop("size"))
    rarest = Window.partitionBy("item_id").orderBy("items", "window")
    probes = (known.join(known.groupBy("window").agg(F.count("*").alias("items")), "window").join(sizes, "item_id")
              .withColumn("rank", F.row_number().over(rarest)).where("rank <= n - need + 1").select("item_id", "window"))
    pairs = found.select("row_key", "window").join(probes, "window").select("row_key", "item_id").distinct()
    pair = ["row_key", "item_id"]
    places = (found.join(pairs, "row_key")
              .join(known.select("item_id", "window", F.col("slots").alias("item_slots"), F.col("place").alias("item_place")),
                    ["item_id", "window"])
              .withColumn("in_line", F.count("*").over(Window.partitionBy(*pair, F.col("place") - F.col("item_place")))))
    matches = cut_lineage(places.groupBy(*pair, "window").agg(
        F.max_by(F.struct("id", "slots", "item_slots"), F.struct("in_line", -F.col("place"))).alias("best"))
        .select(*pair, "best.*"), "matches")
    filled = (matches.select(*pair, F.explode(F.arrays_zip("item_slots", "slots")).alias("s"))
              .where("s.item_slots <> 0").groupBy(*pair, "s.item_slots", "s.slots").count()
              .groupBy(*pair, "item_slots").agg(F.max("count").alias("same"), F.sum("count").alias("n"),
                                                F.max(F.col("slots") != F.col("item_slots")).alias("differs"))
              .groupBy(*pair).agg((F.sum("same") / F.sum("n")).alias("agree"), F.max("differs").alias("differs")))
    return (matches.groupBy(*pair).agg(F.first("id").alias("id"), F.count("*").alias("n_windows"))
            .join(sizes, "item_id").where("n_windows >= need").join(filled, pair, "left")
            .where("coalesce(agree, 1) >= 0.8")
            .select("id", "row_key", "item_id", "n_windows", (F.col("n_windows") / F.col("n")).alias("coverage"),
                    F.coalesce("differs", F.lit(False)).alias("reworded")))
